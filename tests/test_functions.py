"""Test the scalar rules as both column expressions and SQL functions."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from statustide.functions import text, time
from statustide.functions.columns import (
    most_frequent_or_null,
    distinct_ids,
    distinct_texts,
    most_frequent,
)
from statustide.functions.engagement import (
    LIVE_THRESHOLDS,
    REPORT_THRESHOLDS,
    Thresholds,
)
from statustide.functions.languages import LANGUAGE_NAMES, language_name
from statustide.functions.sql_rules import register_profile, register_rules
from tests import brute_force
from tests.comparison import rows

WORD_LENGTHS = {
    "": 1,
    " ": 0,
    "a ": 1,
    "a  b": 3,
    " a": 2,
    "  a b  ": 4,
    "a\tb\n": 1,
    "a b 　": 2,
    None: None,
}
CHARACTER_LENGTHS = {"a😀b": 4, "é": 1, "日本": 2, "": 0, None: None}
EPOCH_SECONDS = {
    "1699000000999": 1699000000,
    "-1": 0,
    "-1500": -1,
    "+2000": 2,
    "9223372036854775807999": 2**63 - 1,
    "-9223372036854775808999": -(2**63),
    **dict.fromkeys(
        [
            "9223372036854775808000",
            "0" * 39,
            " 1000",
            "1000\n",
            "1e3",
            "1.0",
            "١٢",
            "",
            None,
        ]
    ),
}
PARTS_OF_DAY = {
    **{
        f"2020-08-31T{hour:02d}:59:59.999Z": part
        for part, hours in {
            "midnight": (0, 6),
            "morning": (7, 12),
            "afternoon": (13, 15),
            "evening": (16, 18),
            "night": (19, 23),
        }.items()
        for hour in hours
    },
    "2020-08-31T21:38:22.000+0800": "afternoon",
    "1969-12-31T12:30:00.000-0330": "evening",
    **dict.fromkeys(
        [
            "2021-02-30T01:00:00.000Z",
            "2020-08-31T21:38:22+0800",
            "2020-08-31T21:38:22.000+08:00",
            None,
        ]
    ),
}
EXPECTED_LANGUAGE_NAMES = {
    "en": "English",
    "ckb": "Sorani Kurdish",
    **dict.fromkeys(["EN", "en-gb", "", None]),
}


def evaluate(spark, rule, values, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [result for _, result in rows(df.select("position", rule("value")))]


@pytest.mark.parametrize(
    "name, rule, cases",
    [
        ("word_length", text.word_length, WORD_LENGTHS),
        ("utf16_length", text.character_length, CHARACTER_LENGTHS),
        ("epoch_seconds", time.seconds_from_epoch_text, EPOCH_SECONDS),
        (
            "part_of_day",
            lambda value: time.part_of_day(time.parse_offset_timestamp(value)),
            PARTS_OF_DAY,
        ),
        ("language_name", language_name, EXPECTED_LANGUAGE_NAMES),
    ],
)
def test_column_expression_matches_sql_function(spark, far_from_utc, name, rule, cases):
    register_rules(spark)
    assert evaluate(spark, rule, cases) == list(cases.values())
    assert evaluate(spark, lambda value: F.expr(f"{name}({value})"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "name, rule, least",
    [
        ("positive_live", LIVE_THRESHOLDS.positive, 10),
        ("viral_live", LIVE_THRESHOLDS.viral, 50),
        ("influenced_live", LIVE_THRESHOLDS.influenced, 3000),
        ("positive_report", REPORT_THRESHOLDS.positive, 50),
        ("viral_report", REPORT_THRESHOLDS.viral, 100),
        ("influenced_report", REPORT_THRESHOLDS.influenced, 3000),
    ],
)
def test_flag_thresholds_are_inclusive_and_independent_of_other_profiles(
    spark, name, rule, least
):
    register_rules(spark)
    register_profile(spark, "lenient", Thresholds(1, 1, 1))
    flag_pairs = evaluate(
        spark,
        lambda n: F.array(rule(n), F.expr(f"{name}({n})")),
        [least - 1, least, None],
        "int",
    )
    assert flag_pairs == [[0, 0], [1, 1], [None, None]]


def test_register_profile_rejects_sql_injection_in_name(spark):
    with pytest.raises(ValueError, match="plain identifier"):
        register_profile(spark, "x(n INT) RETURNS INT RETURN 1 --", LIVE_THRESHOLDS)


def test_sql_language_lookup_preserves_special_characters(spark):
    names = {"o'": "it's \\ ${user.name}"}
    register_rules(spark, languages=names)
    assert evaluate(
        spark, lambda code: F.expr(f"language_name({code})"), names
    ) == list(names.values())


@pytest.mark.parametrize("code, shown", [("xx", "xx"), (None, "null")])
def test_strict_lookup_error_includes_unknown_language_code(spark, code, shown):
    assert len(LANGUAGE_NAMES) == 67
    with pytest.raises(Exception, match=rf"no name for language code \[{shown}\]"):
        evaluate(spark, lambda value: language_name(value, strict=True), ["en", code])


def test_event_time_truncates_toward_zero_and_ignores_daylight_saving(
    spark, far_from_utc
):
    # The first two timestamps have the same local time in the session time zone (DST overlap).
    millis_to_seconds = {
        1699155000999: 1699155000,
        1699158600000: 1699158600,
        -1: 0,
        -1500: -1,
    }
    millis_to_seconds |= {2**63 - 1: 9223372036, -(2**63): -9223372036}
    expected = [
        datetime.fromtimestamp(seconds, timezone.utc)
        for seconds in millis_to_seconds.values()
    ]
    assert evaluate(spark, time.event_time, [*millis_to_seconds, None], "bigint") == [
        *expected,
        None,
    ]


def test_part_of_day_with_custom_time_zone(spark):
    def get_tokyo_part_of_day(value):
        return time.part_of_day(time.parse_offset_timestamp(value), "Asia/Tokyo")

    assert evaluate(spark, get_tokyo_part_of_day, ["2020-08-31T23:00:00.000Z"]) == [
        "morning"
    ]


def test_tokenizer_examples(spark):
    cases = {
        "hello @foo_bar é https://t.co/x RT": ["hello", "bar", "rt"],
        "Ünïcode ABC http://a.b @me!": ["n", "code", "abc"],
        "x_http://q.z/r s": ["s"],
        "@me://now ftp:// gone": ["now", "ftp", "gone"],
        "İz Kelvin": ["i", "z", "kelvin"],
        "日本語": [],
        "": [],
        None: None,
    }
    assert evaluate(spark, text.tokenize, cases) == list(cases.values())


@pytest.fixture(scope="module")
def random_texts():
    rng = random.Random(3)
    fragments = [
        "a",
        "Bc",
        "the",
        "of",
        "1",
        "_",
        "@",
        ":",
        "/",
        "://",
        " ",
        " ",
        "\n",
        " ",
        "é",
        "İ",
        "😀",
        "#",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]


def test_tokens_and_bigrams_match_mllib_transformers(spark, random_texts):
    df = spark.createDataFrame([(sample,) for sample in random_texts], "text string")
    for stage in (
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=brute_force.WORD_SEPARATOR
        ),
        StopWordsRemover(inputCol="words", outputCol="filtered"),
        NGram(inputCol="filtered", outputCol="bigrams"),
    ):
        df = stage.transform(df)
    filtered_words = text.content_words("text", text.english_stop_words())
    actual = F.array(
        text.tokenize("text"), filtered_words, text.bigrams(filtered_words)
    )
    assert (
        rows(df.where(~actual.eqNullSafe(F.array("words", "filtered", "bigrams"))))
        == []
    )


def test_term_frequencies_count_every_word(spark, random_texts):
    frequencies = evaluate(
        spark, lambda value: text.term_frequencies(text.tokenize(value)), random_texts
    )
    for sample, terms in zip(random_texts, frequencies, strict=True):
        assert [(term["word"], term["tf"]) for term in terms] == sorted(
            Counter(brute_force.words(sample)).items()
        )


def test_long_text_is_not_truncated(spark):
    [bigrams] = evaluate(
        spark,
        lambda value: text.bigrams(text.tokenize(value)),
        ["ebb flow " * 100_000 + "z" * 100_000],
    )
    assert len(bigrams) == 200_000
    assert bigrams[-1] == "flow " + "z" * 100_000


def test_app_name(spark):
    cases = {
        '<a href="x">R &amp;amp; B</a>': "R &amp; B",
        "<a b>c</a>\n": "<a b>c</a>\n",
        " web": " web",
        None: None,
    }
    assert evaluate(spark, text.app_name, cases) == list(cases.values())


def test_deduplicates_array_elements(spark):
    arrays = [["b", "", None, "B", "b"], [], None]
    assert evaluate(spark, distinct_texts, arrays, "array<string>") == [
        ["b", "B"],
        [],
        [],
    ]
    assert evaluate(spark, distinct_ids, arrays, "array<string>") == [
        ["b", "", "B"],
        [],
        [],
    ]


def test_most_frequent_ties_resolve_to_smallest_value_or_null(spark):
    value_counts = [
        ("clear", "b", 2),
        ("clear", "a", 1),
        ("clear", None, 9),
        ("tied", "b", 2),
        ("tied", "a", 2),
    ]
    groups = spark.createDataFrame(
        [*value_counts, ("void", None, 1)], "key string, value string, n long"
    ).groupBy("key")
    assert rows(
        groups.agg(most_frequent("value", "n"), most_frequent_or_null("value", "n"))
    ) == [
        ("clear", "b", "b"),
        ("tied", "a", None),
        ("void", None, None),
    ]
