"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much content.

All rules are built-in row-level expressions, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.llm.rows import with_struct_fields
from statustide.llm.texts import WORD_PATTERN

REPEAT_WINDOW = 5
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&<>~^]{2,}|[!?]{2,}|#(?=\p{L})"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
_PUNCTUATION_PATTERN = r"[.!?…,;:。！？，、؟।]"

# Common website navigation labels and boilerplate phrases.
_MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "sitemap",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "follow us on",
    "share this",
    "click here",
)


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Short lines have at most ``short_line_words``; overlong lines at least ``endless_line_words``."""

    least_words: int = 10
    most_repeated_percent: int = 20
    most_lost_percent: int = 40
    short_line_words: int = 5
    endless_line_words: int = 150
    most_notice_words: int = 25
    most_separators_per_word: float = 0.2
    most_noise_per_word: float = 0.25
    menu_labels: tuple[str, ...] = _MENU_LABELS
    notices: tuple[str, ...] = _BOILERPLATE_PHRASES


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes or is blank."""

    def evaluate_rules(word_count: Column) -> Column:
        is_short = word_count <= rules.short_line_words
        is_menu_label = is_short & F.lower(F.btrim(line, F.lit(" \t\r."))).isin(
            *rules.menu_labels
        )
        is_menu = (
            F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
            > rules.most_separators_per_word * word_count
        )
        phrases = F.lit(list(rules.notices)).cast("array<string>")
        has_boilerplate = let(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_noisy = (
            F.regexp_count(line, F.lit(_NOISE_PATTERN))
            > rules.most_noise_per_word * word_count
        )
        is_non_sentence = (
            is_short | (word_count >= rules.endless_line_words)
        ) & ~line.rlike(_PUNCTUATION_PATTERN)
        return (
            F.when(word_count == 0, F.lit(None))
            .when(is_menu_label | is_menu, "navigation")
            .when(
                (word_count <= rules.most_notice_words) & has_boilerplate, "boilerplate"
            )
            .when(is_noisy | is_non_sentence, "punctuation")
        )

    return let(F.regexp_count(line, F.lit(WORD_PATTERN)), evaluate_rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting and comparing neighbours."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = F.transform(
            duplicate_starts,
            lambda start, index: F.least(
                F.get(duplicate_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    all_distinct = (
        F.size(
            F.array_distinct(
                F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
            )
        )
        == num_ngrams
    )
    repeated_word_count = let(
        let(
            F.sort_array(F.transform(starts, build_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        F.when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(repeated_word_count)
    )


def _compute_quality_metrics(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule))

    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda line_texts: F.size(line_texts)
            - F.size(F.array_distinct(line_texts)),
        ),
        "n_repeat_words": _count_repeated_words(words),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
    }
    passing_lines = F.filter(lines, lambda line: line["failed"].isNull())["text"]
    removed_text = F.array_join(
        F.filter(lines, lambda line: line["failed"].isNotNull())["text"], ""
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.length(F.regexp_replace(removed_text, r"[\x20\x09-\x0D]+", ""))
        .cast("long")
        .alias("lost_chars"),
        F.array_join(passing_lines, "\n").alias("cleaned_text"),
    )


def apply_quality_rules(
    documents: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``cleaned_text`` and a ``kept`` flag to each document.

    A line fails *navigation* if it is a menu label or a delimited list of links, *boilerplate* if it is a brief
    standard notice, and *punctuation* if it has too many symbols or is short or overlong with no sentence punctuation.
    ``n_<rule>_lines`` counts the failing lines, and ``lost_chars`` counts their non-whitespace code points.

    Metrics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once).
    ``base_failed`` flags a text that is too short or too repetitive. A text is ``kept`` unless that flag is set
    or cleaning removes more than ``most_lost_percent`` of its ``word_chars``.

    Null and empty texts have all-zero metrics and are rejected. A text with no failing lines is returned unchanged.
    Rows are evaluated independently, ignoring their other columns. Existing columns with the same name as an output
    column are overwritten.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line_results = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("failed")
        ),
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    metrics = let(
        all_words,
        lambda words: let(
            line_results,
            lambda lines: _compute_quality_metrics(text, words, lines, rules),
        ),
    )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.least_words) | is_repetitive
    within_loss_limit = 100 * F.col("lost_chars") <= rules.most_lost_percent * F.col(
        "word_chars"
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & within_loss_limit,
    }
    return with_struct_fields(documents, metrics).withColumns(flag_columns)
