"""Synthetic labelled PII examples for teams that have no annotated data yet.

All values are randomly generated. PII values and non-PII look-alikes (hard negatives) are embedded in
random filler words, with or without a preceding context keyword.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statustide.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    passes_luhn,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Character set for each template placeholder; "~" expands to a whole word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "2345678",
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Templates for values that are always PII, PII only after a context keyword, and never PII.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~.~@~.example",
        "~é@~.example",
        "~ [at] ~ [dot] example",
        "~.~(at)~.example",
        "~#@~ü.example",
    ),
    "ip": ("1#.%#.1##.%", "2001:db8:^^^^::^^^:^", "fd^^:^^^^:^^:^^^^:^^^:^^^^:^:^^^^"),
    "card": (
        "4###############",
        "5### #### #### ####",
        "37## ###### #####",
        "4###.####.####.####",
        "34#############",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (###) %##-####",
        "+4# %# ########",
        "0% ## ## ## ##",
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "GB00 BANK #### #### #### ##",
    ),
    "national_id": ("1##-%#-%###", "5##-%#-%###"),
    "secret": ("sk_" + 32 * "*", "tok-" + 24 * "*" + "#"),
}
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "0### ######", "%## ### ###", "0##/#######"),
    "national_id": ("4## %# %###",),
    "secret": (40 * "^", 32 * "^", 64 * "^", 20 * "*" + "#", "~##!", "*******#"),
}
_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/1#/20##",
    "19##-20##",
    "1#:%#:0#",
    "%##.###,##",
    "% ### ###",
    "%.######",
    "%#####",
    "3##.%#.#.4##",
    "978-#-###-#####-#",
    "~@~",
    "^^:^^:^^:^^:^^:^^",
    "~-~-~-~-20##",
    "19## 19## 20##",
    "% %# %# %##",
    "^^^^^^^^-^^^^-4^^^-a^^^-^^^^^^^^^^^^",
    24 * "#",
    "~_~_~_~_v#",
    "~~~~~#",
)
_DELIMITER_PAIRS = (
    (" ", " "),
    (" ", ", "),
    (" ", ".\n"),
    (": ", " "),
    (" is ", " "),
    (' = "', '" '),
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        (
            _random_word(rng)
            if char == "~"
            else rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
        )
        for char in template
    )


def _generate_pii_value(kind: str, rng: random.Random, valid: bool = True) -> str:
    value = _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
    if kind == "card":
        return rng.choice(
            [
                value[:-1] + check_digit
                for check_digit in string.digits
                if passes_luhn(value[:-1] + check_digit) == valid
            ]
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value) - (not valid):02d}{value[4:]}"
    return value


def _sample_labelled_value(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a (preceding word, value, kind) tuple, where kind is ``None`` for non-PII values."""
    filler_word = _random_word(rng)
    draw = rng.random()
    non_pii_word = rng.choice([filler_word, rng.choice(NON_PII_KEYWORDS)])
    if draw < 0.35:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        return (
            rng.choice([filler_word, rng.choice(CONTEXT_KEYWORDS[kind])]),
            _generate_pii_value(kind, rng),
            kind,
        )
    if draw < 0.45:
        return (
            non_pii_word,
            _generate_pii_value(rng.choice(["card", "card", "iban"]), rng, valid=False),
            None,
        )
    if draw < 0.7:
        return non_pii_word, _fill_template(rng.choice(_NON_PII_TEMPLATES), rng), None
    if draw < 0.73:
        return (
            rng.choice(CONTEXT_KEYWORDS["secret"]),
            filler_word + _random_word(rng),
            None,
        )
    kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
    value = rng.choice([str, str, str.upper])(
        _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
    )
    return (
        (rng.choice(CONTEXT_KEYWORDS[kind]), value, kind)
        if draw < 0.87
        else (non_pii_word, value, None)
    )


def _generate_example(seed: int) -> dict:
    rng = random.Random(seed)
    context_word, value, kind = _sample_labelled_value(rng)
    left_delimiter, right_delimiter = rng.choice(_DELIMITER_PAIRS)
    prefix = _fill_template("~ ~ ~ ", rng) + context_word + left_delimiter
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return {
        "text": prefix + value + right_delimiter + _fill_template("~ ~.", rng),
        "spans": spans,
    }


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` short texts annotated with PII ``spans``. Output is deterministic for each seed."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_generate_example(seed) for seed in batch["id"].to_pylist()], schema
            )

    return spark.range(first_seed, first_seed + num_examples).mapInArrow(
        generate_batches, EXAMPLE_SCHEMA
    )
