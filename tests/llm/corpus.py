"""Builders for small test corpora. All words are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "ÄB äb ÄB\x0bAb",
    "😀   日本語\x00\r\n\r\n",
    "a\n\na\na \na",
]


def generate_text(
    seed,
    n_words,
    syllables=("ba", "do", "ki", "lu", "me", "ra", "sté", "vin", "zo", "qua"),
):
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(
            word + "." * (index % 9 == 8) for index, word in enumerate(words)
        ).rstrip(".")
        + "."
    )


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a two-partition DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    nulls = [None] * len(texts)
    rows = zip(
        ids or range(len(texts)), texts, langs or nulls, sources or nulls, strict=True
    )
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).coalesce(2)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def spans_to_pairs(spans):
    return [(span["start"], span["end"]) for span in spans]
