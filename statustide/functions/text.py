"""Length metrics, tokenization and n-grams for status text."""

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName, as_column, distinct_texts, let

# Matches a word, mention or URL, capturing only words. Letters leading up to "://" are treated as a URL scheme.
_TOKEN_PATTERN = r"([a-z]++)(?!\w*+://\S)|@[a-z0-9]+|[a-z]\S+"


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, for callers without a custom list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def word_length(text: ColumnOrName) -> Column:
    """Count tokens split on single spaces, ignoring trailing empty ones: 1 for an empty string, 0 for only spaces."""
    text = as_column(text)
    trimmed = F.rtrim(text)
    return F.when((trimmed == "") & (text != ""), 0).otherwise(
        F.array_size(F.split(trimmed, " "))
    )


def character_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, so most emoji count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of ASCII letters, skipping mentions and URLs and preserving order and duplicates."""
    # Twice as fast as splitting on delimiters, which recompiles the regex for every row.
    return F.array_remove(
        F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 1), ""
    )


def remove_hashtags(text: ColumnOrName) -> Column:
    """Replace each hashtag in ``text`` with a space."""
    return F.regexp_replace(text, r"#\S+", " ")


def remove_stop_words(words: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Remove stop words from ``words``, preserving order and duplicates."""
    if not stop_words:
        return as_column(words)
    return F.filter(words, lambda word: ~word.isin(*stop_words))


def content_words(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Tokenize ``text`` and remove stop words."""
    return remove_stop_words(tokenize(text), stop_words)


def bigrams(words: ColumnOrName) -> Column:
    """Return adjacent word pairs joined by a space, or an empty array for fewer than two words."""
    return F.regexp_extract_all(
        F.array_join(words, " "), F.lit(r"\G(?=([^ ]+ [^ ]+))[^ ]+ "), 1
    )


def topical_terms(
    text: ColumnOrName, hashtags: ColumnOrName, stop_words: Collection[str]
) -> tuple[Column, Column]:
    """Return a status's content words (excluding hashtags) and its distinct lowercase ``#tags``."""
    tags = F.transform(
        distinct_texts(hashtags), lambda hashtag: F.concat(F.lit("#"), F.lower(hashtag))
    )
    return content_words(remove_hashtags(text), stop_words), F.array_distinct(tags)


def term_frequencies(words: ColumnOrName) -> Column:
    """Return an array with one ``(word, tf)`` struct per distinct word.

    Run-length encodes the sorted array within each row to avoid a shuffle.
    """

    def run_length_encode(sorted_words: Column) -> Column:
        def mark_run_end(word: Column, index: Column) -> Column:
            return F.when(word == F.get(sorted_words, index + 1), 0).otherwise(
                index + 1
            )

        def build_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_words, end - 1).alias("word"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0)))
                    .cast("bigint")
                    .alias("tf"),
                ),
            )

        return let(
            F.array_remove(F.transform(sorted_words, mark_run_end), 0),
            build_term_counts,
        )

    return let(F.sort_array(words), run_length_encode)


def app_name(source: ColumnOrName) -> Column:
    """Extract the client app name from an HTML anchor, falling back to the raw source, and unescape ``&amp;``."""
    source = as_column(source)
    is_link = source.startswith("<a ") & source.endswith("</a>")
    label = F.when(is_link, F.regexp_extract(source, r"(?s)>(.*)</a>\z", 1)).otherwise(
        source
    )
    return F.replace(label, F.lit("&amp;"), F.lit("&"))
