"""Executor-side text utilities: size-bounded chunking of Arrow arrays and vectorized tokenization."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts; the words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``chunk_bytes`` plus one text. Nulls become empty."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // chunk_bytes) + 1)
    for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
        yield texts[start:end]


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` to chunks of text in an Arrow UDF returning ``return_type``. Only the text leaves the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(F.make_valid_utf8(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their offsets followed by the total length."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Lowercase ASCII letters, then split on whitespace and any other ASCII character in ``separators``."""
    translation_table = bytes(
        0x20 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data, offsets = flatten_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(translation_table))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    # Leading and trailing separators produce empty tokens.
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    token_offsets = tokens.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(
        tokens.values.filter(non_empty),
        token_offsets - np.searchsorted(np.flatnonzero(~non_empty), token_offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    offsets = lengths_to_offsets(ends - starts)
    parent_indices = offsets_to_parent_indices(offsets)
    return (
        parent_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[parent_indices],
    )


def group_by_parent_index(
    values: pa.Array, parent_indices: np.ndarray, num_parents: int
) -> pa.Array:
    """Group ``values``, which must be sorted by parent index, into ``num_parents`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_parents + 1)).astype(np.int32),
        values,
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
