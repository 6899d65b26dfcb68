"""External-memory, column-by-column suffix sorting for collections of short strings.

Each step prepends one symbol to every string's suffix and merges the new suffixes into the collection's
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array (Bauer, Cox, Rosone and Sciortino, "Lightweight
LCP Construction for Next-Generation Sequencing Datasets", WABI 2012). Both arrays are stored in a file that each step
reads sequentially while writing the next one; only one collection's arrays are in memory at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from statustide.llm.task_files import locate
from statustide.llm.texts import flatten_bytes

MAX_PREFIX_LENGTH = 254


class SortedSuffixes(NamedTuple):
    """The sort order of a collection's suffixes, with empty suffixes first.

    ``places[offset, string]`` is the rank of a suffix; it is undefined beyond the string's length.
    ``common[rank]`` is the LCP length with the previous suffix, capped at ``MAX_PREFIX_LENGTH``.
    """

    places: np.ndarray
    common: np.ndarray


class _Collection:
    """BWT construction state: the strings and the rank of each string's longest suffix inserted so far."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self._preceding = np.concatenate([np.zeros(1, np.uint8), data])
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._strings = self._places = np.empty(0, np.int64)
        self._size = 0

    def read(self, source: pa.NativeFile) -> np.ndarray:
        """Read the BWT and LCP arrays written by the previous step, each with one trailing padding entry."""
        if not self._size:
            return np.zeros((2, 1), np.uint8)
        return np.frombuffer(source.read(2 * (self._size + 1)), np.uint8).reshape(2, -1)

    def _extend(
        self, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranks of the longest suffixes once extended, and their LCPs with the previous and next suffix.

        Extended suffixes are adjacent if they came from consecutive occurrences of the same symbol. Their LCP
        is then one plus the minimum LCP between those occurrences.
        """
        symbol_order = np.argsort(bwt, kind="stable")
        is_longest = np.zeros(len(bwt), bool)
        is_longest[self._places] = True
        ranks = np.flatnonzero(is_longest.take(symbol_order))
        # In descending order, the ranges between consecutive triples are empty, so reduceat does not scan them.
        triples = symbol_order.take(ranks[::-1, None] + [-1, 0, 1], mode="clip")
        triple_symbols = bwt.take(triples)
        triples = np.where(
            triple_symbols == triple_symbols[:, 1:2], triples, triples[:, 1:2]
        )
        min_lcp = np.minimum.reduceat(lcp, triples.ravel() + 1).reshape(-1, 3)
        extended_lcp = np.minimum(min_lcp + 1, MAX_PREFIX_LENGTH)
        prev_lcp, next_lcp = (
            extended_lcp[::-1, side] * (triples[::-1, side] < triples[::-1, side + 1])
            for side in (0, 1)
        )
        return ranks, prev_lcp, next_lcp

    def insert(self, column: int, source: pa.NativeFile, target: pa.NativeFile) -> None:
        """Merge in the suffixes that start at ``column``; strings of exactly that length add their empty suffix."""
        new_strings = np.flatnonzero(self.lengths == column)
        n_active = len(self._strings)
        if not n_active + len(new_strings):
            return
        bwt, lcp = self.read(source)
        ranks, prev_lcp, next_lcp = self._extend(bwt[:-1], lcp)
        extended_ranks = n_active + len(new_strings) + ranks
        self._strings = np.concatenate(
            [new_strings, self._strings[np.argsort(bwt[self._places], kind="stable")]]
        )
        self._places = np.concatenate(
            [n_active + np.arange(len(new_strings)), extended_ranks]
        )
        self._size += len(self._places)

        is_existing = np.ones(self._size + 1, bool)
        is_existing[self._places] = False
        new_bwt, new_lcp = merged = np.zeros((2, self._size + 1), np.uint8)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[self._places] = self._preceding[self._starts[self._strings] + column]
        new_lcp[extended_ranks + 1] = next_lcp
        new_lcp[extended_ranks] = prev_lcp
        target.write(merged.ravel())

    def finish(self, source: pa.NativeFile) -> SortedSuffixes:
        """Recover all suffix ranks by traversing the final BWT from each full string to its shortest suffix."""
        bwt, lcp = self.read(source)[:, :-1]
        bwt = bwt.astype(np.int16)
        bwt[self._places] = -1
        inverse_lf = np.argsort(bwt, kind="stable")
        ranks = np.empty((self.lengths.max() + 1, len(self.lengths)), np.int64)
        ranks[0, self._strings] = self._places
        for offset in range(1, len(ranks)):
            ranks[offset] = inverse_lf[ranks[offset - 1]]
        return SortedSuffixes(ranks, lcp)


def sort_suffixes(
    collections: Sequence[pa.Array], work_dir: str
) -> Iterator[SortedSuffixes]:
    """Sort the suffixes of each non-empty collection of byte strings, using temporary files under ``work_dir``."""
    builders = [_Collection(strings) for strings in collections]
    n_columns = 1 + max(int(builder.lengths.max()) for builder in builders)
    fs, parent_dir = locate(work_dir)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        fs.open_output_stream(f"{temp_dir}/{n_columns}").close()
        for column in reversed(range(n_columns)):
            source_path, target_path = (
                f"{temp_dir}/{column + 1}",
                f"{temp_dir}/{column}",
            )
            with fs.open_input_stream(source_path) as source, fs.open_output_stream(
                target_path
            ) as target:
                for builder in builders:
                    builder.insert(column, source, target)
            fs.delete_file(source_path)
        with fs.open_input_stream(f"{temp_dir}/0") as source:
            for builder in builders:
                yield builder.finish(source)
    finally:
        fs.delete_dir(temp_dir)
