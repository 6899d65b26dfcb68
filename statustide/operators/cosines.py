"""Per-task kernel for exact cosine nearest-neighbour search between two size-bounded slices of vectors.

Each vector is compressed into a short *sketch*. The most frequent features get a dedicated column each. The next
most frequent are bucketed into shared columns that store their L2 norm, so by the Cauchy-Schwarz inequality the dot
product of two sketches never underestimates their contribution. Rarer features are added through an inverted index.
The result is a tight upper bound on each cosine, which prunes most pairs with no false negatives. The remaining
pairs are scored on all features in double precision.

The functions are nested so that executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_SCHEMA = "item string, neighbour string, cosine double"
OWN_COLUMNS = 160
SHARED_COLUMNS = 96
FOLDED_FEATURES = 384

_ROWS_PER_CHUNK = 256
_ENTRIES_PER_STEP = 2**15
_FLAGS_PER_ROW = 512
# Exceeds the worst-case float32 rounding error in a dot product of sketches.
_TOLERANCE = 2e-5


def make_slice_comparer(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that returns each item's ``k`` nearest neighbours in the other slice, as ``PAIRS_SCHEMA`` rows.

    Its input holds one or two slices, with columns ``slice``, ``item``, ``features``, ``weights``, ``norm`` and
    ``floor``, the item's minimum similarity. A single slice is compared with itself. Ties are broken by the
    smallest neighbour id.
    """

    def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.add(indices, np.arange(len(indices)), out=indices)

    def make_bound_fn(
        row_ids: np.ndarray,
        features: np.ndarray,
        unit_weights: np.ndarray,
        right: np.ndarray,
    ) -> Callable:
        """Build a function that computes cosine upper bounds between the given rows and all rows in ``right``."""
        num_rows = row_ids[-1] + 1
        ranks = np.argsort(np.argsort(-np.bincount(features)))[features]
        is_frequent = ranks < OWN_COLUMNS
        is_rare = ranks >= OWN_COLUMNS + FOLDED_FEATURES
        sketches = np.zeros(
            (num_rows, min(ranks.max() + 1, OWN_COLUMNS + SHARED_COLUMNS)), np.float32
        )
        cells = row_ids * sketches.shape[1] + np.where(
            is_frequent, ranks, OWN_COLUMNS + (ranks - OWN_COLUMNS) % SHARED_COLUMNS
        )
        np.add.at(
            sketches.ravel(), cells, np.where(is_frequent | is_rare, 0, unit_weights**2)
        )
        np.sqrt(sketches, out=sketches).put(
            cells[is_frequent], unit_weights[is_frequent]
        )
        right_sketches = sketches[right].T
        row_to_col = np.full(num_rows, -1)
        row_to_col[right] = np.arange(len(right))

        row_ids, features, unit_weights = (
            row_ids[is_rare],
            features[is_rare],
            unit_weights[is_rare],
        )
        starts = np.searchsorted(row_ids, np.arange(num_rows + 1))
        postings = np.flatnonzero(row_to_col[row_ids] >= 0)
        postings = postings[np.argsort(features[postings])]
        doc_freqs = np.bincount(features[postings], minlength=ranks.max() + 1)
        posting_starts = np.cumsum(doc_freqs) - doc_freqs
        posting_cols = row_to_col[row_ids[postings]]
        posting_weights = unit_weights[postings]

        def compute_bounds(rows: np.ndarray) -> np.ndarray:
            bounds = sketches[rows] @ right_sketches
            lengths = starts[rows + 1] - starts[rows]
            entries = concat_ranges(starts[rows], lengths)
            offsets = np.repeat(np.arange(len(rows)) * len(right), lengths)
            splits = 1 + np.flatnonzero(
                np.diff(np.cumsum(doc_freqs[features[entries]]) // _ENTRIES_PER_STEP)
            )
            for batch, offset in zip(
                np.split(entries, splits), np.split(offsets, splits)
            ):
                sizes = doc_freqs[features[batch]]
                matches = concat_ranges(posting_starts[features[batch]], sizes)
                np.add.at(
                    bounds.ravel(),
                    offset.repeat(sizes) + posting_cols[matches],
                    unit_weights[batch].repeat(sizes) * posting_weights[matches],
                )
            return bounds

        return compute_bounds

    def make_scorers(vectors: pa.Table, right: np.ndarray) -> tuple[Callable, Callable]:
        """Return the upper-bound function from ``make_bound_fn`` and one that computes exact cosines for row pairs."""
        lengths = pc.list_value_length(vectors["features"]).to_numpy()
        norms = vectors["norm"].to_numpy()
        row_ids = np.repeat(np.arange(len(vectors)), lengths)
        starts = np.cumsum(lengths) - lengths
        features = (
            pc.list_flatten(vectors["features"])
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        weights, keys = (
            pc.list_flatten(vectors["weights"]).to_numpy(),
            row_ids << 32 | features,
        )
        compute_bounds = make_bound_fn(
            row_ids, features, (weights / norms[row_ids]).astype(np.float32), right
        )
        order = np.argsort(keys)
        keys, weights, feature_hashes = (
            keys[order],
            weights[order],
            features[order] & (_FLAGS_PER_ROW - 1),
        )
        # A single-hash Bloom filter per row skips the search for features that cannot be in the other row.
        bloom_filter = np.zeros(len(vectors) * _FLAGS_PER_ROW, bool)
        bloom_filter[row_ids * _FLAGS_PER_ROW + feature_hashes] = True

        def compute_dot_products(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
            pair_ids = np.repeat(np.arange(len(shorter)), lengths[shorter])
            entries = concat_ranges(starts[shorter], lengths[shorter])
            candidates = np.flatnonzero(
                bloom_filter[
                    (longer * _FLAGS_PER_ROW)[pair_ids] + feature_hashes[entries]
                ]
            )
            pair_ids = pair_ids[candidates]
            entries = entries[candidates]
            probe_keys = keys[entries] + ((longer - shorter) << 32)[pair_ids]
            positions = np.searchsorted(keys[:-1], probe_keys)
            return np.bincount(
                pair_ids,
                weights[entries] * weights[positions] * (keys[positions] == probe_keys),
                len(shorter),
            )

        def compute_cosines(rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
            shorter, longer = np.where(
                lengths[rows_a] <= lengths[rows_b], (rows_a, rows_b), (rows_b, rows_a)
            )
            splits = 1 + np.flatnonzero(
                np.diff(np.cumsum(lengths[shorter]) // _ENTRIES_PER_STEP)
            )
            dot_products = np.concatenate(
                list(
                    map(
                        compute_dot_products,
                        np.split(shorter, splits),
                        np.split(longer, splits),
                    )
                )
            )
            # Round so that floating-point summation order does not affect tie-breaking between neighbours.
            return np.minimum(
                (dot_products / (norms[rows_a] * norms[rows_b])).round(14), 1
            )

        return compute_bounds, compute_cosines

    def compare_slices(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("item")
        items = vectors["item"].combine_chunks()
        slices = vectors["slice"].to_numpy()
        left = np.flatnonzero(slices == slices.min())
        right = np.flatnonzero(slices == slices.max())
        self_match_cols = pc.index_in(items, items.take(right)).fill_null(-1).to_numpy()
        compute_bounds, compute_cosines = make_scorers(vectors, right)
        thresholds = vectors["floor"].to_numpy() - 1e-12
        top_cosines = np.zeros((len(items), k))
        top_neighbours = np.zeros((len(items), k), np.int64)

        def find_candidates(
            bounds: np.ndarray, query_rows: np.ndarray, neighbours: np.ndarray
        ) -> np.ndarray:
            """Return a mask of bounds that meet their row's threshold. If many do, score the top pairs to raise it first."""
            is_candidate = bounds >= (thresholds[query_rows, None] - _TOLERANCE).astype(
                np.float32
            )
            if np.count_nonzero(is_candidate) > 8 * k * len(query_rows):
                top_candidates = neighbours[np.argpartition(bounds, -k, axis=1)[:, -k:]]
                min_cosines = (
                    compute_cosines(np.repeat(query_rows, k), top_candidates.ravel())
                    .reshape(-1, k)
                    .min(axis=1)
                )
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows], min_cosines - 1e-12
                )
                is_candidate = bounds >= (
                    thresholds[query_rows, None] - _TOLERANCE
                ).astype(np.float32)
            return is_candidate

        def update_top_k(
            query_rows: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray
        ) -> None:
            eligible = (cosines >= thresholds[query_rows]) & (cosines > 0)
            affected = np.unique(query_rows[eligible])
            query_rows = np.append(np.repeat(affected, k), query_rows[eligible])
            neighbours = np.append(top_neighbours[affected], neighbours[eligible])
            cosines = np.append(top_cosines[affected], cosines[eligible])
            order = np.lexsort((neighbours, -cosines, query_rows))
            top_indices = order[
                np.searchsorted(query_rows[order], affected)[:, None] + np.arange(k)
            ]
            top_cosines[affected], top_neighbours[affected] = (
                cosines[top_indices],
                neighbours[top_indices],
            )
            thresholds[affected] = np.maximum(
                thresholds[affected], top_cosines[affected, -1]
            )

        for chunk in np.split(left, range(_ROWS_PER_CHUNK, len(left), _ROWS_PER_CHUNK)):
            bounds, self_match_rows = compute_bounds(chunk), np.flatnonzero(
                self_match_cols[chunk] >= 0
            )
            bounds[self_match_rows, self_match_cols[chunk[self_match_rows]]] = -2
            is_candidate = find_candidates(bounds, chunk, right)
            if len(right) < len(items):
                is_candidate |= find_candidates(bounds.T, right, chunk).T
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right))
            cosines = compute_cosines(chunk[rows], right[columns])
            update_top_k(chunk[rows], right[columns], cosines)
            if len(right) < len(items):
                update_top_k(right[columns], chunk[rows], cosines)
        matches = np.nonzero(top_cosines)
        return pa.table(
            {
                "item": items.take(matches[0]),
                "neighbour": items.take(top_neighbours[matches]),
                "cosine": top_cosines[matches],
            }
        )

    return compare_slices
