"""A gated recurrent unit (GRU) language model in NumPy, with a class-factored softmax.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). A word's probability
is that of its frequency class times its probability within the class (Mikolov et al., "Extensions of Recurrent Neural
Network Language Model", 2011). Texts are packed into parallel *lanes* (the batch dimension) and processed one window
of time steps at a time.

The last class, the *tail*, is subdivided into groups, so it can hold many outputs at little cost. Words that share an
output are distinguished by a *mark*, which selects two hash embedding rows to add to their embedding (Svenstrup et al.,
"Hash Embeddings for Efficient Word Representations", 2017). A token id is ``output + n_outputs * mark``, where mark 0
means unmarked.
"""

import heapq
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np

from statustide.llm.texts import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

END = 0
Weights = dict[str, np.ndarray]

_TOKENS_PER_WINDOW = 8192
# Number of windows scored at once, so that even rare classes get a large batch of tokens.
_SCORING_WINDOWS = 4
# Number of logits or weights processed per block, sized to fit in the CPU cache.
_CACHE_BLOCK_ELEMENTS = 2**15
# Odds between this value and its reciprocal are safe from float32 overflow and underflow.
_MAX_ODDS = 1e30
_LEAST_LANES, _LEAST_UPDATES = 16, 100


def frequency_class_offsets(counts: np.ndarray, classes: int) -> np.ndarray:
    """Return offsets that partition the vocabulary into classes, with frequent words in smaller classes."""
    cumulative_mass = np.concatenate([[0], np.cumsum(np.sqrt(counts))])
    return np.unique(
        np.searchsorted(
            cumulative_mass, np.linspace(0, cumulative_mass[-1], classes + 1)
        )
    )


def initialize_weights(
    counts: np.ndarray,
    class_offsets: np.ndarray,
    embedding: int,
    hidden: int,
    seed: int,
    tail_groups: int = 1,
    mark_rows: int = 1,
) -> Weights:
    """Initialize weights to predict the unigram distribution of ``counts``. The last column of a layer is its bias.

    The last ``tail_groups`` ranges of ``class_offsets`` form the tail. The maximum mark is ``mark_rows`` squared.
    """

    def init_output_layer(priors: np.ndarray) -> np.ndarray:
        return np.pad(np.log(priors)[:, None], [(0, 0), (hidden, 0)])

    rng = np.random.default_rng(seed)
    class_counts = np.add.reduceat(counts, class_offsets[:-1])
    head, tail = np.split(class_counts, [-tail_groups])
    weights = {
        "embedding": rng.normal(0, 0.5, (len(counts), embedding)),
        "marks": np.zeros((2 * mark_rows, embedding)),
        "input": np.pad(
            rng.normal(0, embedding**-0.5, (3 * hidden, embedding)), [(0, 0), (0, 1)]
        ),
        "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        "classes": init_output_layer(np.append(head, tail.sum()) / counts.sum()),
        "groups": init_output_layer(tail / tail.sum()),
        "words": init_output_layer(
            counts / class_counts[offsets_to_parent_indices(class_offsets)]
        ),
    }
    # Tail words occur too rarely for training to overcome a random initialization.
    weights["embedding"][class_offsets[len(head)] :] = 0
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _softmax(
    layer: np.ndarray,
    offsets: np.ndarray,
    states: np.ndarray,
    wanted: np.ndarray,
    compute_gradients: bool,
    shift: bool = False,
) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Return the log probability of each target row of ``layer``, normalized within its range of ``offsets``.

    The targets in ``wanted`` must be sorted by range. With ``compute_gradients``, also return the loss gradients
    with respect to the layer and the states. Subtracting the maximum logit (``shift``) costs two extra passes,
    so it is only used as a fallback when the unshifted odds risk overflow or underflow.
    """
    target_ranges = offsets_to_parent_indices(offsets)[wanted]
    bounds = lengths_to_offsets(np.bincount(target_ranges))
    steps = np.maximum(_CACHE_BLOCK_ELEMENTS // np.diff(offsets), 1)
    starts = np.array(
        [offset for span in zip(bounds, bounds[1:], steps) for offset in range(*span)]
        + [len(wanted)]
    )
    block_ids = offsets_to_parent_indices(starts)
    block_sizes = np.diff(starts)
    block_ranges = target_ranges[starts[:-1]]
    flat_indices = (
        (wanted - offsets[target_ranges]) * block_sizes[block_ids]
        + np.arange(len(wanted))
        - starts[block_ids]
    )
    # Rescale to base 2 because exp2 is about twice as fast as exp.
    scaled_states = np.multiply(states.T, 1 / log(2), order="C")
    ones = np.ones(len(layer), states.dtype)
    target_odds, normalizers = np.empty((2, len(wanted)), states.dtype)
    grad_layer, grad_states = (
        (np.zeros_like(layer), np.empty_like(states))
        if compute_gradients
        else (None, None)
    )
    spans = map(
        slice, offsets[block_ranges].tolist(), offsets[block_ranges + 1].tolist()
    )
    with np.errstate(all="ignore"):
        for span, (start, stop) in zip(spans, pairwise(starts.tolist())):
            block_weights, target_indices = layer[span], flat_indices[start:stop]
            odds = block_weights @ scaled_states[:, start:stop]
            if shift:
                odds -= odds.max(axis=0)
            normalizer = ones[span].dot(
                np.exp2(odds, out=odds), out=normalizers[start:stop]
            )
            target_odds[start:stop] = block_target_odds = odds.take(target_indices)
            if compute_gradients:
                odds.put(target_indices, block_target_odds - normalizer)
                odds *= np.reciprocal(normalizer)
                grad_layer[span] += odds.dot(states[start:stop])
                odds.T.dot(block_weights, out=grad_states[start:stop])
    if not shift and not (
        normalizers.max(initial=1) < _MAX_ODDS
        and target_odds.min(initial=1) > 1 / _MAX_ODDS
    ):
        return _softmax(
            layer.astype(float),
            offsets,
            states.astype(float),
            wanted,
            compute_gradients,
            shift=True,
        )
    return np.log(target_odds) - np.log(normalizers), grad_layer, grad_states


def _fast_divmod(numbers: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders like ``np.divmod``, which lacks the fast path for a scalar divisor."""
    quotients = numbers // divisor
    return quotients, numbers - quotients * divisor


def _add_bias_column(rows: np.ndarray) -> np.ndarray:
    """Append a column of ones for the bias term."""
    return np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]`` in place, accumulating over duplicate indices."""
    flat_indices = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply an AdaGrad update in place, in blocks of rows that fit in the CPU cache."""
    block_size = max(_CACHE_BLOCK_ELEMENTS // weights.shape[1], 1)
    for rows in (
        slice(start, start + block_size) for start in range(0, len(weights), block_size)
    ):
        step = gradient[rows]
        scale = np.square(gradient[rows])
        accumulator[rows] += scale
        step /= np.sqrt(accumulator[rows], out=scale)
        step *= learning_rate
        weights[rows] -= step


class _CellWeights(NamedTuple):
    """The recurrent and input weight matrices for the update gate, reset gate and candidate state."""

    recurrent: np.ndarray
    direct: np.ndarray


class GRU:
    """A language model over token ids. Each text ends with ``END``, which resets the hidden state when read."""

    def __init__(self, weights: Weights, class_offsets: np.ndarray) -> None:
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._class_offsets = class_offsets
        self._class_of = offsets_to_parent_indices(class_offsets).astype(np.int16)
        self._hidden = weights["recurrent"].shape[1]
        self._squared_gradients = {
            name: np.ones_like(value) for name, value in weights.items()
        }

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state, with one row per lane."""
        return np.zeros((batch_size, self._hidden), self.weights["recurrent"].dtype)

    def _by_unit(self, name: str) -> np.ndarray:
        """Reshape a cell layer into three matrices: update gate, reset gate and candidate state."""
        return self.weights[name].reshape(3, self._hidden, -1)

    def _cell(self) -> _CellWeights:
        # Halve the gate weights because sigmoid(x) is computed as (1 + tanh(x / 2)) / 2.
        scales = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        return _CellWeights(
            *(
                (scales * self._by_unit(name)).mT.copy()
                for name in ("recurrent", "input")
            )
        )

    def _rows(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's embedding row, the positions of marked tokens, and their two hash embedding rows."""
        marks, rows = _fast_divmod(tokens.ravel(), len(self._class_of))
        marked_indices = np.flatnonzero(marks)
        n_buckets = len(self.weights["marks"]) // 2
        first_bucket, second_bucket = _fast_divmod(marks[marked_indices] - 1, n_buckets)
        return rows, marked_indices, np.stack([first_bucket, n_buckets + second_bucket])

    def _embed(
        self, rows: np.ndarray, marked_indices: np.ndarray, mark_rows: np.ndarray
    ) -> np.ndarray:
        embedded = self.weights["embedding"].take(rows, axis=0)
        embedded[marked_indices] += (
            self.weights["marks"].take(mark_rows, axis=0).sum(axis=0)
        )
        return _add_bias_column(embedded)

    def _unroll(
        self,
        cell: _CellWeights,
        inputs: np.ndarray,
        state: np.ndarray,
        cache: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass on (steps, lanes) tokens and return one output row per token and the final state."""
        outputs = np.ones((*inputs.shape, self._hidden + 1), state.dtype)
        state = state.copy()
        embeddings = self._embed(*self._rows(inputs)).reshape(*inputs.shape, -1)
        for embedded, is_end, output in zip(
            embeddings, inputs == END, outputs[:, :, :-1]
        ):
            prev_state = state
            prev_state[is_end] = 0
            activations = prev_state @ cell.recurrent
            input_proj = embedded @ cell.direct
            gates = activations[:2]
            gates += input_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset, hidden_proj = activations
            candidate = reset * hidden_proj
            candidate += input_proj[2]
            state = np.tanh(candidate, out=candidate) - prev_state
            state *= update
            state += prev_state
            output[:] = state
            if cache is not None:
                cache.append((embedded, is_end, prev_state, activations, candidate))
        return outputs.reshape(inputs.size, -1), state

    def _predict(
        self, outputs: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> np.ndarray:
        """Return the targets' ``log_probabilities``, storing layer and output gradients in ``gradients`` if given."""
        _, targets = _fast_divmod(targets, len(self._class_of))
        order = np.argsort(self._class_of[targets], kind="stable")
        outputs = outputs.take(order, axis=0)
        targets = targets[order]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        classes = self._class_of[targets].astype(np.int64)
        grad_outputs = gradients and np.zeros_like(outputs)
        class_scores, within_class_scores = scores = np.zeros(
            (2, len(targets)), outputs.dtype
        )
        tail_class = len(self.weights["classes"]) - 1
        n_groups = len(self.weights["groups"])
        for name, offsets, rows, layer_targets, layer_scores in (
            (
                "classes",
                np.array([0, tail_class + 1]),
                slice(None),
                np.minimum(classes, tail_class),
                class_scores,
            ),
            (
                "groups",
                np.array([0, n_groups]),
                slice(classes.searchsorted(tail_class), None),
                classes - tail_class,
                within_class_scores,
            ),
            ("words", self._class_offsets, slice(None), targets, within_class_scores),
        ):
            log_probs, *softmax_grads = _softmax(
                self.weights[name],
                offsets,
                outputs[rows],
                layer_targets[rows],
                bool(gradients),
            )
            layer_scores[rows] += log_probs
            if gradients:
                gradients[name], grad_states = softmax_grads
                grad_outputs[rows] += grad_states
        if gradients:
            gradients["outputs"] = grad_outputs[:, :-1][inverse_order]
        return scores.take(inverse_order, axis=1)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return a window's total loss, its gradients truncated at the window's first step, and the final state."""
        hidden_size, cache = self._hidden, []
        gradients = {
            name: np.zeros_like(self.weights[name])
            for name in ("embedding", "marks", "input", "recurrent")
        }
        outputs, state = self._unroll(self._cell(), inputs, state, cache)
        loss = -self._predict(outputs, targets.ravel(), gradients).sum()
        grad_outputs = gradients.pop("outputs").reshape(*inputs.shape, hidden_size)

        recurrent_weights = self._by_unit("recurrent")
        input_weights = self._by_unit("input")[:, :, :-1].copy()
        grad_recurrent, grad_input = (
            gradients[name].reshape(3, hidden_size, -1)
            for name in ("recurrent", "input")
        )
        grad_state = np.zeros_like(state)
        grad_update, grad_reset, grad_candidate = grad_preactivations = np.empty(
            (3, *state.shape), state.dtype
        )
        grad_embedded = np.empty((*inputs.shape, input_weights.shape[2]), state.dtype)
        for step in reversed(range(len(inputs))):
            embedded, is_end, prev_state, (update, reset, hidden_proj), candidate = (
                cache[step]
            )
            grad_state += grad_outputs[step]
            gated_grad = grad_state * update
            grad_state -= gated_grad
            np.multiply(gated_grad, 1 - candidate * candidate, out=grad_candidate)
            grad_hidden_proj = grad_candidate * reset
            np.multiply(grad_hidden_proj * hidden_proj, 1 - reset, out=grad_reset)
            np.multiply(grad_state * update, candidate - prev_state, out=grad_update)
            grad_input += grad_preactivations.mT @ embedded
            np.add.reduce(grad_preactivations @ input_weights, out=grad_embedded[step])
            # The previous state affects the candidate only through the reset gate.
            grad_preactivations[2] = grad_hidden_proj
            grad_recurrent += grad_preactivations.mT @ prev_state
            for contribution in grad_preactivations @ recurrent_weights:
                grad_state += contribution
            grad_state[is_end] = 0

        rows, marked_indices, mark_rows = self._rows(inputs)
        grad_embedded = grad_embedded.reshape(inputs.size, -1)
        _scatter_add(gradients["embedding"], rows, grad_embedded)
        for bucket_rows in mark_rows:
            _scatter_add(
                gradients["marks"],
                bucket_rows,
                grad_embedded.take(marked_indices, axis=0),
            )
        return float(loss), gradients, state

    def train(self, tokens: np.ndarray, window: int, learning_rate: float) -> None:
        """Train on concatenated texts using truncated backpropagation through time and AdaGrad."""
        batch_size = max(
            min(len(tokens) // (window * _LEAST_UPDATES), _TOKENS_PER_WINDOW // window),
            _LEAST_LANES,
        )
        shape = batch_size, -(-len(tokens) // batch_size)
        # Pad the last lane by wrapping around to the first tokens.
        inputs, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(tokens, 1), tokens)
        )
        state = self.blank_state(batch_size)
        for steps in (
            slice(start, start + window) for start in range(0, len(inputs), window)
        ):
            _, gradients, state = self.backpropagate(
                inputs[steps], targets[steps], state
            )
            for name, gradient in gradients.items():
                _adagrad_step(
                    self.weights[name],
                    self._squared_gradients[name],
                    gradient,
                    learning_rate,
                )

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log likelihood of each text."""
        return np.bincount(
            offsets_to_parent_indices(offsets),
            self.log_probabilities(tokens, offsets).sum(axis=0),
        )

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return two rows of natural log probabilities: each token's class, and its output within that class.

        Each text is assigned to a single lane, whose hidden state carries over between windows.
        """
        lengths = np.diff(offsets)
        batch_size = min(
            -(-len(tokens) // int(lengths.max())), _TOKENS_PER_WINDOW // _LEAST_LANES
        )
        free_slots = list(range(batch_size))
        text_starts = np.empty(len(lengths), np.int64)
        for text_index in np.argsort(-lengths, kind="stable"):
            text_starts[text_index] = heapq.heapreplace(
                free_slots, free_slots[0] + batch_size * int(lengths[text_index])
            )
        text_indices, steps = expand_ranges(np.zeros_like(lengths), lengths)
        flat_indices = text_starts[text_indices] + batch_size * steps
        packed_tokens = np.full(
            (2 + flat_indices.max() // batch_size, batch_size), END, np.int64
        )
        packed_tokens[1:].ravel()[flat_indices] = tokens

        cell = self._cell()
        state = self.blank_state(batch_size)
        scores = []
        window = _SCORING_WINDOWS * _TOKENS_PER_WINDOW // batch_size
        for start in range(0, len(packed_tokens) - 1, window):
            outputs, state = self._unroll(
                cell, packed_tokens[:-1][start : start + window], state
            )
            scores.append(
                self._predict(
                    outputs, packed_tokens[1:][start : start + window].ravel()
                )
            )
        return np.hstack(scores).take(flat_indices, axis=1)
