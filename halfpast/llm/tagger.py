"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Tags use the BIO scheme: 0 is outside, and ``2k + 1`` and ``2k + 2`` begin and continue a span of
kind k. The batch is the last axis of every array, and both LSTM directions run in the same loop.
As in the paper, the input and forget gates are coupled.
The activation is the inverse square root unit (ISRU). It trains as well as tanh, which would
account for half of the scan time on CPUs without wide SIMD units.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from halfpast.llm.columns import code_points

# Each sliding window scores STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 256, 32

_WINDOWS_PER_BATCH = 600
_N_SYMBOLS = 128
_BATCH = 32
_LEARNING_RATE = 0.03
_MAX_GRADIENT = 5.0

# Letters are lowercased. Digits share one symbol and non-ASCII characters another. 0 is padding.
_SYMBOLS = np.uint8(
    [ord("0" if chr(code).isdigit() else chr(code).lower()) for code in range(128)]
)


class Span(NamedTuple):
    """A half-open range of code points ``[start, end)`` in a text, with its ``kind`` index."""

    kind: int
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


def encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(code_points(text), mode="clip")


class Tagger(NamedTuple):
    """BiLSTM-CRF model weights.

    ``gates`` maps the hidden state, the embedding and a constant 1 (for the bias) to the input
    gate, the output gate and the candidate cell state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_kinds: int, units: int, embedding_dim: int = 8) -> Tagger:
        """Create a tagger with seeded random weights that predicts no spans."""
        rng = np.random.default_rng(0)
        n_tags = 2 * n_kinds + 1
        gates = rng.normal(0, 0.15, (2, 3 * units, units + embedding_dim + 1))
        gates[:, :units, -1] = -0.8
        weights = (
            rng.normal(0, 0.7, (embedding_dim, _N_SYMBOLS)),
            gates,
            rng.normal(0, 0.05, (2, n_tags, units)),
            3.0 * (np.arange(n_tags) == 0),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def train(
        cls, examples: Sequence[Example], n_kinds: int, n_steps: int, units: int
    ) -> Tagger:
        """Train on short labelled texts by maximum likelihood with Adam. Spans must not overlap."""
        tagger = cls.untrained(n_kinds, units)
        if not any(spans for _, spans in examples):
            return tagger
        symbols, tags = _encode_examples(examples)
        rng = np.random.default_rng(0)
        first_moments, second_moments = (
            [np.zeros_like(array) for array in tagger] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_idx = rng.integers(len(examples), size=_BATCH)
            _, grads = tagger.loss_and_gradients(
                symbols[:, batch_idx], tags[:, batch_idx]
            )
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            learning_rate = _LEARNING_RATE * min(1, 2.02 - 2 * step / n_steps)
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weights, grad, m, v in zip(
                tagger, grads, first_moments, second_moments, strict=True
            ):
                clipped_grad = grad * (_MAX_GRADIENT / max(grad_norm, _MAX_GRADIENT))
                m += 0.1 * (clipped_grad - m)
                v += 0.01 * (clipped_grad * clipped_grad - v)
                weights -= learning_rate * m / (np.sqrt(v) + 1e-7)
        return tagger

    def find(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield the predicted spans for each text.

        Overlapping windows are batched across texts for scoring. Each character takes its scores
        from the window in which it is most central. Viterbi decoding finds a single path for the
        whole text, so spans can cross window boundaries.
        """
        pending_texts, n_windows = [], 0
        for text in texts:
            pending_texts.append(text)
            n_windows += _count_windows(text)
            if n_windows >= _WINDOWS_PER_BATCH:
                yield from self._find_together(pending_texts)
                pending_texts, n_windows = [], 0
        if pending_texts:
            yield from self._find_together(pending_texts)

    def _find_together(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        windows = np.concatenate([_split_into_windows(text) for text in texts])
        batches = np.array_split(windows, max(len(windows) // _WINDOWS_PER_BATCH, 1))
        batch_scores = [self.scores(batch.T, MARGIN) for batch in batches]
        scores = (
            np.concatenate(batch_scores, axis=2)
            if len(batch_scores) > 1
            else batch_scores[0]
        )
        gains = compute_span_gains(scores, self.transitions).T.ravel()
        offset = 0
        for text in texts:
            spans = []
            for start, end in find_candidate_segments(
                gains[offset : offset + len(text)], self.transitions
            ):
                window_idx, positions = np.divmod(
                    np.arange(offset + start, offset + end), STRIDE
                )
                spans += _tags_to_spans(
                    viterbi(scores[positions, :, window_idx], self.transitions), start
                )
            yield spans
            offset += _count_windows(text) * STRIDE

    def scores(
        self, symbols: np.ndarray, margin: int = 0, tape: list | None = None
    ) -> np.ndarray:
        """Compute emission scores per position and tag, excluding the context-only margins.

        If given, ``tape`` records the activations needed for backpropagation. Direction is the
        middle axis here so that each gate is a contiguous block NumPy can update without copying.
        """
        (length, batch_size), units, dtype = (
            symbols.shape,
            self.emission.shape[2],
            self.bias.dtype,
        )
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1).astype(
            np.intp, order="C"
        )
        inputs = np.zeros((self.gates.shape[2], 2, batch_size), dtype)
        inputs[-1] = 1
        hidden = inputs[:units]
        embedded = inputs[units:-1]
        cell, scratch = np.zeros((2, units, 2, batch_size), dtype)
        gates, preactivations = np.empty((2, 3 * units, 2, batch_size), dtype)
        sigmoid_gates, (input_gate, output_gate, candidate) = gates[
            : 2 * units
        ], np.split(gates, 3)
        emissions = np.empty((2, len(self.bias), batch_size), dtype)
        scores = np.empty((length - 2 * margin, len(self.bias), batch_size), dtype)
        scores[:] = self.bias[:, None]
        for step in range(length - margin):
            self.embedding.take(bidir_symbols[step], axis=1, out=embedded, mode="wrap")
            np.matmul(
                self.gates, inputs.swapaxes(0, 1), out=preactivations.swapaxes(0, 1)
            )
            _isru(preactivations, out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            if tape is not None:
                tape.append(
                    [array.swapaxes(0, 1).copy() for array in (inputs, gates, cell)]
                )
            candidate -= cell
            candidate *= input_gate
            cell += candidate
            np.multiply(output_gate, _isru(cell, out=scratch), out=hidden)
            if step >= margin:
                forward, backward = np.matmul(
                    self.emission, hidden.swapaxes(0, 1), out=emissions
                )
                scores[step - margin] += forward
                scores[margin + ~step] += backward
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Tagger]:
        """Compute mean negative log-likelihood and gradients by backpropagation through time."""
        tape, units = [], self.emission.shape[2]
        loss, d_scores, d_transitions = _crf_loss(
            self.scores(symbols, 0, tape), self.transitions, tags
        )
        inputs, gates, prev_cell = map(np.stack, zip(*tape, strict=True))
        input_gate, output_gate, candidate = np.split(gates, 3, axis=2)
        forget_gate = 1 - input_gate
        cell_delta = candidate - prev_cell
        cell_activation = _isru(prev_cell + input_gate * cell_delta)

        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_states = self.emission.mT @ d_outputs
        dh_dc = output_gate * _isru_derivative(cell_activation)
        d_gates = np.concatenate(
            [cell_delta, cell_activation, input_gate * _isru_derivative(candidate)],
            axis=2,
        )
        d_gates[:, :, : 2 * units] *= 0.5 * _isru_derivative(
            2 * gates[:, :, : 2 * units] - 1
        )
        d_inputs = np.empty_like(inputs)
        gate_weights_t = np.ascontiguousarray(self.gates.mT)
        d_hidden = d_cell = 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_hidden + d_hidden_states[step]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_hidden, d_cell], axis=1)
            np.matmul(gate_weights_t, d_gates[step], out=d_inputs[step])
            d_hidden = d_inputs[step, :, :units]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (d_inputs[:, 0, units:-1] + d_inputs[::-1, 1, units:-1]).swapaxes(
            0, 1
        )
        return loss, Tagger(
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), _N_SYMBOLS)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ (output_gate * cell_activation).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2)),
            d_transitions,
        )


def compute_span_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on any span tag's gain over tag 0 per position. Tags are on axis 1."""
    transition_gains = transitions.max(axis=0) - transitions[0, 0]
    span_tag_scores = (
        scores[:, tag] + transition_gains[tag]
        for tag in range(1, len(transition_gains))
    )
    return reduce(np.maximum, span_tag_scores) - scores[:, 0]


def find_candidate_segments(
    gains: np.ndarray, transitions: np.ndarray
) -> list[list[int]]:
    """Return the segments of a text outside which the best path is guaranteed to have tag 0.

    The best path leaves tag 0 only for runs with a net gain. Few positions fall in such runs, and
    running Viterbi on these segments alone gives the same path as decoding the whole text.
    """
    exit_gain = transitions[1:, 0].max() - transitions[0, 0]
    if gains.max(initial=-np.inf) + max(exit_gain, 0) < 0:
        return []
    prefix_sums = np.append(0, gains.cumsum(dtype=np.float64))
    best_run_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    boundaries = np.flatnonzero(
        np.diff(best_run_gains + exit_gain >= 0, prepend=False, append=False)
    )
    return boundaries.reshape(-1, 2).tolist()


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Decode the most likely tags of a segment bounded by tag 0, given a score row per position."""
    best_scores = transitions[0].astype(np.float64) + scores[0]
    backpointers = []
    for row in scores[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + row
    path = [int((best_scores + transitions[:, 0]).argmax())]
    for prev_tags in reversed(backpointers):
        path.append(int(prev_tags[path[-1]]))
    return path[::-1]


def _isru(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Apply the ISRU activation ``x / sqrt(1 + x**2)``. ``out`` must not alias ``values``."""
    out = np.multiply(values, values, out=out)
    out += 1
    return np.divide(values, np.sqrt(out, out=out), out=out)


def _isru_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_isru` from its output values."""
    one_minus_sq = np.maximum(1 - activations * activations, 0)
    return one_minus_sq * np.sqrt(one_minus_sq)


def _crf_loss(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray) -> tuple:
    """Return the mean CRF loss and its gradients with respect to the scores and transitions."""
    length, n_tags, batch_size = scores.shape
    one_hot = (
        np.pad(tags, ((1, 1), (0, 0)))[:, None] == np.arange(n_tags)[:, None]
    ).astype(float)
    exp_scores = np.concatenate(
        [one_hot[:1], np.exp(scores, dtype=float), one_hot[-1:]]
    )
    exp_transitions = np.exp(transitions, dtype=float)

    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.ones((length + 2, 1, batch_size))
    for step in range(1, length + 2):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in reversed(range(length + 1)):
        backward[step] = exp_transitions @ (exp_scores[step + 1] * backward[step + 1])

    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot[1:-1] * scores).sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = ((forward * backward - one_hot)[1:-1] / batch_size).astype(scores.dtype)
    return loss / batch_size, d_scores, (expected_counts - observed_counts) / batch_size


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    shape = max(len(text) for text, _ in examples), len(examples)
    symbols = np.zeros(shape, np.uint8)
    tags = np.zeros(shape, np.uint8)
    for example_idx, (text, spans) in enumerate(examples):
        left_pad = (shape[0] - len(text)) // 2
        symbols[left_pad : left_pad + len(text), example_idx] = encode_symbols(text)
        for kind, start, end in spans:
            tags[left_pad + start : left_pad + end, example_idx] = 2 * kind + 2
            tags[left_pad + start, example_idx] = 2 * kind + 1
    return symbols, tags


def _count_windows(text: str) -> int:
    return max(math.ceil(len(text) / STRIDE), 1)


def _split_into_windows(text: str) -> np.ndarray:
    rows = np.zeros((_count_windows(text) + 1, STRIDE), np.uint8)
    rows.ravel()[MARGIN : MARGIN + len(text)] = encode_symbols(text)
    return np.concatenate([rows[:-1], rows[1:, : 2 * MARGIN]], axis=1)


def _tags_to_spans(tags: list[int], start: int) -> list[Span]:
    spans: list[Span] = []
    for position, tag in enumerate(tags, start):
        kind, is_inside_tag = divmod(tag - 1, 2)
        if (
            is_inside_tag
            and spans
            and (spans[-1].kind, spans[-1].end) == (kind, position)
        ):
            spans[-1] = Span(kind, spans[-1].start, position + 1)
        elif tag:
            spans.append(Span(kind, position, position + 1))
    return spans
