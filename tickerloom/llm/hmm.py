"""Hidden Markov model computations, vectorised across many symbol sequences.

The scaled recursions follow Rabiner, "A Tutorial on Hidden Markov Models" (1989). Long sequences
are split into segments that are processed in batches. Each segment's transfer matrix propagates
the forward and backward vectors across boundaries, so results do not depend on the split points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickerloom.llm.arrays import (
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
    offsets_to_row_indices,
)

# A transfer matrix costs more than both recursions, so texts are split only when too few would
# otherwise fit in a batch. The cost is per symbol, so texts that are split use short segments.
SEGMENT_SYMBOLS = 2**14
_CUT_SYMBOLS = 512

# The backward pass needs every forward step, so training holds this many symbols per batch.
_SYMBOLS_AT_ONCE = 2**19
# More segments per batch would save few calls and evict a step's rows from the CPU cache.
_SEGMENTS_AT_ONCE = 512
_TRANSFERS_AT_ONCE = 256
_ROWS_IN_CACHE = 2048
# Rescaling interval. A product of this few factors cannot underflow.
_STEPS_UNSCALED = 4
_STAY_AT_FIRST = 0.98


class _Segments(NamedTuple):
    """Segment metadata with one row per segment, sorted by descending length.

    `behind` is the distribution of a segment's first state, given all earlier symbols. `ahead` is
    proportional to the probability of all later symbols, given the state following the segment.
    """

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens: np.ndarray
    goes_on: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray

    def only(self, selection: slice | np.ndarray) -> _Segments:
        return self._make(field[selection] for field in self)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and emission probabilities.

    All transition probabilities must be nonzero, which holds for the models built here.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, states: int, frequencies: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with randomly perturbed symbol frequencies and sticky transitions."""
        noise = np.random.default_rng(seed).exponential(size=(states, len(frequencies)))
        transitions = _STAY_AT_FIRST * np.eye(states) + (1 - _STAY_AT_FIRST) / states
        return cls(
            np.full(states, 1 / states), transitions, _normalise(frequencies * noise)
        )

    @classmethod
    def estimated(
        cls, counts: np.ndarray, pseudo_counts: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from summed `expected_counts` (the M-step).

        Each symbol's pseudo count is distributed across the states.
        """
        states = len(counts)
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + states], axis=1
        )
        state_weights = _normalise(emission_counts.sum(axis=1) + 1)
        emissions = _normalise(emission_counts + np.outer(state_weights, pseudo_counts))
        return cls(
            _normalise(start_counts[:, 0] + 1),
            _normalise(transition_counts + 1 / states),
            emissions,
        )

    def log10_likelihoods(
        self,
        offsets: np.ndarray,
        symbols: np.ndarray,
        max_length: int = SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        segments = self._segments(offsets, symbols, max_length)
        totals = np.zeros(len(segments.starts))
        buffer = self._room(segments)
        for batch in _batch_segments(segments.lengths):
            steps, *_, scales = self._forward(symbols, segments.only(batch), buffer)
            num_active = np.array([step.stop - step.start for step in steps])
            totals[batch] = np.bincount(
                concat_ranges(np.zeros_like(num_active), num_active), np.log10(scales)
            )
        return np.bincount(segments.sequences, totals, len(offsets) - 1)

    def expected_counts(
        self,
        offsets: np.ndarray,
        symbols: np.ndarray,
        max_length: int = SEGMENT_SYMBOLS,
    ) -> np.ndarray:
        """Return the expected start, transition and emission counts per state (the E-step)."""
        segments = self._segments(offsets, symbols, max_length)
        states = len(self.initial)
        counts = np.zeros((states, 1 + states + self.emissions.shape[1]))
        buffer = self._room(segments)
        for batch in _batch_segments(segments.lengths):
            counts += self._forward_backward(symbols, segments.only(batch), buffer)
        return counts

    def _segments(
        self, offsets: np.ndarray, symbols: np.ndarray, max_length: int
    ) -> _Segments:
        """Split sequences into segments and propagate forward and backward vectors between them."""
        limits = np.where(
            np.diff(offsets) > max_length, min(max_length, _CUT_SYMBOLS), max_length
        )
        num_segments = -(-np.diff(offsets) // limits)
        seq_ids = np.repeat(np.arange(len(num_segments)), num_segments)
        starts = offsets[seq_ids] + limits[seq_ids] * concat_ranges(
            np.zeros_like(num_segments), num_segments
        )
        remaining = offsets[seq_ids + 1] - starts
        lengths = np.minimum(remaining, limits[seq_ids])
        has_next = remaining > limits[seq_ids]
        is_first = starts == offsets[seq_ids]
        longest_first = np.argsort(-lengths, kind="stable")

        linked = longest_first[(has_next | ~is_first)[longest_first]]
        transfers = dict(
            zip(linked, self._transfers(symbols, starts[linked], lengths[linked]))
        )
        forward = np.tile(self.initial, (len(starts), 1))
        backward = np.ones_like(forward)
        for i in np.flatnonzero(has_next):
            forward[i + 1] = _normalise(forward[i] @ transfers[i])
        for i in np.flatnonzero(has_next)[::-1]:
            backward[i] = _normalise(transfers[i + 1] @ backward[i + 1])
        fields = seq_ids, starts, lengths, is_first, has_next, forward, backward
        return _Segments(*fields).only(longest_first)

    def _room(self, segments: _Segments) -> np.ndarray:
        """Allocate a buffer for one batch of alphas. Reusing it avoids mapping new memory pages."""
        num_rows = max(
            min(segments.lengths.sum(), _SYMBOLS_AT_ONCE),
            segments.lengths.max(initial=0),
        )
        return np.empty((num_rows, len(self.initial)))

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each segment's transfer matrix, P(symbols, next state | first state) up to scale."""
        states = len(self.initial)
        for i in range(0, len(starts), _TRANSFERS_AT_ONCE):
            batch_starts, batch_lengths = (
                arr[i : i + _TRANSFERS_AT_ONCE] for arr in (starts, lengths)
            )
            # Axes: (current state, first state, segment).
            transfers = np.repeat(np.eye(states)[:, :, None], len(batch_starts), axis=2)
            products = transfers.copy()
            for step, count in enumerate(_active_segment_counts(batch_lengths)):
                if count < len(batch_starts):
                    transfers[:, :, count : len(batch_starts)] = products[:, :, count:]
                    batch_starts = batch_starts[:count]
                    products = products[:, :, :count].copy()
                emission_probs = self.emissions.take(
                    symbols[batch_starts + step], axis=1
                )
                if step % _STEPS_UNSCALED == 0:
                    emission_probs /= products[:, 0].sum(axis=0)
                products *= emission_probs[:, None]
                products = self.transitions.T.dot(products.reshape(states, -1))
                products = products.reshape(states, states, count)
            transfers[:, :, : len(batch_starts)] = products
            yield from transfers.T

    def _forward(
        self,
        symbols: np.ndarray,
        segments: _Segments,
        buffer: np.ndarray,
        scale_every: int = 1,
    ) -> tuple[list[slice], np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass.

        Returns the row slice of each step, and the symbol, scaled alphas and scale of each row.
        A step has one row per active segment, and the active segments are always the leading ones.
        The product of the scales equals a segment's likelihood only if every step is scaled.
        """
        num_active = np.array(_active_segment_counts(segments.lengths))
        steps = [
            slice(*bounds)
            for bounds in pairwise(counts_to_offsets(num_active).tolist())
        ]
        segment_ids = concat_ranges(np.zeros_like(num_active), num_active)
        observed = symbols[
            segments.starts[segment_ids]
            + offsets_to_row_indices(counts_to_offsets(num_active))
        ].astype(np.intp)
        # Use "clip" because `take` writes to a temporary copy first in its default mode.
        alphas = np.ascontiguousarray(self.emissions.T).take(
            observed, 0, buffer[: len(observed)], "clip"
        )
        scales = np.ones((len(observed), 1))
        ones = np.ones((len(self.initial), 1))
        predicted = segments.behind
        for i, step in enumerate(steps):
            alpha = alphas[step]
            alpha *= predicted[: len(alpha)]
            if i % scale_every == 0:
                alpha /= alpha.dot(ones, scales[step])
            predicted = alpha.dot(self.transitions)
        return steps, observed, alphas, scales[:, 0]

    def _forward_backward(
        self, symbols: np.ndarray, segments: _Segments, buffer: np.ndarray
    ) -> np.ndarray:
        """Compute the expected counts for a batch of segments with the forward-backward algorithm.

        The backward pass uses each state's posterior-to-prediction ratio instead of betas. That
        ratio cancels the alphas' scale, so they are rescaled only often enough to avoid underflow.
        """
        steps, observed, probs, _ = self._forward(
            symbols, segments, buffer, _STEPS_UNSCALED
        )
        last_rows = np.array([step.start for step in steps])[segments.lengths - 1]
        last_rows += np.arange(len(last_rows))
        last_alphas = probs[last_rows]
        last_betas = segments.ahead @ self.transitions.T
        last_alphas /= (last_alphas * last_betas).sum(axis=1, keepdims=True)
        transition_weights, probs[last_rows] = (
            last_alphas[segments.goes_on].T @ segments.ahead[segments.goes_on],
            last_alphas * last_betas,
        )

        transitions_t = np.ascontiguousarray(self.transitions.T)
        for next_step, step in pairwise(reversed(steps)):
            alpha = probs[step.start : step.start + next_step.stop - next_step.start]
            posterior_ratio = probs[next_step] / alpha.dot(self.transitions)
            transition_weights += alpha.T.dot(posterior_ratio)
            alpha *= posterior_ratio.dot(transitions_t)

        emission_counts = _sums_by_symbol(observed, probs, self.emissions.shape[1])
        start_counts = segments.opens @ probs[steps[0]]
        return np.column_stack(
            [start_counts, transition_weights * self.transitions, emission_counts.T]
        )


def _batch_segments(lengths: np.ndarray) -> Iterator[slice]:
    """Slice segments into batches bounded by both segment count and total symbols."""
    min_size = _SYMBOLS_AT_ONCE // _SEGMENTS_AT_ONCE
    return slice_by_size(np.maximum(lengths, min_size), _SYMBOLS_AT_ONCE)


def _sums_by_symbol(
    observed: np.ndarray, rows: np.ndarray, symbol_count: int
) -> np.ndarray:
    """Sum rows by symbol, viewing column pairs as complex numbers where possible to add both at once."""
    rows = rows if rows.shape[1] % 2 else rows.view(np.complex128)
    flat_indices = np.arange(symbol_count * rows.shape[1]).reshape(symbol_count, -1)
    sums = np.zeros(flat_indices.size, rows.dtype)
    for start in range(0, len(observed), _ROWS_IN_CACHE):
        chunk = slice(start, start + _ROWS_IN_CACHE)
        np.add.at(
            sums,
            flat_indices.take(observed[chunk], axis=0).ravel(),
            rows[chunk].ravel(),
        )
    return sums.view(np.float64).reshape(symbol_count, -1)


def _active_segment_counts(lengths: np.ndarray) -> list[int]:
    """Count the active segments at each step. `lengths` must be sorted in descending order."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
