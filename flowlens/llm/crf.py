"""A linear-chain conditional random field (CRF) for word-level sequence labelling.

Each word is represented by hashed features: the word itself (the lexicon), its prefixes and suffixes of one to three
characters, and its character trigrams. Transitions between adjacent labels are learned jointly with feature weights.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from flowlens.llm.arrays import counts_to_bounds, mix64, run_start_mask, concat_ranges
from flowlens.llm.words import UTF8_START_BYTES, Words, hash_ranges, byte_class_mask

FEATURE_SLOTS = 2**18
AFFIX_SIZES = (1, 2, 3)
GRAM_SIZE = 3
LEARNING_RATE = 0.25
STEPS_PER_LABEL = 10
# Segment length for vectorized message passing. It affects only speed, not the result.
SEGMENT_WORDS = 128


@dataclass(frozen=True)
class Chains:
    """Word sequences in a block, stored as concatenated word indices (`members`) and sequence offsets (`bounds`)."""

    members: np.ndarray
    bounds: np.ndarray


class WordFeatures:
    """Hashed features for a selection of words, computed once per distinct word (word type, or `kind`)."""

    def __init__(self, words: Words, members: np.ndarray):
        hashes = words.hashes[members]
        order = np.argsort(hashes)
        is_run_start = run_start_mask(hashes[order])
        unique_words = members[order[is_run_start]]
        self.kind_of = np.empty(len(members), dtype=np.int64)
        self.kind_of[order] = np.cumsum(is_run_start) - 1
        self.n_kinds = len(unique_words)
        self.kinds, self.slots = _hash_features(
            words.data, words.start[unique_words], words.end[unique_words]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word type and label."""
        return np.column_stack(
            [np.bincount(self.kinds, row[self.slots], self.n_kinds) for row in weights]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Accumulate per-word, per-label errors into the gradient of the feature weights."""
        errors_by_type = (
            np.bincount(self.kind_of, column, self.n_kinds) for column in errors.T
        )
        return np.stack(
            [
                np.bincount(self.slots, error[self.kinds], FEATURE_SLOTS)
                for error in errors_by_type
            ]
        )


@dataclass(frozen=True)
class ChainModel:
    """CRF log-potentials for label-feature pairs, label transitions and the initial label of a sequence."""

    weights: np.ndarray
    transitions: np.ndarray
    opening: np.ndarray

    def marginals(
        self, features: WordFeatures, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's marginal label probabilities and the expected transition counts."""
        scores = features.scores(self.weights)
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -30)
        ).astype(np.float32)
        emissions = potentials.take(features.kind_of, axis=0)
        emissions[offsets[:-1]] *= np.exp(self.opening).astype(np.float32)
        return forward_backward(
            emissions, np.exp(self.transitions).astype(np.float32), offsets
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals and expected transition counts over whole sequences from positive potentials."""
    ones = np.ones((len(transitions), 1), dtype=emissions.dtype)
    forward = _compute_forward_messages(emissions, transitions, offsets)
    backward = (
        _compute_forward_messages(
            emissions[::-1].copy(), transitions.T.copy(), len(emissions) - offsets[::-1]
        )[::-1]
        * emissions
    )
    backward /= (forward * backward) @ ones
    alpha = forward * emissions
    alpha /= alpha @ (transitions @ ones)
    alpha[offsets[1:] - 1] = 0
    return forward * backward, (alpha[:-1].T @ backward[1:]) * transitions


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message: its label distribution given the preceding words in its sequence.

    To avoid one NumPy call per word on long sequences, a scan starts from a uniform message every `SEGMENT_WORDS`
    words, and all scans advance in lockstep. Each continues into the following segments, overwriting their messages
    until its own matches the stored one within rounding error, since all later messages would match too.
    """
    ones = np.ones((len(transitions), 1), dtype=emissions.dtype)
    rtol = 16 * np.finfo(emissions.dtype).eps
    n_segments = -(-np.diff(offsets) // SEGMENT_WORDS)
    positions = np.repeat(offsets[:-1], n_segments) + SEGMENT_WORDS * concat_ranges(
        0, n_segments
    )
    ends = np.repeat(offsets[1:], n_segments)
    messages = np.empty_like(emissions)
    current = np.full(
        (len(positions), len(transitions)), 1 / len(transitions), dtype=emissions.dtype
    )
    steps = 0
    while len(positions):
        messages[positions] = current
        current = (current * emissions.take(positions, axis=0)) @ transitions
        current /= current @ ones
        positions, steps = positions + 1, steps + 1
        is_active = positions < ends
        if steps >= SEGMENT_WORDS:
            is_active &= (
                abs(messages.take(positions, axis=0, mode="clip") - current)
                > rtol * current
            ).any(axis=1)
        positions = positions[is_active]
        ends = ends[is_active]
        current = current.compress(is_active, axis=0)
    return messages


def fit_chain_model(
    words: Words,
    labels: np.ndarray,
    n_labels: int,
    batches: Iterable[Chains],
    tolerance: float,
) -> ChainModel:
    """Fit a CRF by maximizing the conditional likelihood of `labels`, with one AdaGrad step per batch of sequences.

    The expected error rate is averaged over intervals of `STEPS_PER_LABEL * n_labels` steps. Training stops early
    when it improves by no more than `tolerance` from one interval to the next.
    """
    weights = np.zeros((n_labels, FEATURE_SLOTS), dtype=np.float32)
    transitions = np.zeros((n_labels, n_labels))
    model = ChainModel(weights, transitions, np.zeros(n_labels))
    # Initialize the squared-gradient accumulators to 1 to keep the first updates of rare features small.
    optimizer_state = [
        (parameters, np.ones_like(parameters)) for parameters in (weights, transitions)
    ]
    errors, prev_mean_error = [], np.inf
    for chains in batches:
        features = WordFeatures(words, chains.members)
        targets = np.eye(n_labels)[labels[chains.members]]
        marginals, expected = model.marginals(features, chains.bounds)
        non_initial = np.delete(np.arange(len(targets)), chains.bounds[:-1])
        gradients = (
            features.gradient(targets - marginals),
            targets[non_initial - 1].T @ targets[non_initial] - expected,
        )
        for (parameters, accumulator), gradient in zip(optimizer_state, gradients):
            gradient = gradient.astype(parameters.dtype)
            accumulator += gradient**2
            parameters += LEARNING_RATE * gradient / np.sqrt(accumulator)
        errors.append(1 - np.vdot(targets, marginals) / len(targets))
        if len(errors) == STEPS_PER_LABEL * n_labels:
            if not prev_mean_error - np.mean(errors) > tolerance:
                break
            errors, prev_mean_error = [], np.mean(errors)
    return model


def _hash_features(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hashed weight slot of each feature of the words `data[start:end]`."""
    word_bytes = data[concat_ranges(start, end - start)]
    char_offsets = np.append(
        np.flatnonzero(byte_class_mask(word_bytes, UTF8_START_BYTES)), len(word_bytes)
    )
    word_offsets = np.searchsorted(char_offsets, counts_to_bounds(end - start))
    word_indices = np.arange(len(start))
    word_starts = word_offsets[:-1]
    word_ends = word_offsets[1:]
    ngram_counts = np.maximum(word_ends - word_starts - GRAM_SIZE + 1, 0)
    ngram_starts = concat_ranges(word_starts, ngram_counts)
    families = [
        (word_indices, word_starts, word_ends),
        *(
            (word_indices, word_starts, np.minimum(word_starts + size, word_ends))
            for size in AFFIX_SIZES
        ),
        *(
            (word_indices, np.maximum(word_ends - size, word_starts), word_ends)
            for size in AFFIX_SIZES
        ),
        (np.repeat(word_indices, ngram_counts), ngram_starts, ngram_starts + GRAM_SIZE),
    ]
    salts = mix64(np.arange(len(families)))
    hashes = [
        hash_ranges(word_bytes, char_offsets[a], char_offsets[b]) + salt
        for (_, a, b), salt in zip(families, salts)
    ]
    slots = np.concatenate(hashes) & np.uint64(FEATURE_SLOTS - 1)
    return np.concatenate([indices for indices, _, _ in families]), slots.view(np.int64)
