"""A linear-chain conditional random field with two tags, "inside a span" and "outside" (Lafferty et al., 2001).

The score of a tag sequence is the sum of the feature weights of all words tagged inside, plus ``coupling`` for each
adjacent pair tagged inside. With two tags, this single weight can express any transition matrix: the other three
entries only shift the bias and the weights of a text's first and last word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.texts import Words, ranges

STEM_BYTES = (4, 5, 6)
SUFFIX_BYTES = 3
_MAX_SCORE = 30.0


def extract_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the full words, their stems for each length in ``STEM_BYTES``, and their suffixes, in that order."""
    stems = [pc.binary_slice(words, 0, length) for length in STEM_BYTES]
    return [words, *stems, pc.binary_slice(words, -SUFFIX_BYTES, 2**31 - 1)]


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise marginals: P(word is inside) and P(word and previous word are both inside).

    ``has_prev`` is false for the first word of each text, which makes the texts independent chains.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(has_prev, np.exp(coupling), 1.0)
    forward = _forward_odds(odds, transitions)
    backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    inside_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_odds = prev_forward * backward * transitions
    return inside_odds / (1 + inside_odds), has_prev * pair_odds / (
        1 + prev_forward + backward + pair_odds
    )


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each word's "inside" odds given the words up to it: x' = odds * (transitions * x + 1) / (x + 1)."""
    return _solve_recurrence(odds * transitions, odds, np.ones_like(odds))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1) for all i, with an initial value of 0.

    Two consecutive steps compose into one of the same form, so each vectorized pass halves the chain length.
    """
    x = b.copy()
    if len(x) > 1:
        a0 = a[:-1:2]
        b0 = b[:-1:2]
        c0 = c[:-1:2]
        a1 = a[1::2]
        b1 = b[1::2]
        c1 = c[1::2]
        scale = c1 * b0 + 1
        x[1::2] = _solve_recurrence(
            (a1 * a0 + b1 * c0) / scale, (a1 * b0 + b1) / scale, (c1 * a0 + c0) / scale
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF. Features are a word's forms (see ``extract_word_forms``) and its two neighbours, lowercased."""

    known: list[pa.Array]
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is inside a span, given its full text."""
        scores = (
            sum(self.weights[feature] for feature in _features(words, self.known))
            + self.bias
        )
        return forward_backward(scores, _continuation_mask(words), self.coupling)[0]


def fit_tagger(
    words: Words,
    labels: np.ndarray,
    epochs: int = 8,
    n_batches: int = 16,
    learning_rate: float = 1.0,
    l2_penalty: float = 0.05,
) -> CrfTagger:
    """Maximize the L2-penalized likelihood of the labels with AdaGrad. A mini-batch is every ``n_batches``-th text."""
    vocabs = [form.unique() for form in extract_word_forms(words.encode(lower=True)[1])]
    features = np.stack(_features(words, vocabs))
    has_prev = _continuation_mask(words)
    parameters = np.zeros(sum(_feature_counts(vocabs)) + 2)
    weights = parameters[:-2]
    parameters[-2] = np.log((labels.sum() + 1e-6) / (len(words) + 1))
    squared_grad_sum = np.ones_like(parameters)
    for step in range(epochs * n_batches):
        batch_slice = slice(step % n_batches, None, n_batches)
        word_indices = ranges(words.bounds[:-1][batch_slice], words.counts[batch_slice])
        batch_features = features[:, word_indices]
        batch_labels = labels[word_indices]
        batch_has_prev = has_prev[word_indices]
        unary_probs, pair_probs = forward_backward(
            weights[batch_features].sum(axis=0) + parameters[-2],
            batch_has_prev,
            parameters[-1],
        )
        errors = unary_probs - batch_labels
        weight_grad = np.bincount(
            batch_features.ravel(), np.tile(errors, len(batch_features)), len(weights)
        )
        gradient = np.append(
            weight_grad,
            [
                errors.sum(),
                pair_probs.sum()
                - (batch_labels & np.roll(batch_labels, 1) & batch_has_prev).sum(),
            ],
        )
        gradient[:-2] += l2_penalty / n_batches * weights
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return CrfTagger(vocabs, weights.astype(np.float32), parameters[-2], parameters[-1])


def _continuation_mask(words: Words) -> np.ndarray:
    has_prev = np.ones(len(words) + 1, bool)
    has_prev[words.bounds] = False
    return has_prev[:-1]


def _feature_counts(vocabs: list[pa.Array]) -> list[int]:
    """Return each feature group's size, including an out-of-vocabulary slot and, for neighbours, a boundary slot."""
    return [len(vocab) + 1 for vocab in vocabs] + 2 * [len(vocabs[0]) + 2]


def _features(words: Words, vocabs: list[pa.Array]) -> list[np.ndarray]:
    codes, unique_words = words.encode(lower=True)
    form_ids = [
        pc.index_in(form, vocab).fill_null(len(vocab)).to_numpy()[codes]
        for form, vocab in zip(extract_word_forms(unique_words), vocabs)
    ]
    has_prev = _continuation_mask(words)
    boundary_id = len(vocabs[0]) + 1
    prev_ids = np.where(has_prev, np.roll(form_ids[0], 1), boundary_id)
    next_ids = np.where(np.roll(has_prev, -1), np.roll(form_ids[0], -1), boundary_id)
    offsets = np.cumsum([0, *_feature_counts(vocabs)], dtype=np.int32)
    return [
        feature + offset
        for feature, offset in zip([*form_ids, prev_ids, next_ids], offsets)
    ]
