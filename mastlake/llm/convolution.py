"""A small convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

Each word is represented by hashes of the word and of its prefixes, which its inflections share. Each hash
indexes an embedding table. Filters of several widths are convolved over the embeddings, k-max pooling
(Kalchbrenner et al., ACL 2014) keeps each filter's top activations, and a logistic layer combines them.
Keeping several activations distinguishes heavily abusive text from text with a single questionable word.

The first embedding dimension is initialised to the word's count-based log odds, which lets the
network learn from a few dozen examples.
"""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from mastlake.llm.arrays import logistic, splitmix64, start_offsets

TABLE_ROWS = 1 << 18
DIMENSIONS = 4
FILTER_WIDTHS = (1, 2, 3)
TOP_K = 8
MAXIMA = 3
STEM_LENGTHS = (4, 6)
TRAINING_STEPS = 8000

# Letters, digits and marks are word characters, as are all the rare code points beyond this table.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LNM" for code_point in range(0xFFFF)]
    + [True]
)
_HASHES_PER_WORD = 1 + len(STEM_LENGTHS)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORD_BATCH_SIZE = 1 << 15
# The extra last embedding row stays zero. It is used for out-of-vocabulary words and end-of-text padding.
_BLANK = -1
# Activations within this tolerance come from the same words and differ only by rounding error.
_ACTIVATION_TOLERANCE = 1e-4

_MIN_FEATURE_COUNT = 2
_PRIOR_COUNT = 3.0
_FREQUENT_FEATURE_COUNT = 100
_SPREAD = 0.15
_MAX_EPOCHS = 15
_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 0.02
_DECAY = 1e-3


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase and tokenise UTF-8 text, and return the hashes of each word and its stems."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
    lengths = np.diff(np.flatnonzero(is_word_char[1:] != is_word_char[:-1]))[::2]
    starts = start_offsets(lengths)
    # A word hash sums the hashes of its (character, position) pairs, so stems reuse the same prefix sums.
    chars = code_points[is_word_char].astype(np.int64)
    chars |= np.arange(len(chars)) - starts.repeat(lengths) << 32
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), splitmix64(chars.view(np.uint64)).cumsum()]
    )
    ends = starts[:, None] + np.minimum(
        lengths[:, None], (len(code_points), *STEM_LENGTHS)
    )
    return (
        prefix_sums[ends]
        - prefix_sums[starts, None]
        + np.arange(_HASHES_PER_WORD, dtype=np.uint64)
    ).astype(np.uint32)


class Network(NamedTuple):
    """CNN parameters. `owners` stores each embedding row's hash, so words that collide on a row do not share it."""

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, hashes: np.ndarray) -> float:
        """Return the positive-class probability for a text, given its `hash_words` output."""
        windows = _build_windows(self.rows_of(hashes), _BLANK)
        starts = range(0, len(windows), _WORD_BATCH_SIZE)
        return self.answer(
            self.embed(windows[start : start + _WORD_BATCH_SIZE]) for start in starts
        )

    def answer(self, batches: Iterable[np.ndarray]) -> float:
        """Return the positive-class probability for a text's embedded windows, given in any number of batches."""
        batch_maxima = [_k_max_pool(self.filters @ inputs.T)[0] for inputs in batches]
        top_activations = (
            batch_maxima[0]
            if len(batch_maxima) == 1
            else _k_max_pool(np.vstack(batch_maxima).T)[0]
        )
        pooled = np.maximum(top_activations + self.filter_biases, 0)
        return float(logistic(np.float64(np.vdot(pooled, self.weights) + self.bias)))

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        rows = (hashes % len(self.owners)).astype(np.int32)
        return np.where(self.owners[rows] == hashes, rows, _BLANK)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(windows, axis=0).reshape(len(windows), -1)


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    base_rate: float,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> tuple[Network, list[float]]:
    """Fit a network to `hash_words` outputs with 0/1 labels, using stochastic gradient descent.

    `base_rate` is the positive rate in the population the texts were sampled from. Also returns each
    text's score using leave-one-out counts, which approximates its score as unseen data.
    """
    rng = np.random.default_rng(seed)
    row_hashes, counts, prior = _assign_embedding_rows(texts, labels)
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 2)
    network, filter_mask = _init_network(row_hashes, counts, prior, positive_rate, rng)
    if len(set(labels)) < 2:
        return network, [positive_rate] * len(texts)

    def embed_leave_one_out(index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's windows and inputs, excluding its own counts so rare words do not leak its label."""
        hashes = texts[index]
        rows = network.rows_of(hashes)
        full_counts = counts[rows.ravel()]
        leave_one_out_counts = full_counts.copy()
        leave_one_out_counts[:, labels[index]] -= _count_occurrences(
            np.sort(_distinct_word_hashes(hashes)), hashes.ravel()
        )
        log_odds_delta = _log_odds(full_counts, prior) - _log_odds(
            leave_one_out_counts.clip(0), prior
        )
        windows = _build_windows(rows, _BLANK)
        inputs = network.embed(windows)
        inputs[:, ::DIMENSIONS] -= _build_windows(log_odds_delta.reshape(rows.shape), 0)
        return windows, inputs

    order = np.resize(rng.permutation(len(texts)), min(steps, _MAX_EPOCHS * len(texts)))
    for step, index in enumerate(order):
        _sgd_step(
            network,
            filter_mask,
            *embed_leave_one_out(index),
            labels[index],
            1 - step / len(order),
        )
    network.bias[...] += _logit(base_rate) - _logit(labels.mean())
    return network, [
        network.answer([embed_leave_one_out(index)[1]]) for index in range(len(texts))
    ]


def _sgd_step(
    network: Network,
    filter_mask: np.ndarray,
    windows: np.ndarray,
    inputs: np.ndarray,
    label: int,
    lr_scale: float,
) -> None:
    """Take one SGD step on a text's log loss. Gradients flow only through each filter's top windows."""
    _, embeddings, filters, filter_biases, weights, bias = network
    top_activations, top_indices = _k_max_pool(filters @ inputs.T)
    pooled = np.maximum(top_activations + filter_biases, 0)
    error = float(logistic(np.vdot(pooled, weights) + bias)) - int(label)
    pooled_grads = error * weights * (pooled > 0)

    input_grads = (pooled_grads[..., None] * filters).reshape(-1, DIMENSIONS)
    np.subtract.at(
        embeddings,
        windows[top_indices].ravel(),
        lr_scale * _EMBEDDING_LEARNING_RATE * input_grads,
    )
    embeddings[_BLANK] = 0
    lr = lr_scale * _LEARNING_RATE
    filters -= lr * (
        (pooled_grads[..., None] * inputs[top_indices]).sum(axis=0) * filter_mask
        + _DECAY * filters
    )
    filter_biases -= lr * pooled_grads.sum(axis=0)
    weights -= lr * (error * pooled + _DECAY * weights)
    bias -= lr * error


def _k_max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `MAXIMA` distinct activations and their indices, by rank and filter. Mutates `activations`.

    A repeated word therefore counts once. Ranks that a short text cannot fill are set to negative infinity.
    """
    filter_ids = np.arange(len(activations))
    values, indices = [], []
    for _ in range(MAXIMA):
        if values:
            activations[activations > values[-1][:, None] - _ACTIVATION_TOLERANCE] = (
                -np.inf
            )
        indices.append(activations.argmax(axis=1))
        values.append(activations[filter_ids, indices[-1]])
    return np.array(values), np.array(indices)


def _build_windows(rows: np.ndarray, padding: int) -> np.ndarray:
    """Build a sliding window of embedding row indices starting at each word; one padding window if there are none."""
    padded = np.full(
        (max(len(rows), 1) + _MAX_FILTER_WIDTH - 1) * _HASHES_PER_WORD,
        padding,
        rows.dtype,
    )
    padded[: rows.size] = rows.ravel()
    shape = (max(len(rows), 1), _MAX_FILTER_WIDTH * _HASHES_PER_WORD)
    return np.ndarray(
        shape,
        padded.dtype,
        padded,
        strides=(_HASHES_PER_WORD * padded.itemsize, padded.itemsize),
    )


def _distinct_word_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of a text's distinct words: a word counts once per text, a stem once per inflection."""
    return hashes[np.unique(hashes[:, 0], return_index=True)[1]].ravel()


def _count_occurrences(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(queries, "right") - sorted_values.searchsorted(
        queries
    )


def _log_odds(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return each hash's log-odds contribution from its per-class counts, smoothed with `prior` pseudocounts."""
    negative, positive = np.log(1 + counts / prior).T
    return positive - negative


def _assign_embedding_rows(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each embedding row its most discriminative hash; return the row hashes, per-class counts and prior."""
    hashes_by_label = [[np.empty(0, np.uint32)], [np.empty(0, np.uint32)]]
    for hashes, label in zip(texts, labels):
        hashes_by_label[label].append(_distinct_word_hashes(hashes))
    hashes_by_label = [
        np.sort(np.concatenate(label_hashes)) for label_hashes in hashes_by_label
    ]
    totals = np.array(
        [len(label_hashes) + 1 for label_hashes in hashes_by_label], np.float32
    )
    prior = _PRIOR_COUNT * totals / totals.min()

    hashes, frequencies = np.unique(np.concatenate(hashes_by_label), return_counts=True)
    hashes = hashes[frequencies >= _MIN_FEATURE_COUNT]
    counts = np.stack(
        [_count_occurrences(label_hashes, hashes) for label_hashes in hashes_by_label],
        axis=1,
    )
    ranking = np.argsort(-np.abs(_log_odds(counts, prior)), kind="stable")
    rows, first_indices = np.unique(hashes[ranking] % TABLE_ROWS, return_index=True)
    row_hashes = np.zeros(TABLE_ROWS, np.uint32)
    row_counts = np.zeros((TABLE_ROWS + 1, 2), np.float32)
    row_hashes[rows], row_counts[rows] = (
        hashes[ranking[first_indices]],
        counts[ranking[first_indices]],
    )
    return row_hashes, row_counts, prior


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _init_network(
    row_hashes: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    positive_rate: float,
    rng: np.random.Generator,
) -> tuple[Network, np.ndarray]:
    """Return a network that predicts `positive_rate` for every text, and the mask that sets each filter's width."""
    # Scale noise by frequency: common words must differ for filters to learn phrases; rare ones would only overfit.
    frequencies = counts.sum(axis=1, keepdims=True)
    embeddings = (
        rng.normal(0, _SPREAD, (len(counts), DIMENSIONS))
        * frequencies
        / (frequencies + _FREQUENT_FEATURE_COUNT)
    )
    embeddings[:, 0] = _log_odds(counts, prior)
    widths = np.repeat(FILTER_WIDTHS, TOP_K)[:, None]
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH).repeat(_HASHES_PER_WORD * DIMENSIONS) < widths
    )
    filters = rng.normal(0, 0.1, filter_mask.shape)
    filters[:, ::DIMENSIONS] = (
        rng.uniform(0, 1, filters[:, ::DIMENSIONS].shape) / widths
    )
    parameters = (
        embeddings,
        filters * filter_mask,
        np.zeros(len(filters)),
        np.zeros((MAXIMA, len(filters))),
        _logit(positive_rate),
    )
    return (
        Network(row_hashes, *(np.array(values, np.float32) for values in parameters)),
        filter_mask,
    )
