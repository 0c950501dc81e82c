"""Bit-level text prediction with logistic context mixing (Mahoney, 2005), vectorised with NumPy.

* Four predictors count the zeros and ones that follow a context: the previous 1, 2, 3 or 4 bytes plus
  the bit prefix of the current byte. The counts share one hash table.
* A mixer takes a weighted sum of their log odds. A gate selects the weights from the two longest contexts' counts.
* An adaptive probability map refines the sum based on its value and the bit prefix.

An *n-gram* here is a byte and the four preceding it, packed as a little-endian integer. It fully determines
the predictor and gate outputs, so these are computed once per distinct n-gram rather than per text position.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mastlake.llm.arrays import byte_windows, logistic, splitmix64, start_offsets

ORDERS = (1, 2, 3, 4)
# Neither sentinel byte occurs in UTF-8.
START, END = b"\xfe" * max(ORDERS), b"\xff"

_CONTEXT_BYTES = len(START)
_BYTES = np.arange(256)[:, None]
# Per-byte lookup tables: the bits, most significant first, and each bit's prefix with a leading 1.
_BITS = (_BYTES >> np.arange(7, -1, -1) & 1).astype(np.float32)
_PREFIXES = ((_BYTES | 256) >> np.arange(8, 0, -1)).astype(np.int32)

_PSEUDOCOUNT = np.float32(0.2)
_GATE_LEVELS = 8
_MAP_STEPS = 32
_NGRAMS_PER_UPDATE = 512
_NGRAM_BATCH_SIZE = 2048
_INITIAL_CURVATURE = 20.0
_MAX_STEP_SIZE = 0.1

_BYTES_PER_UPDATE = 128
_TEXT_RATE = 0.001
_TEXT_BATCH_SIZE = 48
_SEGMENT_BYTES = 1 << 20


class Mixer(NamedTuple):
    """Mixing weights per gate, and adaptive map corrections per bit prefix and log-odds bucket."""

    weights: np.ndarray
    corrections: np.ndarray


def init_mixer() -> Mixer:
    weights = np.full((_GATE_LEVELS**2, len(ORDERS)), 1 / len(ORDERS), np.float32)
    return Mixer(weights, np.zeros(256 * _MAP_STEPS, np.float32))


def extract_ngrams(texts: list[bytes]) -> np.ndarray:
    """Return the n-gram for every byte of each text, including its end marker."""
    return byte_windows([START + text + END for text in texts], _CONTEXT_BYTES + 1)[0]


def compute_bit_counts(
    ngrams: np.ndarray, counts: np.ndarray, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table cell indices (2 * slot + bit) and increments for n-grams occurring `counts` times."""
    cells = (
        2 * _slot_indices(ngrams, table_size)
        + _BITS[_last_bytes(ngrams)].astype(np.int32)[:, :, None]
    )
    return cells.ravel(), np.repeat(counts, 8 * len(ORDERS))


def train_mixer(ngrams: np.ndarray, counts: np.ndarray, table: np.ndarray) -> Mixer:
    """Train the mixer online in one pass, taking a Newton step on the log loss of each mini-batch.

    The table already includes these n-grams, so each is predicted from leave-one-out counts.
    """
    weights, corrections = mixer = init_mixer()
    hessians = np.tile(_INITIAL_CURVATURE * np.eye(len(ORDERS)), (len(weights), 1, 1))
    map_hessians = np.full(len(corrections), _INITIAL_CURVATURE)
    for start in range(0, len(ngrams), _NGRAMS_PER_UPDATE):
        batch = ngrams[start : start + _NGRAMS_PER_UPDATE]
        batch_counts = counts[start : start + _NGRAMS_PER_UPDATE, None]
        last_bytes = _last_bytes(batch)
        bits = _BITS[last_bytes]
        held_out_counts = np.stack([1 - bits, bits], axis=-1)[:, :, None]
        log_odds, gates = _predict(
            table.take(_slot_indices(batch, len(table)), axis=0) - held_out_counts
        )

        mixed_log_odds = (log_odds * weights[gates]).sum(axis=-1)
        probs = logistic(mixed_log_odds)
        neg_grad = _sum_by(
            gates, (batch_counts * (bits - probs))[..., None] * log_odds, len(weights)
        )
        scaled_inputs = (batch_counts * probs * (1 - probs))[..., None] * log_odds
        hessians += _sum_by(
            gates, scaled_inputs[..., None] * log_odds[..., None, :], len(weights)
        )
        weights += np.linalg.solve(hessians, neg_grad[..., None])[..., 0].clip(
            -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )

        map_indices = _map_indices(mixed_log_odds, last_bytes)
        probs = logistic(mixed_log_odds + corrections[map_indices])
        map_hessians += _sum_by(
            map_indices, batch_counts * probs * (1 - probs), len(corrections)
        )
        neg_grad = _sum_by(map_indices, batch_counts * (bits - probs), len(corrections))
        corrections += (neg_grad / map_hessians).clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)
    return mixer


def compute_code_lengths(
    texts: list[bytes], table: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return the code length of each text in bits, including its end marker.

    The mixer keeps adapting within a text: each text has its own gain per predictor, updated after
    each block of bytes using only that block. No text therefore affects another's code length.
    """
    padded_texts = [START + text + END for text in texts]
    gains = np.ones((len(texts), len(ORDERS)), np.float32)
    nats = np.zeros(len(texts))
    for start in range(0, max(map(len, texts), default=-1) + len(END), _SEGMENT_BYTES):
        ngrams, lengths = byte_windows(
            [
                text[start : start + _CONTEXT_BYTES + _SEGMENT_BYTES]
                for text in padded_texts
            ],
            _CONTEXT_BYTES + 1,
        )
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        segment = _Segment(
            encoded.indices.to_numpy(),
            _weighted_log_odds(distinct, table, mixer),
            _last_bytes(distinct),
        )
        starts = start_offsets(lengths)
        longest_first = np.argsort(-lengths)
        for batch in np.split(
            longest_first, range(_TEXT_BATCH_SIZE, len(texts), _TEXT_BATCH_SIZE)
        ):
            for offset in range(0, lengths[batch[0]], _BYTES_PER_UPDATE):
                batch = batch[lengths[batch] > offset]
                loss, neg_grad = segment.read_blocks(
                    starts[batch] + offset, lengths[batch] - offset, gains[batch], mixer
                )
                nats[batch] += loss
                gains[batch] += (_TEXT_RATE * neg_grad).clip(
                    -_MAX_STEP_SIZE, _MAX_STEP_SIZE
                )
    return nats / np.log(2)


class _Segment(NamedTuple):
    """Concatenated texts as dictionary-encoded n-grams, with each n-gram's mixer inputs and last byte."""

    gram_numbers: np.ndarray
    inputs: np.ndarray
    last_bytes: np.ndarray

    def read_blocks(
        self, starts: np.ndarray, remaining: np.ndarray, gains: np.ndarray, mixer: Mixer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score one block per text; return its loss in nats and the negative gradient with respect to the gains."""
        offsets = np.arange(_BYTES_PER_UPDATE)
        ngram_ids = self.gram_numbers.take(starts[:, None] + offsets, mode="clip")
        last_bytes = self.last_bytes.take(ngram_ids)
        inputs = self.inputs.take(ngram_ids, axis=0).reshape(
            len(starts), -1, len(ORDERS)
        )
        mixed_log_odds = (inputs @ gains[:, :, None]).reshape(*ngram_ids.shape, 8)
        refined_log_odds = (
            mixed_log_odds
            + mixer.corrections.take(_map_indices(mixed_log_odds, last_bytes))
        ).clip(-30, 30)
        error_signs = (1 - 2 * _BITS).take(last_bytes, axis=0)
        error_odds = np.exp(refined_log_odds * error_signs)
        error_odds[offsets >= remaining[:, None]] = 0
        inverse_probs = 1 + error_odds
        errors = (error_signs * error_odds / inverse_probs).reshape(len(starts), 1, -1)
        return (
            np.log(inverse_probs).reshape(len(starts), -1).sum(axis=1),
            -(errors @ inputs)[:, 0],
        )


def _last_bytes(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 8 * _CONTEXT_BYTES).astype(np.int64)


def _slot_indices(ngrams: np.ndarray, table_size: int) -> np.ndarray:
    """Return the hash table slot for each n-gram, bit and order. A context's slots are stored close together."""
    orders = np.array(ORDERS, np.uint64)
    contexts = (ngrams[:, None] & 256**_CONTEXT_BYTES - 1) >> 8 * (
        _CONTEXT_BYTES - orders
    ) | orders << 56
    base_slots = ((splitmix64(contexts) >> 32) * (table_size - 256) >> 32).astype(
        np.int32
    )
    slots = np.tile(base_slots, 8) + _PREFIXES.repeat(len(ORDERS), axis=1).take(
        _last_bytes(ngrams), axis=0
    )
    return slots.reshape(len(ngrams), 8, len(ORDERS))


def _predict(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log odds of a 1 bit, and the gate index, from the counts of zeros and ones."""
    zeros = bit_counts[..., 0]
    ones = bit_counts[..., 1]
    longest_level, second_level = (
        np.minimum(
            np.log(2 * (zeros[..., order] + ones[..., order]) + 1).astype(np.int32),
            _GATE_LEVELS - 1,
        )
        for order in (-1, -2)
    )
    return (
        np.log((ones + _PSEUDOCOUNT) / (zeros + _PSEUDOCOUNT)),
        longest_level * _GATE_LEVELS + second_level,
    )


def _weighted_log_odds(
    ngrams: np.ndarray, table: np.ndarray, mixer: Mixer
) -> np.ndarray:
    weighted = np.empty((len(ngrams), 8, len(ORDERS)), np.float32)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        log_odds, gates = _predict(
            table.take(_slot_indices(ngrams[batch], len(table)), axis=0)
        )
        np.multiply(log_odds, mixer.weights.take(gates, axis=0), out=weighted[batch])
    return weighted


def _map_indices(log_odds: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    buckets = (log_odds + _MAP_STEPS // 2).clip(0, _MAP_STEPS - 1).astype(np.int32)
    return (_PREFIXES * _MAP_STEPS).take(last_bytes, axis=0) + buckets


def _sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by key into `size` bins. The shape of `keys` matches the leading axes of `values`."""
    trailing_shape = values.shape[keys.ndim :]
    width = int(np.prod(trailing_shape))
    flat_indices = keys.reshape(-1, 1) * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), size * width).reshape(
        size, *trailing_shape
    )
