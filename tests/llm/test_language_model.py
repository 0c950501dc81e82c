import zlib
from collections import Counter
from math import log2, log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mastlake.llm import context_mixing
from mastlake.llm.context_mixing import (
    compute_bit_counts,
    compute_code_lengths,
    extract_ngrams,
    train_mixer,
    init_mixer,
)
from mastlake.llm.language_model import fit_language_model, score_documents
from mastlake.llm.queries import language_model_scores
from mastlake.llm.texts import partial_sums
from tests.compare import assert_rows
from tests.llm.corpora import make_documents, lower_ascii, split_words

NUM_BUCKETS = 1 << 20


def reference_unigram_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    doc_freqs = [
        (row[0], [counts[token] for token in tokenize(row[1])]) for row in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in doc_freqs
    ]


def reference_count_table(texts: list[bytes]) -> np.ndarray:
    indices, counts = compute_bit_counts(
        *np.unique(extract_ngrams(texts), return_counts=True), NUM_BUCKETS
    )
    return (
        np.bincount(indices, counts, 2 * NUM_BUCKETS).astype(np.float32).reshape(-1, 2)
    )


@pytest.fixture(scope="module")
def texts(corpus):
    return [b" ".join(row[1].encode().lower().split()) for row in corpus[:300]]


@pytest.fixture(scope="module")
def model(texts):
    """Count table and mixer trained with the first 50 texts held out."""
    ngrams, counts = np.unique(extract_ngrams(texts[50:]), return_counts=True)
    table = reference_count_table(texts[50:])
    permutation = np.random.default_rng(0).permutation(len(ngrams))
    return table, train_mixer(ngrams[permutation], counts[permutation], table)


@pytest.mark.parametrize("length", [0, 127, 128, 300])
def test_next_byte_probabilities_sum_to_one(model, texts, monkeypatch, length):
    monkeypatch.setattr(context_mixing, "END", b"")
    prefix = b" ".join(texts)[:length]
    prefix_bits, *extended_bits = compute_code_lengths(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))], *model
    )
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=1e-3
    )


def test_mixer_training_and_online_adaptation_reduce_code_length(
    model, texts, monkeypatch
):
    table, mixer = model
    adaptive = compute_code_lengths(texts[:50], table, mixer).sum()
    monkeypatch.setattr(context_mixing, "_TEXT_RATE", 0)
    static, untrained = (
        compute_code_lengths(texts[:50], table, weights).sum()
        for weights in (mixer, init_mixer())
    )
    assert adaptive < static < untrained
    assert adaptive < 3 * sum(map(len, texts[:50]))


def test_shuffling_bytes_increases_code_length(model, texts):
    # Held-out texts, deliberately corrupted by shuffling their bytes.
    originals = [text for text in texts[:50] if len(text) > 100]
    shuffled = [bytes(Random(0).sample(text, len(text))) for text in originals]
    assert (
        compute_code_lengths(shuffled, *model)
        > 1.5 * compute_code_lengths(originals, *model)
    ).all()


def test_code_length_is_independent_of_batching_and_segment_size(
    model, texts, monkeypatch
):
    unbatched_lengths = [
        compute_code_lengths([text], *model)[0] for text in [b"", *texts[:60]]
    ]
    monkeypatch.setattr(context_mixing, "_SEGMENT_BYTES", 1024)
    assert (
        compute_code_lengths([b"", *texts[:60]], *model).tolist() == unbatched_lengths
    )


def test_partial_sums_preserve_totals_when_exceeding_max_rows():
    tables = [
        pa.table({"key": range(start, start + 10), "count": [1] * 10})
        for start in range(30)
    ]
    batches = list(partial_sums(tables, max_rows=24))
    totals = pa.Table.from_batches(batches).to_pandas().groupby("key")["count"].sum()
    assert len(batches) > 1 and totals.to_dict() == Counter(
        key for table in tables for key in table["key"].to_pylist()
    )


def test_distributed_counts_match_single_process_counts(spark, texts):
    fitted_model = fit_language_model(
        make_documents(spark, [text.decode() for text in texts]).repartition(3),
        NUM_BUCKETS,
    )
    assert np.array_equal(fitted_model.table.value, reference_count_table(texts))


def test_corpus_scores_match_reference_and_expected_compression(
    spark, corpus_dir, corpus
):
    train_rows = [row for row in corpus if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores = language_model_scores(spark, corpus_dir)
    assert_rows(
        scores.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(train_rows, corpus),
    )
    scores_pdf = scores.toPandas()
    held_out = scores_pdf[scores_pdf.held_out]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens.sum() - held_out.n_tokens.sum()
    }
    assert (
        len(held_out) == len(corpus) - len(train_rows)
        and 1.5 < held_out.bits_per_byte.median() < 2.8
    )


def test_scores_edge_case_rows_with_small_broadcast_vocabulary(
    odd_documents, odd, without_broadcasts
):
    fitted_model = fit_language_model(odd_documents.where("doc_id < 6"), NUM_BUCKETS)
    scores = score_documents(odd_documents, fitted_model, frequent_words=3).where(
        "score < 0 AND bits_per_byte < 50"
    )
    expected = reference_unigram_scores([row for row in odd if (row[0] or 6) < 6], odd)
    assert_rows(
        scores.select("doc_id", "n_tokens", "n_known", "unigram_score"), expected
    )


def test_model_fitted_on_empty_input_is_uniform(spark, no_documents):
    fitted_model = fit_language_model(no_documents, NUM_BUCKETS)
    assert score_documents(no_documents, fitted_model).isEmpty()
    actual = score_documents(make_documents(spark, ["A  b"]), fitted_model).first()
    assert actual == pytest.approx((0, 3, 0, 0.0, -32 / log2(10), 4, 8.0))
