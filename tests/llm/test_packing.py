import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from mastlake.llm import tokens
from mastlake.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_sequences,
    pack_sum_of_squares,
)
from mastlake.llm.queries import packed_sequences
from mastlake.llm.tokens import TextEncoder, default_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpora import make_documents, generate_random_text

FRAGMENTS = [
    *"aZé×ж1.,'!< \n\t \u0085\x1ć語",
    "'s",
    "'ll",
    "the",
    "  ",
    "\n\n",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, default_tokenizer_path())


def encode_token_ids(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_valid_packing(plan_df, tokenizer, rows) -> dict[int, int]:
    """Assert that `plan_df` packs every token in `rows` without gaps, and return each sequence's length."""
    expected = []
    for doc_id, text, *_ in rows:
        token_bytes = encode_token_ids(tokenizer, text) + bytes(4)
        start = 0
        for piece in range(math.ceil(len(token_bytes) / 4 / 2048)):
            length = (len(token_bytes) // 4 - start) % 2048 or 2048
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    length,
                    zlib.crc32(token_bytes[4 * start : 4 * (start + length)]),
                )
            )
            start += length
    assert_rows(plan_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(plan_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.encode([text.encode() for text in texts]) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    for seed in (1, 2, 1):
        text = generate_random_text(Random(seed), 700)
        assert encoder.encode([text.encode()]) == [encode_token_ids(tokenizer, text)]


def test_other_tokenizer_type_falls_back_to_full_text_encoding(spark):
    tokenizer_path = default_tokenizer_path().with_name("word_bpe_49k.json")
    texts = ["Two  WORDS, no more.", "", " ", "é"]
    expected = [
        encode_token_ids(Tokenizer.from_file(str(tokenizer_path)), text)
        for text in texts
    ]
    assert (
        TextEncoder(spark, tokenizer_path).encode([text.encode() for text in texts])
        == expected
    )


@given(st.lists(st.integers(1, 9), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, assigned_bin, offset in zip(lengths, *pack_sum_of_squares(lengths, 9)):
        candidates = {
            bin_id: (sum_of_squares(gaps | {bin_id: gap - length}), gap)
            for bin_id, gap in gaps.items()
            if gap >= length
        }
        assert (
            candidates[assigned_bin] == min(candidates.values())
            if candidates
            else assigned_bin not in gaps
        )
        assert offset == 9 - gaps.get(assigned_bin, 9)
        gaps[assigned_bin] = 9 - offset - length


def test_corpus_sequence_count_is_within_one_percent_of_lower_bound(
    spark, corpus_dir, corpus, tokenizer
):
    sequence_lengths = assert_valid_packing(
        packed_sequences(spark, corpus_dir), tokenizer, corpus
    )
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_sequences_round_trip_and_stay_within_their_packing_group(spark, tokenizer):
    rng = Random(5)
    texts = [generate_random_text(rng, rng.randint(0, 12)) for _ in range(120)]
    pieces_df = split_documents(
        make_documents(spark, texts),
        default_tokenizer_path(),
        col("doc_id"),
        capacity=64,
    )
    decoded = {}
    for row in assemble_sequences(
        pack_pieces(pieces_df, capacity=64, group_pieces=30)
    ).collect():
        assert {doc_id // 30 for doc_id in row.doc_ids} == {(row.sequence_id - 1) // 30}
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        ):
            decoded[doc_id] = tokenizer.decode(token_ids[:-1].tolist())
    assert decoded == dict(enumerate(texts))


def test_splits_only_documents_exceeding_capacity(spark):
    plan_df = plan_sequences(
        make_documents(spark, [" a" * 2047, " a" * 2048, " a" * 4095]),
        default_tokenizer_path(),
    )
    expected = [(0, 0, 2048), (1, 0, 1), (1, 1, 2048), (2, 0, 2048), (2, 1, 2048)]
    assert_rows(plan_df.select("doc_id", "piece", "length"), expected)


def test_packs_all_edge_case_rows(odd_documents, odd, tokenizer):
    assert_valid_packing(
        plan_sequences(odd_documents, default_tokenizer_path()), tokenizer, odd
    )


def test_empty_input_returns_empty_plan(no_documents):
    assert plan_sequences(no_documents, default_tokenizer_path()).isEmpty()
