from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastlake.llm.arrays import splitmix64
from mastlake.llm.order_minhash import (
    signature_to_hex,
    fingerprint_documents,
    hash_kmers,
    signature_similarity,
    compute_signature,
)
from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import generate_random_text

TEXT = generate_random_text(Random(0), 800)


def mixed(value: int) -> int:
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def reference_signature(
    text: str, kmer_length: int, tuple_size: int, num_entries: int
) -> list[int]:
    kmers = [
        int(hash_kmers(text[start : start + kmer_length], kmer_length)[0])
        for start in range(max(len(text) - kmer_length, 0) + 1)
    ]
    kmer_counts = Counter()
    occurrence_hashes = []
    signature = []
    for kmer in kmers:
        occurrence_hashes.append(mixed(kmer + kmer_counts[kmer]) >> 32)
        kmer_counts[kmer] += 1
    for entry in map(mixed, range(num_entries)):
        ranks = [value * (entry | 1) % 2**32 for value in occurrence_hashes]
        for position in sorted(np.argsort(ranks)[:tuple_size]):
            entry = mixed(entry ^ kmers[position])
        signature.append(entry % 2**32)
    return signature


def estimate_similarity(left: str, right: str, tuple_size: int = 2) -> float:
    left_sig, right_sig = (
        compute_signature(text, tuple_size=tuple_size, entries=512)
        for text in (left, right)
    )
    return (left_sig == right_sig).mean()


@pytest.mark.parametrize(
    "text",
    ["", "\0", "é\U0001d518", "abcde", "ab" * 40, TEXT],
    ids=lambda text: str(len(text)),
)
def test_signature_matches_reference_implementation(text):
    assert compute_signature(text, 4, 3, 8).view(
        np.uint32
    ).tolist() == reference_signature(text, 4, 3, 8)


def test_similarity_decreases_with_more_edits():
    # Corrupt the synthetic text at progressively shorter intervals.
    def corrupt_text(interval: int) -> str:
        return "".join(
            "#" if position % interval == 0 else char
            for position, char in enumerate(TEXT)
        )

    similarities = [
        estimate_similarity(TEXT, other)
        for other in (
            TEXT,
            *map(corrupt_text, (500, 100, 25)),
            generate_random_text(Random(1), 800),
        )
    ]
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_reordered_and_repeated_passages_reduce_similarity():
    swapped = TEXT[len(TEXT) // 2 :] + TEXT[: len(TEXT) // 2]
    assert estimate_similarity(TEXT, swapped, tuple_size=1) > 0.98
    assert estimate_similarity(TEXT, swapped) == pytest.approx(0.5, abs=0.08)
    assert estimate_similarity(TEXT, TEXT * 4) < 0.3


def test_signature_similarity_and_hex_encoding_are_elementwise(spark):
    pair_df = make_dataframe(
        spark, "one array<int>, other array<int>", [([-1, 10, 3, 4], [-1, 3, 10, 5])]
    )
    assert_rows(
        pair_df.select(
            signature_similarity("one", "other"), signature_to_hex(F.slice("one", 1, 2))
        ),
        [(0.25, "ffffffff0000000a")],
    )


def test_fingerprint_documents_handles_edge_cases_and_empty_input(
    odd_documents, odd, no_documents
):
    expected = [
        (doc_id, compute_signature(text or "").tolist()) for doc_id, text, *_ in odd
    ]
    assert_rows(fingerprint_documents(odd_documents), expected)
    assert fingerprint_documents(no_documents).isEmpty()
