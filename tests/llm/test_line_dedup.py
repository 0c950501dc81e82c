from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlake.llm import line_dedup
from mastlake.llm.arrays import splitmix64
from mastlake.llm.edit_distance import BatchTextComparator, are_similar, edit_distance
from mastlake.llm.line_bands import (
    compute_line_bands,
    compute_line_digests,
    find_shared_bands,
)
from mastlake.llm.line_dedup import dedup_lines, compute_line_simhashes, normal_lines
from mastlake.llm.line_links import merge_linked_groups, not_met_before
from mastlake.llm.queries import deduplicated_lines
from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents,
    find_connected_components,
    generate_random_text,
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def plain_simhash(line: bytes) -> int:
    padded = line.ljust(4)
    ngrams = {
        int.from_bytes(padded[start : start + 4], "little")
        for start in range(len(padded) - 3)
    }
    hashes = splitmix64(np.array(list(ngrams), np.uint64)).tolist()
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_dedup(texts: list[str], radius: int, percent: int) -> list[tuple]:
    normalized_docs = [normal_lines(text.encode()) for text in texts]
    fingerprints = {
        normalized: plain_simhash(normalized)
        for lines in normalized_docs
        for normalized in lines
    }

    def are_near_duplicates(left: bytes, right: bytes) -> bool:
        if (fingerprints[left] ^ fingerprints[right]).bit_count() > radius:
            return False
        return 100 * edit_distance(left.decode(), right.decode()) <= (
            100 - percent
        ) * max(len(left), len(right))

    groups = find_connected_components(list(fingerprints), are_near_duplicates)
    seen = set()
    result = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line, normalized in zip(text.split("\n"), normalized_docs[doc_id]):
            retained_lines += [line] * (normalized not in seen)
            seen |= groups[normalized]
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@settings(max_examples=400)
@given(
    st.text("abé", max_size=20),
    st.text("abé", max_size=20),
    st.sampled_from([0, 30, 50, 80, 100]),
)
def test_edit_distance_and_similarity_match_reference(left, right, percent):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    expected = 100 * distance <= (100 - percent) * max(len(left), len(right))
    assert are_similar(left, right, percent / 100) == expected
    with patch("mastlake.llm.edit_distance._LONG", 0):
        assert are_similar(left, right, percent / 100) == expected


@pytest.mark.parametrize("percent", [0, 50, 80, 100])
@pytest.mark.parametrize("long", [0, 2000])
def test_batch_similarity_matches_pairwise_edit_distance(percent, long):
    # Synthetic texts, deliberately corrupted with roughly as many edits as the threshold allows.
    rng, texts = Random(percent), []
    for length in (0, 1, 5, 30, 64, 130, 400, 700):
        original = rng.choices("ab é\U0001d518", k=length)
        for _ in range(6):
            chars = list(original)
            for _ in range(rng.randint(0, length * (100 - percent) // 120 + 1)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
            texts.append("".join(chars[rng.choice([0, 0, length // 12]) :]))
    left_indices, right_indices = np.tril_indices(len(texts))
    pairs = [(texts[i], texts[j]) for i, j in zip(left_indices, right_indices)]
    expected = [
        100 * edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in pairs
    ]
    with patch("mastlake.llm.edit_distance._LONG", long):
        assert (
            BatchTextComparator(texts, percent / 100)
            .are_similar(left_indices, right_indices)
            .tolist()
            == expected
        )


def test_partially_similar_lines_skip_pairwise_edit_distance():
    rng = Random(8)
    prefix = generate_random_text(rng, 20)
    lines = [f"{prefix} {generate_random_text(rng, 20)}" for _ in range(100)]
    lines.append(f"{lines[0]} too")
    tile = [
        {"node": str(n), "group": str(n), "clue": [n], "line": line.encode()}
        for n, line in enumerate(lines)
    ]
    with patch(
        "mastlake.llm.edit_distance.edit_distance", wraps=edit_distance
    ) as edit_distance_spy:
        edges = line_dedup._find_spanning_edges(pa.array([tile]), not_met_before, 0.8)
    assert edges.to_pylist() == [{"source": "0", "target": "100"}]
    assert edit_distance_spy.call_count < len(lines)


def test_compares_each_unlinked_candidate_pair_once_with_small_batches():
    compared_pairs = []

    def record_and_reject(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compared_pairs.extend(zip(left.tolist(), right.tolist()))
        return np.zeros(len(left), bool)

    groups, bounds = np.arange(30) // 2, [0, 20, 30]
    candidates = not_met_before(
        pa.array([[member % 5] for member in range(30)]), bounds
    )
    with patch("mastlake.llm.line_links._PAIRS_AT_ONCE", 7):
        assert merge_linked_groups(
            groups, bounds, candidates, record_and_reject
        ).tolist() == list(range(15))
    same_tile_pairs = [
        (i, j) for i in range(30) for j in range(i, 30) if i // 20 == j // 20
    ]
    assert sorted(compared_pairs) == [
        (i, j) for i, j in same_tile_pairs if i // 2 != j // 2 and i % 5 != j % 5
    ]


def test_finds_shared_bands_across_partitions_and_many_variants(spark):
    rng = Random(9)
    common, rare, duplicated = (generate_random_text(rng, 40) for _ in range(3))
    texts = [
        rare,
        duplicated,
        *(f"{common} {generate_random_text(rng, 2)}" for _ in range(400)),
        duplicated,
        f"{rare} too",
    ]
    lines = [text.encode() for text in set(texts)]
    band_keys = compute_line_bands(lines, 24, 0.8).to_pylist()
    key_counts = Counter(key for line_keys in band_keys for key in line_keys)
    shared_counts = zip(
        compute_line_digests(lines).tolist(),
        (sum(key_counts[key] > 1 for key in line_keys) for line_keys in band_keys),
    )
    result_df = find_shared_bands(
        make_documents(spark, texts), normal_lines, len(lines), 24, 0.8
    )
    assert_rows(
        result_df.selectExpr("digest", "size(buckets)"),
        [row for row in shared_counts if row[1]],
    )


def test_line_fingerprints_are_independent_of_adjacent_lines():
    rng = Random(0)
    lines = [
        b"a",
        b"abab" * 200,
        *(
            generate_random_text(rng, num_words).encode()
            for num_words in (1, 5, 60, 900, 2)
        ),
    ]
    assert compute_line_simhashes(lines).view(np.uint64).tolist() == list(
        map(plain_simhash, lines)
    )


def test_deduplicates_boilerplate_ignoring_case_digits_and_whitespace(spark):
    texts = [
        "Posted on 2026-05-01\nfirst\n\n---\n12\nfirst",
        "second\nPOSTED  on 2031/12/24!\n\n---\n12",
        "First.",
    ]
    expected = [
        (0, texts[0].removesuffix("\nfirst"), 6, 1, [5]),
        (1, "second\n\n---\n12", 5, 1, [1]),
        (2, "", 1, 1, [0]),
    ]
    assert_rows(dedup_lines(make_documents(spark, texts)), expected)


def test_dedup_with_sliced_buckets_matches_brute_force(spark, without_broadcasts):
    # Synthetic lines, deliberately corrupted with up to eight typos.
    rng = Random(4)
    originals = [generate_random_text(rng, 25) for _ in range(6)]

    def make_corrupted_line() -> str:
        chars = list(rng.choices(originals, [10, 2, 1, 1, 1, 1])[0])
        for _ in range(rng.randint(0, 8)):
            chars[rng.randrange(len(chars))] = "x"
        return "".join(chars)

    texts = ["\n".join(make_corrupted_line() for _ in range(5)) for _ in range(50)]
    # A radius of 64 disables the SimHash prefilter, so every pair is compared by edit distance.
    expected = reference_dedup(texts, radius=64, percent=98)
    assert expected != reference_dedup(texts, radius=7, percent=98)
    assert (
        reference_dedup(texts, radius=7, percent=100)
        != expected
        != reference_dedup(texts, radius=7, percent=0)
    )
    result_df = dedup_lines(
        make_documents(spark, texts), radius=7, min_similarity=0.98, slice_size=6
    )
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_default_settings_have_high_recall_across_line_lengths(spark):
    # Synthetic lines, each followed by a copy that is deliberately corrupted in one of three ways.
    rng = Random(7)

    def add_typo(line: str) -> str:
        pos = rng.randrange(len(line))
        return f"{line[:pos]}x{line[pos + 1 :]}"

    def replace_words(line: str) -> str:
        words = line.split()
        for pos in rng.sample(range(len(words)), len(words) // 10 or 1):
            words[pos] = generate_random_text(rng, 1)
        return " ".join(words)

    def drop_prefix(line: str) -> str:
        return line[len(line) // 6 :]

    cases = [
        (num_words, edit)
        for num_words in (2, 5, 15, 30, 80)
        for edit in (add_typo, replace_words, drop_prefix)
    ]
    pairs = [
        (num_words, line := generate_random_text(rng, num_words), edit(line).strip())
        for num_words, edit in cases * 20
    ]
    result_df = dedup_lines(
        make_documents(spark, [f"{line}\n{variant}" for _, line, variant in pairs])
    )
    removed_lines = dict(result_df.select("doc_id", "removed_lines").collect())
    hits_by_length = {num_words: [] for num_words, _ in cases}
    for doc_id, (num_words, line, variant) in enumerate(pairs):
        if 5 * edit_distance(line, variant) <= max(len(line), len(variant)):
            hits_by_length[num_words].append(removed_lines[doc_id] == [1])
        else:
            assert removed_lines[doc_id] == []
    assert min(map(np.mean, hits_by_length.values())) >= 0.9


def test_merges_line_variants_without_comparing_all_slice_pairs(spark, monkeypatch):
    rng = Random(5)
    tile_row_counts = []
    original_members = line_dedup._members
    monkeypatch.setattr(
        line_dedup,
        "_members",
        lambda df, of: tile_row_counts.append(df.count()) or original_members(df, of),
    )
    line = generate_random_text(rng, 400)
    texts = [f"{line} {generate_random_text(rng, 1)}" for _ in range(600)]
    assert (
        dedup_lines(make_documents(spark, texts), slice_size=8)
        .filter("text != ''")
        .count()
        == 1
    )
    assert sum(tile_row_counts[1:]) < 40 * len(texts)


def test_only_unmatched_fingerprints_scan_entire_hot_bucket(spark, monkeypatch):
    rng = Random(6)
    tile_row_counts = []
    original_members = line_dedup._members
    monkeypatch.setattr(
        line_dedup,
        "_members",
        lambda df, of: tile_row_counts.append(df.count()) or original_members(df, of),
    )
    variants = list(range(4096))
    # The outliers have every fourth bit cleared, like an eighth of the variants, so they share a bucket with them.
    outliers = [rng.getrandbits(63) & 0xEEEEEEEEEEEEEEE0 for _ in range(12)]
    outlier_neighbours = [outlier ^ 0b1110 for outlier in outliers[:6]]
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", zip(variants + outliers + outlier_neighbours)
    )
    assert_rows(
        line_dedup._filter_with_neighbours(fingerprints_df, 3, slice_size=8),
        zip(variants + outliers[:6] + outlier_neighbours),
    )
    assert sum(tile_row_counts) < 40 * len(variants)


def test_corpus_dedup_removes_duplicate_lines_without_over_merging(
    spark, corpus_dir, corpus
):
    def get_normalized_lines(texts) -> list[bytes]:
        return [
            line
            for text in texts
            for line in normal_lines(text.encode())
            if line.strip(b"0 ")
        ]

    retained_lines = get_normalized_lines(
        row.text for row in deduplicated_lines(spark, corpus_dir).collect()
    )
    # Brute-force edit distance comparison clusters the corpus's 7,600 distinct normalized lines into 7,257 groups.
    assert len(set(get_normalized_lines(row[1] for row in corpus))) == 7600
    assert len(set(retained_lines)) == len(retained_lines) == 7257


def test_returns_one_result_per_edge_case_row(odd_documents, odd):
    emptied_indices = (6, 8, 11)
    expected = [
        (row[0], "" if i in emptied_indices else row[1] or "")
        for i, row in enumerate(odd)
    ]
    assert_rows(dedup_lines(odd_documents).select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_lines(no_documents).isEmpty()
