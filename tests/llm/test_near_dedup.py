from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from mastlake.llm import bk_trees, near_dedup
from mastlake.llm.bk_trees import BKForest, build_trees
from mastlake.llm.near_dedup import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
    simhash,
)
from mastlake.llm.pigeonhole import (
    find_hot_buckets,
    assign_buckets,
    assign_slices,
    build_key_masks,
)
from mastlake.llm.queries import near_duplicates
from tests.builders import make_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents,
    find_connected_components,
    lower_ascii,
    generate_random_text,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def are_near(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def generate_clustered_fingerprints(rng: Random, clusters: int, size: int) -> list[int]:
    """Generate distinct fingerprints, each within Hamming distance 6 of its cluster centre."""
    centres = [rng.getrandbits(64) for _ in range(clusters)] * size
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in centres
    )
    return list({(centre ^ mask) - 2**63 for centre, mask in zip(centres, flip_masks)})


def assert_components_match_brute_force(components_df, values: list[int]) -> None:
    component_ids = {value: value for value in values} | {
        int(node): int(group) for node, group in components_df.collect()
    }
    assert find_connected_components(
        values, lambda one, other: component_ids[one] == component_ids[other]
    ) == find_connected_components(values, are_near)


@given(st.text("aAbÉ \x1f \n\x0c", max_size=40))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**10, 10**13])
@given(st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_radius_share_a_bucket_key(fingerprints, flipped_bits):
    assert any(
        not mask & sum(1 << bit for bit in flipped_bits)
        for mask in build_key_masks(4, fingerprints)
    )


def test_bk_forest_finds_exactly_the_pairs_within_radius(monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 100)
    values = generate_clustered_fingerprints(Random(1), clusters=5, size=60)
    sizes = np.array([1, 100, len(values) - 101])
    tree_ids = np.repeat([0, 1, 2], sizes)
    fingerprints = np.array(values)
    hits = BKForest(fingerprints, build_trees(fingerprints, sizes), sizes).search(
        fingerprints, tree_ids, 4
    )
    indices = range(len(values))
    expected = [
        (a, b)
        for a in indices
        for b in indices
        if tree_ids[a] == tree_ids[b] and are_near(values[a], values[b])
    ]
    assert (
        sorted(pair for queries, nodes in hits for pair in zip(queries, nodes))
        == expected
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
    sizes = np.array([5000])
    forest = BKForest(values, build_trees(values, sizes), sizes)
    visit_counts = []
    original_distance = bk_trees.bit_distance
    monkeypatch.setattr(
        bk_trees,
        "bit_distance",
        lambda a, b: visit_counts.append(len(a)) or original_distance(a, b),
    )
    list(forest.search(values[:100], np.zeros(100, int), 4))
    assert sum(visit_counts) < 0.3 * 100 * len(values)


def test_slicing_hot_buckets_preserves_connected_components(spark, without_broadcasts):
    values = generate_clustered_fingerprints(Random(2), clusters=2, size=300)
    fingerprints_df = make_dataframe(
        spark, "fingerprint long", [(value,) for value in values]
    )
    bucketed_df = assign_buckets(fingerprints_df, radius=4)
    sliced_df = assign_slices(
        bucketed_df, find_hot_buckets(bucketed_df, slice_size=16), "fingerprint"
    )
    slice_sizes_df = sliced_df.groupBy("bucket", "slice", "slices").count()
    assert (
        not slice_sizes_df.filter("slices > 5").isEmpty()
        and slice_sizes_df.filter("count > 32").isEmpty()
    )
    assert_components_match_brute_force(
        group_fingerprints(fingerprints_df, 4, tree_size=16), values
    )


def test_large_near_duplicate_group_needs_few_tree_queries(spark, monkeypatch):
    rng = Random(4)
    query_counts = []
    build_queries = near_dedup._asking

    def build_and_count_queries(parties, slices):
        queries = build_queries(parties, slices)
        query_counts.append(queries.selectExpr("sum(size(queries))").first()[0])
        return queries

    def make_random_mask(bits: range, count: int) -> int:
        return sum(1 << bit for bit in rng.sample(bits, count))

    monkeypatch.setattr(near_dedup, "_asking", build_and_count_queries)
    monkeypatch.setattr(near_dedup, "_REACH_GROWTH", 6)
    core = [make_random_mask(range(16), 4) for _ in range(2000)]
    # Each outlier matches only the core fingerprint it was derived from, which may be in any tree.
    outliers = [
        fingerprint | make_random_mask(range(16, 63), 4) for fingerprint in core[:20]
    ]
    values = list({*core, *outliers})
    components_df = group_fingerprints(
        make_dataframe(spark, "fingerprint long", zip(values)), 4, tree_size=8
    )
    assert_components_match_brute_force(components_df, values)
    assert len(query_counts) > 2 and sum(query_counts) < 4 * len(
        build_key_masks(4, len(values))
    ) * len(values)


def test_corpus_near_duplicates_match_brute_force(spark, corpus_dir, corpus):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in corpus}
    groups = find_connected_components(
        list(fingerprints),
        lambda one, other: are_near(fingerprints[one], fingerprints[other]),
    )
    assert any(
        len({fingerprints[member] for member in group}) > 1 for group in groups.values()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in groups.items()
    ]
    assert_rows(near_duplicates(spark, corpus_dir), expected)


def test_groups_near_duplicates_transitively(spark):
    words = generate_random_text(Random(3), 3300).split()
    texts = [" ".join(words[start : start + 3000]) for start in range(300, 0, -2)]
    assert not are_near(simhash(texts[0].encode()), simhash(texts[-1].encode()))
    assert_rows(
        find_near_duplicates(make_documents(spark, texts))
        .select("component_id")
        .distinct(),
        [(0,)],
    )


def test_deduplicates_edge_case_rows_by_component(odd_documents, odd):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_rows(
        deduped_df.select(deduped_df.columns[:4]), [odd[i] for i in (0, 3, 4, 7, 9, 10)]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
