"""Test the generic operators against brute-force implementations on random data with a skewed key."""

from collections import Counter, defaultdict, namedtuple
from datetime import date
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import desc

from mastlake.functions.times import DAY
from mastlake.operators.calendar import fill_missing_days
from mastlake.operators.graphs import connected_components, page_rank
from mastlake.operators.intervals import (
    count_concurrent_members,
    count_events_in_ranges,
    merge_intervals,
)
from mastlake.operators.joins import join_null_safe
from mastlake.operators.ranking import latest_per_key, most_frequent, number_rows
from mastlake.operators.similarity import find_one_edit_pairs
from mastlake.operators.spatial import with_cluster, with_nearest
from tests import brute_force
from tests.builders import make_dataframe
from tests.compare import assert_rows

Point = namedtuple("Point", "name longitude latitude")
POINT_SCHEMA = "name string, longitude double, latitude double"
STEP = DAY // 24


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def key(random: Random) -> str:
    return random.choice(["hot", "hot", "hot", "a", "b"])


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = make_dataframe(
        spark,
        "key string, version int",
        [("a", 1), ("a", None), ("a", 2), (None, None)],
    )
    assert_rows(latest_per_key(df, ["key"], ["version"]), [("a", 2), (None, None)])


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [("a", None)] * 3 + [
        ("a", "y"),
        ("a", "x"),
        ("b", "x"),
        ("b", "z"),
        ("b", "z"),
        ("c", None),
    ]
    df = make_dataframe(spark, "key string, value string", rows)
    assert_rows(most_frequent(df, ["key"], "value"), [("a", "x"), ("b", "z")])


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, many_partitions, random, keys):
    rows = [(random.choice(["hot", "hot", "a", None]), i) for i in range(300)]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if keys else None].append(row)
    expected = [
        (*row, row_no, len(group))
        for group in groups.values()
        for row_no, row in enumerate(group, 1)
    ]
    numbered_df = number_rows(
        make_dataframe(spark, "key string, value int", rows), keys, [desc("value")]
    )
    assert_rows(numbered_df.select("key", "value", "row_no", "group_rows"), expected)


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_dataframe(spark, "key string", [("a",), (None,), ("b",)])
    right_df = make_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [("a", 1), (None, 2), ("b", None)],
    )


def test_missing_days_are_filled_with_zeros(spark):
    first_day = date(2026, 5, 1)
    last_day = date(2026, 5, 9)
    totals_df = make_dataframe(
        spark,
        "key string, day date, total int",
        [("a", first_day, 5), (None, last_day, 7)],
    )
    expected = [
        ("a", first_day, 5),
        ("a", last_day, 0),
        (None, first_day, 0),
        (None, last_day, 7),
    ]
    assert_rows(fill_missing_days(totals_df, "key", totals_df.select("day")), expected)


def test_intervals_merge_across_day_boundaries(spark, random):
    gap = 2 * STEP
    starts = [(key(random), random.randrange(-48, 200) * STEP) for _ in range(150)]
    intervals = [
        (group, start, start + random.choice([0, 0, 0, 1, 30]) * STEP, 1)
        for group, start in starts
    ]
    expected = []
    for group, start, end, count in sorted(intervals):
        if expected and expected[-1][0] == group and start - expected[-1][2] < gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((group, start, end, count))
    df = make_dataframe(
        spark, "key string, first bigint, last bigint, count bigint", intervals
    )
    assert_rows(merge_intervals(df, "key", gap, ["count"]), expected)


def test_concurrency_counts_each_member_once(spark, random):
    starts = [
        (key(random), random.choice("uvwxyz"), random.randrange(100))
        for _ in range(120)
    ]
    hour_ranges = [
        (group, member, start, start + random.choice([1, 2, 24]))
        for group, member, start in starts
    ]
    active_hours = {
        (group, member, hour)
        for group, member, start, end in hour_ranges
        for hour in range(start, end)
    }
    intervals = [
        (group, member, start * STEP, end * STEP)
        for group, member, start, end in hour_ranges
    ]
    df = make_dataframe(
        spark, "key string, member string, start bigint, end bigint", intervals
    )
    actual = [
        ((segment.key, second // STEP), segment.active)
        for segment in count_concurrent_members(df, "key", "member").collect()
        for second in range(segment.second, segment.second + segment.seconds, STEP)
    ]
    assert sorted(actual) == sorted(
        Counter((group, hour) for group, _, hour in active_hours).items()
    )


def test_events_are_counted_in_inclusive_ranges(spark, random):
    events = [
        (key(random), random.randrange(100) * STEP, random.randint(1, 3))
        for _ in range(80)
    ]
    starts = [(key(random), random.randrange(-30, 130) * STEP) for _ in range(80)] + [
        ("silent", 0)
    ]
    ranges = [
        (group, start, start + random.choice([0, STEP, DAY, 3 * DAY]))
        for group, start in starts
    ]
    expected = []
    for group, start, end in set(ranges):
        events_in_range = [
            event for event in events if event[0] == group and start <= event[1] <= end
        ]
        earliest = min((second for _, second, _ in events_in_range), default=None)
        expected.append(
            (group, start, end, sum(count for *_, count in events_in_range), earliest)
        )
    actual_df = count_events_in_ranges(
        make_dataframe(spark, "key string, first bigint, last bigint", ranges),
        make_dataframe(spark, "key string, second bigint, events bigint", events),
        "key",
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("bytes_per_task", [1, 1 << 20])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, many_partitions, random, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(
        "mastlake.operators.graphs._EDGE_BYTES_PER_TASK", bytes_per_task
    )
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(150)]
    edges += [("hub", f"spoke{i}") for i in range(100)] + [("alone", "alone")]
    edges += [
        (f"n{random.randrange(150)}", f"n{random.randrange(150)}") for _ in range(80)
    ]
    actual = connected_components(
        make_dataframe(spark, "source string, target string", edges + edges[:20])
    ).collect()
    assert len(actual) == len({node for edge in edges for node in edge})
    assert brute_force.group_by_label(actual) == brute_force.find_connected_components(
        edges
    )


def test_page_rank_handles_dangling_and_unreachable_nodes(spark, random):
    pairs = {
        (f"n{random.randrange(15)}", f"n{random.randrange(5, 25)}") for _ in range(60)
    }
    edges = [(source, target, random.randint(1, 9)) for source, target in sorted(pairs)]
    scores_df = page_rank(
        make_dataframe(spark, "source string, target string, weight bigint", edges)
    )
    assert_rows(scores_df, brute_force.page_rank(edges).items())


def test_find_one_edit_pairs_handles_short_long_and_unicode_strings(spark):
    long_text = "abcdefghij" * 9
    texts = [
        "".join(letters) for size in range(4) for letters in product("aé𝔘", repeat=size)
    ]
    texts += [
        long_text,
        long_text[1:],
        long_text + "x",
        long_text[:40] + long_text[41:],
        long_text[:40] + "XY" + long_text[42:],
    ]
    texts += [long_text[:size] for size in (31, 32, 33)]
    df = make_dataframe(
        spark,
        "key string, text string",
        [("k", text) for text in texts * 2] + [("other", "b")],
    )
    actual = [
        sorted(pair) for _, *pair in find_one_edit_pairs(df, ["key"], "text").collect()
    ]
    expected = [
        sorted(pair)
        for pair in combinations(texts, 2)
        if brute_force.edit_distance(*pair) == 1
    ]
    assert sorted(actual) == sorted(expected)


def generate_points(random: Random, prefix: str, count: int) -> list[Point]:
    """Generate random points in dense and sparse areas, on the antimeridian and near the North Pole."""
    areas = [
        (3.0, 36.0, 0.01),
        (3.0, 36.0, 0.2),
        (0.0, 0.0, 80.0),
        (180.0, 10.0, 0.05),
        (0.0, 89.95, 0.05),
    ]
    points = []
    for i in range(count):
        center_lon, center_lat, spread = random.choice(areas)
        longitude = (center_lon + random.uniform(-spread, spread) + 180) % 360 - 180
        points.append(
            Point(
                f"{prefix}{i}", longitude, center_lat + random.uniform(-spread, spread)
            )
        )
    return points


def test_with_nearest_finds_nearest_target_at_any_distance(spark, random):
    targets = generate_points(random, "t", 120)
    targets.append(targets[0]._replace(name="a twin"))
    points = generate_points(random, "p", 120) + [
        targets[0],
        Point("far side", -120.0, -80.0),
    ]
    expected = [
        (
            point.name,
            *min(
                (brute_force.distance_km(point, target), target.name)
                for target in targets
            ),
        )
        for point in points
    ]
    actual_df = with_nearest(
        make_dataframe(spark, POINT_SCHEMA, points),
        make_dataframe(spark, POINT_SCHEMA, targets),
        "name",
    )
    assert_rows(actual_df.select("name", "distance_km", "nearest"), expected)


def test_with_nearest_returns_nulls_without_targets(spark):
    points_df = make_dataframe(spark, POINT_SCHEMA, [("p", 1.0, 2.0)])
    actual_df = with_nearest(points_df, points_df.limit(0), "name")
    assert_rows(actual_df.select("name", "distance_km", "nearest"), [("p", None, None)])


def test_with_cluster_transitively_links_points_within_radius(spark, random):
    points = generate_points(random, "p", 300) + [
        Point(f"road{i}", 20 + i * 0.0269, 0.0) for i in range(30)
    ]
    points.append(Point("just too far", 20 - 0.0271, 0.0))
    edges = [
        (a.name, b.name)
        for a, b in product(points, repeat=2)
        if brute_force.distance_km(a, b) <= 3
    ]
    actual = (
        with_cluster(make_dataframe(spark, POINT_SCHEMA, points), 3.0)
        .select("name", "cluster")
        .collect()
    )
    assert brute_force.group_by_label(actual) == brute_force.find_connected_components(
        edges
    )
