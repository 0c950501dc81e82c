"""Tests for the graph, distance and planning analyses against brute-force results on the same records."""

from collections import Counter, defaultdict
from itertools import product
from types import SimpleNamespace

import pytest

from mastlake.audits.customers import identity_clusters
from mastlake.plans.lookups import current_cells
from mastlake.plans.usage import usage_records
from mastlake.reports import network, rollout
from tests import brute_force
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def records(spark, rough_dir):
    return usage_records(spark, rough_dir).collect()


@pytest.fixture(scope="module")
def cells(spark, rough_dir):
    return [
        SimpleNamespace(**row.asDict())
        for row in current_cells(spark, rough_dir).collect()
    ]


@pytest.fixture(scope="module")
def cells_5g(cells):
    return [
        cell
        for cell in cells
        if cell.technologie == "5G" and cell.longitude is not None
    ]


@pytest.fixture
def sims_by_cell(records):
    sims = defaultdict(set)
    for record in records:
        sims[record.cell_id] |= {record.servedimsi} - {None}
    return sims


def test_distance_to_5g(spark, rough_dir, records, cells, cells_5g, sims_by_cell):
    volume_by_cell = Counter()
    for record in records:
        volume_by_cell[record.cell_id] += record.volume
    expected = []
    for cell in cells:
        if (
            cell.technologie != "5G"
            and cell.longitude is not None
            and cell.cell_id in volume_by_cell
        ):
            km, nearest_id = min(
                (brute_force.distance_km(cell, other), other.cell_id)
                for other in cells_5g
            )
            demand = len(sims_by_cell[cell.cell_id]), volume_by_cell[cell.cell_id]
            expected.append((cell.cell_id, nearest_id, km, *demand))
    assert_rows(rollout.distance_to_5g(spark, rough_dir), expected)


def test_coverage_islands(spark, rough_dir, cells_5g, sims_by_cell):
    pairs = product(cells_5g, repeat=2)
    edges = [
        (src.cell_id, dst.cell_id)
        for src, dst in pairs
        if brute_force.distance_km(src, dst) <= 3
    ]
    expected = []
    for component in brute_force.find_connected_components(edges):
        served_sims = set().union(*(sims_by_cell[cell_id] for cell_id in component))
        expected += [
            (cell_id, min(component), len(component), len(served_sims))
            for cell_id in component
        ]
    assert_rows(rollout.coverage_islands(spark, rough_dir), expected)


def test_site_upgrade_plan(spark, rough_dir, cells, sims_by_cell):
    sims_by_site = defaultdict(set)
    for cell in cells:
        if cell.site_id is not None:
            sims_by_site[cell.site_id] |= sims_by_cell[cell.cell_id]
    covered_sims = set().union(
        *(
            sims_by_site.get(cell.site_id, ())
            for cell in cells
            if cell.technologie == "5G"
        )
    )
    expected = []
    for rank in range(1, 11):
        best_site = min(
            sims_by_site,
            key=lambda site: (-len(sims_by_site[site] - covered_sims), site),
        )
        if new_sims := sims_by_site[best_site] - covered_sims:
            covered_sims |= new_sims
            expected.append((rank, best_site, len(new_sims), len(covered_sims)))
    assert_rows(rollout.site_upgrade_plan(spark, rough_dir), expected)


def test_identity_clusters(spark, rough_dir, records):
    edges = [
        (("servedimsi", record.servedimsi), (column, record[column]))
        for record, column in product(records, ("servedimsi", "device", "servedmsisdn"))
        if record.servedimsi is not None and record[column] is not None
    ]
    expected = []
    for component in brute_force.find_connected_components(edges):
        sims = [value for column, value in component if column == "servedimsi"]
        expected += [(sim, min(sims), len(sims)) for sim in sims]
    assert_rows(identity_clusters(spark, rough_dir), expected)


def test_cell_importance(spark, rough_dir):
    edges = network.cell_transitions(spark, rough_dir).drop("moves").collect()
    assert_rows(
        network.cell_importance(spark, rough_dir), brute_force.page_rank(edges).items()
    )
