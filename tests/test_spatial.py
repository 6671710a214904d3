"""Test proximity search, connected components and spatial reports against brute-force results."""

import math
import random
import re
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from skyledger.analytics.spatial import (
    compare_with_neighbours,
    find_site_networks,
    detect_rain_systems,
)
from skyledger.operators import proximity
from skyledger.operators.components import connected_components
from skyledger.operators.readings import observations
from skyledger.plans.catalog import named_queries
from skyledger.sources.datasets import SCHEMAS, load
from tests.building import at, make_archive_rows, time_text, write_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_plans import get_executed_plan


def find_connected_components(nodes, get_neighbours):
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component.extend(new_neighbours)
        components.append(sorted(component))
    return sorted(components)


def great_circle_distance_km(a, b):
    def to_unit_vector(site):
        lat = math.radians(site["lat"])
        lon = math.radians(site["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def generate_clustered_coordinates(count, lat, lon, degrees, seed=0):
    rng = random.Random(seed)
    return [
        (
            lat + rng.uniform(-degrees, degrees),
            (lon + rng.uniform(-degrees, degrees)) % 360 - 180,
        )
        for _ in range(count)
    ]


def make_sites(coords):
    return [
        {"site_id": n, "lat": lat, "lon": lon} for n, (lat, lon) in enumerate(coords)
    ]


def test_link_counts_match_sites_within_radius(table_of):
    polar_coords = [(89.9, lon) for lon in range(-180, 180, 15)] + [
        (90.0, 0.0),
        (90.0, 50.0),
    ]
    sites = make_sites(
        [
            *generate_clustered_coordinates(250, -16, 0, 0.4),
            *generate_clustered_coordinates(40, -16, 0, 0.001),
            *polar_coords,
            *[(5, 5)] * 9,
        ]
    )
    expected = [
        (a["site_id"], sum(great_circle_distance_km(a, b) <= 20 for b in sites) - 1)
        for a in sites
    ]
    assert_same_rows(
        find_site_networks(table_of("poll_sites", sites), 20).select(
            "site_id", "links"
        ),
        expected,
    )


@pytest.mark.parametrize("degrees", [0.02, 0.5])
def test_dense_cluster_avoids_pairwise_expansion(table_of, degrees):
    sites = make_sites(generate_clustered_coordinates(16_000, 48, 190, degrees))
    assert (
        proximity.tile_sites(table_of("poll_sites", sites), 30).contacts.count()
        < len(sites) / 8
    )


@pytest.mark.parametrize("name", ["site_networks", "neighbour_temperature_check"])
def test_reports_match_sql_for_dense_clusters(
    spark, configure, monkeypatch, tmp_path, name
):
    # Simulate large clusters by splitting each one across many tiles and Arrow batches.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(proximity, "TILE_POSITIONS", 16)
    rng = random.Random(5)
    chain = [(40 + n * 0.13, 7.0) for n in range(60)]
    coords = [
        *generate_clustered_coordinates(200, 3, 0, 0.25),
        *generate_clustered_coordinates(90, 3.3, 0.3, 0.001),
        *[(3.0, 179.9)] * 70,
        *chain,
    ]
    # Some sites never report, which leaves entire tiles in the chain without readings.
    readings = [
        {
            "site_id": n,
            "time_text": time_text(at(60 * hour)),
            "temperature": rng.randrange(40) / 2,
        }
        for n, hour in product(range(len(coords)), range(3))
        if rng.random() < 0.8 and n % 10 > 2
    ]
    tables = {
        "poll_sites": make_sites(coords),
        "reading_archive": make_archive_rows(readings),
    }
    for table in SCHEMAS:
        write_table(tmp_path, table, tables.get(table, []))
    assert_matches_sql(named_queries()[name](spark, str(tmp_path)), name, str(tmp_path))


def run_neighbour_check(table_of, coords, readings):
    observed = observations(table_of("reading_archive", readings))
    return compare_with_neighbours(observed, table_of("poll_sites", make_sites(coords)))


def make_hourly_readings(num_sites, num_hours):
    pairs = product(range(num_sites), range(num_hours))
    return make_archive_rows(
        [{"site_id": n, "time_text": time_text(at(60 * hour))} for n, hour in pairs]
    )


def test_temperatures_are_not_exploded_before_sorting(table_of):
    assert "Generate" not in get_executed_plan(
        run_neighbour_check(table_of, [(5, 5)] * 3, make_hourly_readings(3, 1))
    )


def test_sort_partition_count_scales_with_reading_count(spark, table_of, monkeypatch):
    monkeypatch.setattr("skyledger.operators.neighbours._TASK_ROWS", 3)
    num_hours = 5 * spark.sparkContext.defaultParallelism
    plan = get_executed_plan(
        run_neighbour_check(table_of, [(5, 5)] * 3, make_hourly_readings(3, num_hours))
    )
    assert (
        int(re.search(r"hashpartitioning\(tile#\w+, day#\w+, (\d+)", plan)[1])
        >= num_hours
    )


def test_neighbour_check_excludes_invalid_readings_and_sites(table_of):
    coords = [*[(5, 5)] * 3, (5, 5.1), (95, 5), (None, None)]
    valid_rows = [
        {"site_id": n, "temperature": t} for n, t in enumerate([10.0, 10.0, 17.0])
    ]
    # These edge cases are synthetic.
    edge_case_rows = [
        *({"site_id": site_id} for site_id in (None, 0, 4, 5, 99)),
        *({"site_id": 3, "temperature": t} for t in (None, math.nan)),
        *({"site_id": 3, "time_text": text} for text in (None, "", time_text(at(60)))),
    ]
    readings = make_archive_rows(
        [{"time_text": time_text(at(0)), **row} for row in valid_rows + edge_case_rows]
    )
    expected = [(n, at(0), 10.0, 2, 13.5, False) for n in (0, 1)]
    expected.append((2, at(0), 17.0, 2, 10.0, True))
    assert_same_rows(run_neighbour_check(table_of, coords, readings * 2), expected)
    assert_same_rows(run_neighbour_check(table_of, coords, []), [])


@pytest.mark.parametrize("chunk_edges", [300, 1_000_000])
def test_connected_components_of_chains_stars_and_isolated_nodes(spark, chunk_edges):
    rng = random.Random(2)
    ids = rng.sample(range(-(10**9), 10**9), 26_000)
    chain_edges = list(zip(ids[:15_000], ids[1:15_000], strict=False))
    star_edges = [(leaf, ids[15_000]) for leaf in ids[15_001:24_000]]
    random_edges = [tuple(rng.sample(ids[24_000:], 2)) for _ in range(900)]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *((node, node) for node in ids[24_000:]),
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)

    labels = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), chunk_edges
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_connected_components(ids, adjacency.get)


@pytest.mark.parametrize("folder", ["edge_dir", "sample_dir"])
def test_rain_systems_match_brute_force(spark, request, folder):
    observed = observations(
        load(spark, request.getfixturevalue(folder), "reading_archive")
    )
    rows_by_cell = defaultdict(list)
    for row in observed.where("abs(lat) <= 90 AND abs(lon) <= 180").collect():
        if row.weathercode in (51, 53, 55, 61, 63, 65):
            lon_index = (math.floor(4 * row.lon) + 720) % 1440 - 720
            rows_by_cell[
                row.time_utc.replace(minute=0), math.floor(4 * row.lat), lon_index
            ].append(row)

    def get_adjacent_cells(cell):
        return [
            (
                cell[0] + timedelta(hours=h),
                cell[1] + i,
                (cell[2] + j + 720) % 1440 - 720,
            )
            for h, i, j in product((-1, 0, 1), repeat=3)
        ]

    expected = []
    for system in find_connected_components(rows_by_cell, get_adjacent_cells):
        rows = [row for cell in system for row in rows_by_cell[cell]]
        num_sites = len({row.site_id for row in rows})
        max_windspeed = max(row.windspeed for row in rows)
        expected.append(
            (*system[0], system[-1][0], len(system), num_sites, max_windspeed)
        )
    assert_same_rows(detect_rain_systems(observed), expected)
