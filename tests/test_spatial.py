"""Test spatial operators against brute force in the city, at (0, 0), and near the poles and the antimeridian."""

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.geometry import pairwise_distances_miles
from tests.tables import create_df, request, write_tables
from wardlens import Study
from wardlens.functions.geo import Point
from wardlens.literals import create_arrow_df
from wardlens.operators import clusters, grid, nearby, proximity
from wardlens.operators.components import with_component
from wardlens.plans import maps, maps_sql, siting
from wardlens.plans.shared_sql import IS_ELEVATOR, LOCATED_HISTORY, SERVICE_AREAS

PLACES = [
    (40.8, -73.95),
    (0.0, 0.0),
    (10.0, 179.995),
    (89.995, 30.0),
    (-89.995, -100.0),
]


def random_points(seed, count, stddev):
    """Sample points around each location in PLACES. Some fall beyond a pole or the antimeridian."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [centre + rng.normal(0, stddev, (count, 2)) for centre in PLACES]
    ).tolist()


def create_indexed_df(
    spark, rows, schema="point long, latitude double, longitude double"
):
    return create_arrow_df(
        spark, [(index, *row) for index, row in enumerate(rows)], schema
    )


def requests_at(points):
    return [request(latitude=lat, longitude=lon) for lat, lon in points]


@pytest.mark.parametrize("miles", [0.0, 1.0, 7000.0])
def test_bounding_box_keeps_all_points_within_radius(spark, miles):
    points = (
        random_points(1, 60, 0.012) + PLACES + [(40.801, 286.05), (139.199, 106.05)]
    )
    points_df = create_indexed_df(spark, points)
    for centre, distances in zip(PLACES, pairwise_distances_miles(PLACES, points)):
        result = nearby.within_radius(points_df, Point(*centre), miles).select("point")
        assert_same_rows(result, np.argwhere(distances <= miles).tolist())


def test_radius_join_finds_each_pair_once(spark):
    points = random_points(2, 80, 0.02)
    centres = random_points(3, 9, 0.02)
    points.append(centres[0])
    radii = np.resize(
        [0.0, 0.01, 0.25, 0.5, 1.0, 3.0, 700.0, np.inf, -1.0], len(centres)
    )
    circles_df = create_indexed_df(
        spark,
        np.column_stack([centres, radii]).tolist(),
        "circle long, centre_lat double, centre_lon double, radius_miles double",
    )
    pairs_df = proximity.radius_join(
        create_indexed_df(spark, points), circles_df
    ).select("point", "circle")
    assert_same_rows(
        pairs_df,
        np.argwhere(pairwise_distances_miles(points, centres) <= radii).tolist(),
    )


def test_nearest_site_is_found_at_any_distance(spark):
    points = random_points(4, 150, 0.01) + random_points(5, 20, 30.0)
    sites = random_points(6, 25, 0.01)[:60]
    sites.append(sites[3])
    sites_df = create_indexed_df(
        spark, sites, "site_id long, centre_lat double, centre_lon double"
    )
    result = proximity.nearest_site(create_indexed_df(spark, points), sites_df).select(
        "point", "site_id"
    )
    assert_same_rows(
        result,
        enumerate(pairwise_distances_miles(points, sites).argmin(axis=1).tolist()),
    )


def test_coverage_is_exact_across_poles_and_antimeridian(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, service_requests=requests_at(random_points(7, 120, 0.012))
    )
    assert_matches_sql(
        maps.best_covering_cells(spark, data_dir),
        maps_sql.BEST_COVERING_CELLS,
        data_dir,
    )


def test_coverage_can_be_zero_when_radius_is_smaller_than_cell(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, service_requests=requests_at([(40.8, -73.95), (40.8104, -73.9504)])
    )
    coverage_df = maps.best_covering_cells(spark, data_dir, Study(radius_miles=0.001))
    assert_same_rows(coverage_df, [(40.8, -73.95, 1, 1, 1), (40.81, -73.95, 1, 0, 2)])


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(1999)]
    star = [(2000, n) for n in range(2001, 2500)]
    edges = create_arrow_df(
        spark,
        [*chain, *star, (2501, 2500), (2500, 2501), (2502, 2502)],
        "a long, b long",
    )
    nodes_by_component = {}
    for node, component in with_component(
        spark.range(2504).toDF("node"), edges
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [set(range(2000)), set(range(2000, 2500)), {2500, 2501}, {2502}, {2503}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.usefixtures("large_scale_joins")
def test_clusters_stay_exact_when_dense_cubes_are_subdivided(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clusters, "MAX_DIRECT_PAIRS", 20)
    rng = np.random.default_rng(8)
    # Parallel diagonal streets about a tenth of a mile apart, whose bounding boxes are all closer than that.
    offsets = np.cumsum([0, 0.098, 0.101, 0.0995, 0.103, 0.0999])
    streets = [
        (position + offset, position - offset)
        for offset in offsets
        for position in rng.uniform(0, 0.06, 40)
    ]
    points = (
        np.array(streets) / np.sqrt(2) / [69.0934, 52.3034] + [40.8, -73.95]
    ).tolist() + random_points(9, 40, 0.003)
    data_dir = write_tables(
        tmp_path, service_requests=requests_at(points[:240] + points[280:])
    )
    assert_matches_sql(
        maps.density_clusters(spark, data_dir), maps_sql.DENSITY_CLUSTERS, data_dir
    )


def test_border_point_does_not_merge_clusters(spark):
    south = [(40.7978, -73.95)] * 4 + [(40.7988, -73.95)]
    north = [(40.8012, -73.95)] + [(40.8022, -73.95)] * 4
    result = clusters.density_clusters(
        create_df(spark, requests_at([*south, (40.8, -73.95), *north, (41.0, -73.95)]))
    )
    assert_same_rows(
        result.select("latitude", "role", "cluster_lat"),
        [
            (40.7978, "core", 40.7978),
            (40.7988, "core", 40.7978),
            (40.8, "border", 40.7978),
            (40.8012, "core", 40.8012),
            (40.8022, "core", 40.8012),
            (41.0, "noise", None),
        ],
    )


def test_hotspot_breaks_ties_by_lowest_latitude_and_returns_centroid(spark):
    points_df = create_df(
        spark,
        requests_at(
            [(40.8001, -73.95), (40.8003, -73.95), (40.803, -73.96), (40.803, -73.96)]
        ),
    )
    assert_same_rows(grid.hotspot(points_df), [(40.8, -73.95, 2, 40.8002, -73.95)])
    header, records = grid.density_matrix(
        grid.density_grid(grid.grid_counts(points_df))
    )
    assert header.first().fields == ["lat_bin", "-73.96", "-73.95"]
    assert [record.fields for record in records.collect()] == [
        ["40.8", "0", "2"],
        ["40.803", "2", "0"],
    ]


@pytest.mark.parametrize(
    "points",
    [[(1.0, 1.0)], [(1.0, 1.0), (2.0, 2.0)], [(1.0, 1.0), (1.0, 1.0), (1.001, 1.001)]],
)
def test_z_score_is_null_when_undefined(spark, points):
    assert {
        row.z_score
        for row in grid.hotspot_significance(
            create_df(spark, requests_at(points))
        ).collect()
    } == {None}


def test_greedy_cover(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        points = conn.sql(
            f"SELECT latitude, longitude FROM {LOCATED_HISTORY} WHERE {IS_ELEVATOR}"
        ).fetchall()
        sites = np.array(conn.sql(f"FROM {SERVICE_AREAS} ORDER BY site_id").fetchall())
    uncovered = pairwise_distances_miles(points, sites[:, 1:3]) <= sites[:, 3]
    expected = []
    while len(expected) < 10 and uncovered.any():
        best_index = uncovered.sum(axis=0).argmax()
        gain = int(uncovered[:, best_index].sum())
        uncovered = uncovered[~uncovered[:, best_index]]
        covered = len(points) - len(uncovered)
        expected.append(
            (
                len(expected) + 1,
                int(sites[best_index, 0]),
                gain,
                covered,
                covered / len(points),
            )
        )
    assert_same_rows(siting.greedy_site_cover(spark, data_dir), expected)
