"""Compare candidate sites by the demand they would serve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from wardlens.functions.geo import has_finite_coordinates
from wardlens.functions.numbers import sum_if
from wardlens.literals import create_arrow_df
from wardlens.operators.grid import (
    CELL_COLS,
    LOCATION,
    cell_summaries,
    count_locations,
    located,
)
from wardlens.operators.joins import semi_join_keys, lookup_join
from wardlens.operators.proximity import (
    CENTRE_COLS,
    as_circles,
    nearest_site,
    radius_join,
)
from wardlens.workspace import materialize


def service_areas(sites: DataFrame, default_miles: float = 1.0) -> DataFrame:
    """Return ``site_id``, ``centre_lat``, ``centre_lon`` and ``radius_miles`` for each site with coordinates."""
    radius = coalesce("radius_miles", lit(float(default_miles)))
    return as_circles(
        located(sites).select("site_id", *LOCATION, "radius_miles"), radius
    )


def demand_by_year(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Count ``requests_in_radius`` per site, year and complaint type. A request counts for every site covering it.

    The radius join and partial aggregation run map-side, so only the counts are shuffled.
    """
    points = located(requests).select(
        *LOCATION, year("created_date").alias("year"), "complaint_type"
    )
    matched = radius_join(points, areas)
    return matched.groupBy("site_id", "year", "complaint_type").agg(
        count("*").alias("requests_in_radius")
    )


def nearest_site_workload(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign requests to the nearest site; return each site's total and out-of-radius counts and mean/max distance."""
    radii = areas.select("site_id", "radius_miles")
    assigned = lookup_join(
        nearest_site(materialize(count_locations(requests)), areas), radii, ["site_id"]
    )
    distance = col("distance_miles")
    workloads = assigned.groupBy("site_id").agg(
        F.sum("requests").alias("requests"),
        sum_if(distance > col("radius_miles"), "requests").alias("beyond_radius"),
        (F.sum(distance * col("requests")) / F.sum("requests")).alias("avg_miles"),
        F.max(distance).alias("max_miles"),
    )
    return (
        areas.select("site_id")
        .join(workloads, "site_id", "left")
        .fillna({"requests": 0, "beyond_radius": 0})
    )


def aggregate_cover_sets(locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum ``requests`` from ``count_locations`` for each distinct set of ``sites`` that covers a location.

    Each set is a region formed by the intersecting service areas, so the row count is bounded by the sites alone.
    """
    by_location = radius_join(locations, areas).groupBy(*LOCATION, "requests")
    cover_sets = by_location.agg(sort_array(collect_list("site_id")).alias("sites"))
    return materialize(
        cover_sets.groupBy("sites").agg(F.sum("requests").alias("requests"))
    )


def site_overlap(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``shared_requests`` and the Jaccard index (``overlap``) for each pair of sites with requests in common."""
    members = aggregate_cover_sets(count_locations(requests), areas).select(
        "*", posexplode("sites").alias("index", "site_a")
    )
    site_totals = members.groupBy("site_a").agg(F.sum("requests").alias("reach_a"))
    shared = (
        members.withColumn(
            "site_b", explode(F.slice("sites", col("index") + 2, size("sites")))
        )
        .groupBy("site_a", "site_b")
        .agg(F.sum("requests").alias("shared_requests"))
    )
    union_size = col("reach_a") + col("reach_b") - col("shared_requests")
    return (
        shared.join(site_totals, "site_a")
        .join(site_totals.toDF("site_b", "reach_b"), "site_b")
        .select(
            "site_a",
            "site_b",
            "shared_requests",
            (col("shared_requests") / union_size).alias("overlap"),
        )
    )


def greedy_cover(
    requests: DataFrame, areas: DataFrame, max_sites: int = 10
) -> DataFrame:
    """Select up to ``max_sites`` sites by greedy maximum coverage, stopping early if no site adds any requests.

    The requests are scanned once. Each iteration runs one aggregation over the cover sets and collects a single row.
    """
    locations = materialize(count_locations(requests))
    total = locations.agg(F.sum("requests")).first()[0]
    uncovered = aggregate_cover_sets(locations, areas)
    steps, covered = [], 0
    for step in range(1, max_sites + 1):
        gains = uncovered.select(explode("sites").alias("site_id"), "requests").groupBy(
            "site_id"
        )
        best = (
            gains.agg(F.sum("requests").alias("added"))
            .orderBy(desc("added"), "site_id")
            .first()
        )
        if best is None:
            break
        covered += best.added
        steps.append((step, best.site_id, best.added, covered, covered / total))
        uncovered = uncovered.filter(~array_contains("sites", best.site_id))
    schema = "step int, site_id long, added_requests long, covered_requests long, covered_share double"
    return create_arrow_df(requests.sparkSession, steps, schema)


def coverage_gaps(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the requests per postal code that are ``unlocated``, ``covered`` by at least one site, or ``uncovered``."""
    locations = materialize(
        requests.groupBy("incident_zip", *LOCATION).agg(count("*").alias("rows"))
    )
    matched = (
        radius_join(locations.filter(has_finite_coordinates()), areas)
        .select(*locations.columns)
        .distinct()
    )
    tagged = locations.withColumn(
        "tally", when(has_finite_coordinates(), "located").otherwise("unlocated")
    ).union(matched.withColumn("tally", lit("covered")))
    geocoded, unlocated, covered = (
        sum_if(col("tally") == t, "rows") for t in ("located", "unlocated", "covered")
    )
    return tagged.groupBy("incident_zip").agg(
        (geocoded + unlocated).alias("requests"),
        unlocated.alias("unlocated"),
        covered.alias("covered"),
        (geocoded - covered).alias("uncovered"),
        try_divide(geocoded - covered, geocoded).alias("uncovered_share"),
    )


def dispatch(deliveries: DataFrame, areas: DataFrame) -> DataFrame:
    """Route each delivery to the nearest site whose radius covers it. If none does, ``outcome`` gives the reason."""
    key_cols = ["update_id", "unique_key"]
    candidates = radius_join(
        located(deliveries).select(*key_cols, *LOCATION), areas
    ).select(
        *key_cols,
        lit(True).alias("located"),
        struct("distance_miles", "site_id").alias("offer"),
    )
    nearest = (
        candidates.unionByName(
            deliveries.select(*key_cols, has_finite_coordinates().alias("located")),
            allowMissingColumns=True,
        )
        .groupBy(*key_cols)
        .agg(F.max("located").alias("located"), F.min("offer").alias("offer"))
    )
    outcome = (
        when(col("offer").isNotNull(), "dispatched")
        .when(col("located"), "out_of_reach")
        .otherwise("unlocated")
    )
    return nearest.select(
        *key_cols, outcome.alias("outcome"), "offer.site_id", "offer.distance_miles"
    )


def run_site_studies(
    settings: DataFrame, requests: DataFrame, history: DataFrame, decimals: int = 3
) -> DataFrame:
    """Find the hotspot for each parameter set and count the historical requests within its radius.

    Each table is scanned once for any number of studies, and studies with identical parameters share computation.
    """
    filter_cols = ["kind", "study_year", "area"]
    studies = settings.withColumns({"kind": lower("kind"), "area": lower("area")})
    candidates = located(requests).select(
        lower("complaint_type").alias("kind"),
        year("created_date").alias("study_year"),
        lower("borough").alias("area"),
        *LOCATION,
    )
    points = semi_join_keys(candidates, studies.select(*filter_cols))
    site = struct(
        "complaints_in_bin",
        col("avg_lat").alias("centre_lat"),
        col("avg_lon").alias("centre_lon"),
    )
    hotspots = (
        cell_summaries(points, filter_cols, decimals)
        .groupBy(*filter_cols)
        .agg(
            F.sum("complaints_in_bin").alias("points"),
            min_by(site, struct(-col("complaints_in_bin"), *CELL_COLS)).alias("site"),
        )
    )
    study_sites = materialize(
        studies.join(hotspots, filter_cols, "left").select(
            "study_id", "radius_miles", "points", "site.*"
        )
    )

    circle_cols = [*CENTRE_COLS, "radius_miles"]
    circles = (
        study_sites.filter(col("points").isNotNull()).select(*circle_cols).distinct()
    )
    demand = (
        radius_join(count_locations(history), circles)
        .groupBy(*circle_cols)
        .agg(F.sum("requests").alias("near"))
    )
    return study_sites.join(demand, circle_cols, "left").select(
        "study_id",
        coalesce("points", lit(0)).alias("points"),
        "complaints_in_bin",
        col("centre_lat").alias("site_lat"),
        col("centre_lon").alias("site_lon"),
        when(col("points").isNotNull(), coalesce("near", lit(0))).alias(
            "requests_in_radius"
        ),
    )
