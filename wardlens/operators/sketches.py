"""Approximate aggregations using mergeable sketches. Each needs one scan, with shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from wardlens.functions.geo import cell_centre
from wardlens.functions.times import hours_between
from wardlens.operators.grid import LOCATION, located
from wardlens.operators.lifecycle import filter_valid_closures

# Number of intermediate groups used to combine the per-partition frequent-items sketches before the final merge.
_MERGE_GROUPS = 512


def approx_closing_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of hours to close per agency and year, plus a per-agency rollup with a null year.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the group size.
    """
    durations = filter_valid_closures(requests).select(
        "agency",
        year("created_date").alias("year"),
        hours_between("created_date", "closed_date").alias("hours"),
    )
    estimates = percentile_approx(
        "hours", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        durations.groupingSets([["agency", "year"], ["agency"]], "agency", "year")
        .agg(count("*").alias("closed_requests"), estimates.alias("estimates"))
        .withColumns(
            {f"p{pct}_hours": col("estimates")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def approx_distinct_lots(requests: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Count ``requests`` and estimate distinct ``lots`` per type and year, plus a per-type rollup with a null year.

    A theta sketch is exact up to ``2 ** log2_entries`` lots, with a default standard error of 1.1% above that. It is
    unaffected by row order and duplicates. The rollup row merges the yearly sketches.
    """
    yearly = (
        requests.dropna(subset=["bbl", "created_date"])
        .groupBy("complaint_type", year("created_date").alias("year"))
        .agg(
            count("*").alias("requests"),
            theta_sketch_agg(xxhash64("bbl"), log2_entries).alias("sketch"),
        )
    )
    distinct_lots = theta_sketch_estimate(theta_union_agg("sketch", log2_entries))
    return yearly.groupingSets(
        [["complaint_type", "year"], ["complaint_type"]], "complaint_type", "year"
    ).agg(F.sum("requests").alias("requests"), distinct_lots.alias("lots"))


def approx_busiest_cells(
    requests: DataFrame, min_share: float = 0.001, decimals: int = 3
) -> DataFrame:
    """Find heavy-hitter (cell, type) pairs: all with at least ``min_share`` of requests, and none below half of that.

    A frequent-items sketch that tracks ``n`` pairs has a count error of at most ``3.5 / n`` of all requests. The sketch
    is sized for an error bound of ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    capacity = round(3.5 / (min_share / 4))
    pair_key = concat_ws(
        "|",
        *[cell_centre(coordinate, decimals) for coordinate in LOCATION],
        "complaint_type",
    )
    sketches = (
        located(requests.dropna(subset="complaint_type"))
        .select(
            pair_key.alias("pair"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {capacity})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
        ).alias("pairs"),
        F.sum("rows").alias("total_requests"),
    )
    key_parts = split("item", r"\|", 3)
    return (
        merged.select(inline("pairs"), "total_requests")
        .filter(col("count") >= col("total_requests") * (0.75 * min_share))
        .select(
            key_parts[0].cast("double").alias("lat_bin"),
            key_parts[1].cast("double").alias("lon_bin"),
            key_parts[2].alias("complaint_type"),
            col("count").alias("requests"),
            "total_requests",
        )
    )
