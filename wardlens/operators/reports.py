"""Summary reports of request counts, percentage shares and mean durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnull,
    lit,
    min_by,
    month,
    quarter,
    struct,
    when,
    year,
)

from wardlens.functions.geo import cell_centre
from wardlens.functions.numbers import percentage, rounded_ratio, sum_if
from wardlens.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    month_name,
    quarter_name,
    year_label,
)
from wardlens.operators.grid import is_study_point
from wardlens.operators.quality import require_columns
from wardlens.operators.ranking import global_aggregate, with_global_rank


def total_count(requests: DataFrame) -> DataFrame:
    """Return a single row with the request count as ``total_complaints``."""
    return requests.agg(count("*").alias("total_complaints"))


def avg_days_to_close(clean: DataFrame) -> DataFrame:
    """Return a single row with the mean ``closed_in_days`` to two decimals, or null if no requests are closed."""
    return clean.agg(_mean_days_to_close())


def avg_hours_to_update(
    requests: DataFrame, start: str = "created_at", end: str = "updated_at"
) -> DataFrame:
    """Return a single row with the mean hours from ``start`` to ``end`` to two decimals, ignoring nulls in either."""
    return require_columns(requests, [start, end]).agg(
        _mean_hours_to_update(start, end)
    )


def add_percentage_share(counts: DataFrame) -> DataFrame:
    """Add each row's percentage of the summed ``total_complaints`` and sort by count descending."""
    group_col = counts.columns[0]
    share = percentage(
        "total_complaints", global_aggregate(counts, F.sum("total_complaints"))
    )
    return counts.withColumn("pct_complaints", share).orderBy(
        *_count_desc_order("total_complaints", group_col)
    )


def share_by_borough(requests: DataFrame) -> DataFrame:
    """Return the request count and percentage per borough, without normalizing borough names."""
    return add_percentage_share(_count_by(requests, col("borough")))


def share_by_month(requests: DataFrame) -> DataFrame:
    """Return the request count and percentage per month name, across all years."""
    counts = _count_by(requests, month("created_date").alias("month"))
    return add_percentage_share(counts.withColumn("month", month_name("month")))


def share_by_quarter(requests: DataFrame) -> DataFrame:
    """Return the request count and percentage per quarter, across all years."""
    counts = _count_by(requests, quarter("created_date").alias("quarter_name"))
    return add_percentage_share(
        counts.withColumn("quarter_name", quarter_name("quarter_name"))
    )


def share_by_year(requests: DataFrame) -> DataFrame:
    """Return the request count and percentage per year. Rows with a null ``created_date`` form their own group."""
    counts = _count_by(requests, year("created_date").alias("year"))
    return add_percentage_share(counts.withColumn("year", year_label("year")))


def share_by_zip(requests: DataFrame, k: int | None = None) -> DataFrame:
    """Return the count, percentage and ``place`` per stored ZIP code. Percentages are computed before any ``k`` limit."""
    ranked = with_global_rank(
        add_percentage_share(_count_by(requests, col("incident_zip"))),
        _count_desc_order("total_complaints", "incident_zip"),
    )
    return ranked if k is None else ranked.filter(col("place") <= k)


def top_types(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent complaint types, with their counts as ``issues``."""
    counts = requests.groupBy("complaint_type").agg(count("*").alias("issues"))
    return counts.orderBy(*_count_desc_order("issues", "complaint_type")).limit(k)


def preview_closed(clean: DataFrame, n: int = 10) -> DataFrame:
    """Return the timestamps and durations of the ``n`` most recently created requests that are closed."""
    closed = clean.filter(col("closed_date").isNotNull()).select(
        "created_date", "closed_date", "closed_in_days"
    )
    return closed.orderBy(desc("created_date"), desc("closed_date")).limit(n)


def insight_summary(
    clean: DataFrame, complaint_type: str, area: str, decimals: int = 3
) -> DataFrame:
    """Return one row with each report's key metrics and the proposed headquarters location, using a single scan."""
    in_study = is_study_point(complaint_type, area)
    cell = struct(
        cell_centre("latitude", decimals).alias("lat"),
        cell_centre("longitude", decimals).alias("lon"),
    )
    facets = ["borough", "month", "quarter", "cell"]
    facet_stats = (
        clean.withColumns(
            {
                "month": month("created_date"),
                "quarter": quarter("created_date"),
                "cell": when(in_study, cell),
            }
        )
        .groupingSets([[], *([facet] for facet in facets)], *facets)
        .agg(
            coalesce(
                *[when(grouping(facet) == 0, facet) for facet in facets], lit("all")
            ).alias("facet"),
            count("*").alias("rows"),
            _mean_days_to_close(),
            _mean_hours_to_update("created_at", "updated_at"),
            avg("latitude").alias("site_lat"),
            avg("longitude").alias("site_lon"),
        )
        .filter((col("facet") != "cell") | col("cell").isNotNull())
        .withColumns({"month": month_name("month"), "quarter": quarter_name("quarter")})
    )

    def get_top_group_value(facet: str, col_name: str) -> Column:
        tie_breakers = [] if facet == "all" else [isnull(facet), col(facet)]
        return min_by(
            col_name, when(col("facet") == facet, struct(-col("rows"), *tie_breakers))
        )

    total = sum_if(col("facet") == "all", "rows")
    metrics = {"total_complaints": total}
    metrics |= {
        name: get_top_group_value("all", name)
        for name in ("avg_days_to_close", "hours_to_update_status")
    }
    for facet in ("borough", "month", "quarter"):
        metrics[f"top_{facet}"] = get_top_group_value(facet, facet)
        metrics[f"top_{facet}_pct"] = percentage(
            get_top_group_value(facet, "rows"), total
        )
    metrics |= {
        name: get_top_group_value("cell", name) for name in ("site_lat", "site_lon")
    }
    return facet_stats.agg(*[metric.alias(name) for name, metric in metrics.items()])


def _count_by(requests: DataFrame, group_col: Column) -> DataFrame:
    return requests.groupBy(group_col).agg(count("*").alias("total_complaints"))


def _count_desc_order(count_col: str, group_col: str) -> list[Column]:
    return [desc(count_col), asc_nulls_last(group_col)]


def _mean_days_to_close() -> Column:
    return rounded_ratio(F.sum("closed_in_days"), count("closed_in_days")).alias(
        "avg_days_to_close"
    )


def _mean_hours_to_update(start: str, end: str) -> Column:
    micros = micros_between(start, end).cast("double")
    return rounded_ratio(F.sum(micros), count(micros) * float(MICROS_PER_HOUR)).alias(
        "hours_to_update_status"
    )
