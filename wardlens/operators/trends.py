"""Time series analysis of request volumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    datediff,
    desc,
    explode,
    floor,
    get,
    grouping,
    lag,
    lit,
    pmod,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from wardlens.functions.times import (
    day_of,
    days_between,
    month_label,
    month_index,
    quarter_name,
    year_label,
)
from wardlens.operators.calendar import fill_gaps
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize


def type_growth_by_year(requests: DataFrame) -> DataFrame:
    """Return ``requests``, ``change``, ``growth`` and rank (``place``) per type and year, zero-filling empty years."""
    counts = materialize(
        requests.filter(col("created_date").isNotNull())
        .groupBy("complaint_type", F.year("created_date").alias("year"))
        .agg(F.count("*").alias("requests"))
    )
    previous_count = lag("requests").over(
        Window.partitionBy("complaint_type").orderBy("year")
    )
    change = col("requests") - previous_count
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc("requests")))
    return fill_gaps(counts, "complaint_type", "year").withColumns(
        {"change": change, "growth": try_divide(change, previous_count), "place": rank}
    )


def volume_rollup(requests: DataFrame) -> DataFrame:
    """Roll up volumes, shares and mean days to close by month, quarter, year and all time, per borough and city-wide.

    Requests are aggregated once, by borough and month; coarser totals are summed from that small result.
    """
    days = when(
        col("closed_date") >= col("created_date"),
        days_between("created_date", "closed_date"),
    )
    monthly = (
        requests.filter(col("created_date").isNotNull())
        .groupBy("borough", month_index("created_date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(days).alias("days"),
            F.count(days).alias("closures"),
        )
    )
    month = col("month")
    year = year_label(floor(month / 12))
    quarter = concat_ws("-", year, quarter_name(floor(month % 12 / 3) + 1))
    totals = (
        monthly.withColumn(
            "period", explode(array(lit("all"), year, quarter, month_label(month)))
        )
        .groupingSets([["period", "borough"], ["period"]], "period", "borough")
        .agg(
            when(grouping("borough") == 1, "city").otherwise("borough").alias("scope"),
            F.sum("rows").alias("requests"),
            try_divide(F.sum("days"), F.sum("closures")).alias("avg_days_to_close"),
        )
    )
    share = col("requests") / F.max("requests").over(Window.partitionBy("period"))
    return totals.select(
        "period",
        "scope",
        "borough",
        "requests",
        share.alias("share"),
        "avg_days_to_close",
    )


def daily_spikes(
    requests: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_requests: int = 3,
) -> DataFrame:
    """Return the days on which a type's count is more than ``z_threshold`` standard deviations above its rolling mean.

    Days without requests count as zeros, with no need to generate rows for them. The comparison uses exact integer
    arithmetic, so a count exactly at the threshold is never flagged as a spike.
    """
    counts = materialize(
        requests.dropna(subset=["created_date", "complaint_type"])
        .groupBy("complaint_type", day_of("created_date").alias("day"))
        .agg(F.count("*").alias("requests"))
    )
    baseline = (
        Window.partitionBy("complaint_type")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("requests").cast("decimal(13, 0)")
    total, sum_sq = (
        coalesce(F.sum(value).over(baseline), lit(0))
        for value in (count, count * count)
    )
    # The excess over the mean is scaled by baseline_days, and the variance by baseline_days squared.
    scored = counts.withColumns(
        {
            "total": total,
            "excess": count * baseline_days - total,
            "variance": sum_sq * baseline_days - total * total,
        }
    )
    excess = col("excess")
    variance = col("variance")
    has_full_baseline = datediff("day", col("first_day")) >= baseline_days
    is_spike = (
        (col("requests") >= min_requests)
        & (excess > 0)
        & (excess * excess > variance * z_threshold**2)
    )
    return (
        scored.withColumn("first_day", global_aggregate(counts, F.min("day")))
        .filter(has_full_baseline & is_spike)
        .select(
            *counts.columns,
            (col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(variance) / baseline_days).alias("baseline_sd"),
        )
    )


def seasonal_decomposition(requests: DataFrame) -> DataFrame:
    """Decompose each type's monthly ``requests`` into a ``trend`` and a ``seasonal_index`` with a yearly mean of 1.

    The trend is a centred twelve-month moving average, so it is null for six months at each end. A calendar month's
    index is its ratio of requests to trend. A type's indices are null unless all twelve ratios are defined.
    """
    valid_requests = requests.dropna(subset=["created_date", "complaint_type"])
    monthly = valid_requests.groupBy(
        "complaint_type", month_index("created_date").alias("month")
    )
    counts = monthly.agg(F.count("*").alias("requests"))
    count, trend = col("requests"), col("trend")
    type_window = Window.partitionBy("complaint_type")
    outer, inner = (
        type_window.orderBy("month").rowsBetween(-half_width, half_width)
        for half_width in (6, 5)
    )
    moving_average = when(
        F.count("*").over(outer) == 13,
        (F.sum(count).over(outer) + F.sum(count).over(inner)) / 24,
    )
    series = fill_gaps(materialize(counts), "complaint_type", "month").withColumn(
        "trend", moving_average
    )

    def ratio_to_trend(calendar_month: int) -> Column:
        is_included = (pmod("month", 12) == calendar_month) & trend.isNotNull()
        return try_divide(
            *[
                F.sum(when(is_included, value)).over(type_window)
                for value in (count, trend)
            ]
        )

    mean_ratio = aggregate("ratios", lit(0.0), lambda acc, x: acc + x) / 12
    seasonal_index = try_divide(get("ratios", pmod("month", 12)), mean_ratio)
    return series.withColumn("ratios", array(*map(ratio_to_trend, range(12)))).select(
        "complaint_type",
        month_label("month").alias("month"),
        count,
        trend,
        seasonal_index.alias("seasonal_index"),
        try_divide(count, seasonal_index).alias("adjusted_requests"),
    )
