"""Forecast next year's monthly demand per complaint type as level * growth * seasonality.

Count noise scales with the square root of the count, so each component is shrunk towards a prior (zero growth, smooth
seasonality), more strongly for low-volume types. Requests are scanned once; all later steps operate on one row per
type and month.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    exists,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_filter,
    map_from_entries,
    map_keys,
    max_by,
    pmod,
    sequence,
    sin,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wardlens.functions.times import month_label, month_index, year_start
from wardlens.workspace import materialize

# Per-year exponential decay of the weights used to estimate growth and level.
_GROWTH_DECAY = 0.85
_LEVEL_DECAY = 0.7

# Prior standard deviations of yearly growth, yearly deviation from trend and monthly deviation from smooth seasonality.
_TYPICAL_GROWTH = 0.06
_TYPICAL_YEAR_SHOCK = 0.02
_TYPICAL_MONTH_DEVIATION = 0.08

# Cap on absolute log growth. Faster change indicates a launch or relabelling and should not be extrapolated.
_MAX_GROWTH = 0.3

# The last year is a structural break if it deviates from trend by more than this many standard deviations.
_MAX_Z_SCORE = 3

# Minimum volume of a launch month, as a share of the type's average monthly count.
_LAUNCH_SHARE = 0.1

# A month followed by a longer period of inactivity than this does not count as the launch.
_PRE_LAUNCH_GAP_MONTHS = 60

_MONTH_LENGTHS = [31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

_TYPE_COLUMN = "complaint_type"


def forecast_year(requests: DataFrame, year: int) -> DataFrame:
    """Return twelve rows per type seen in ``year - 1``, with ``month``, ``actual_requests`` and ``forecast_requests``.

    All earlier years are used, with older years weighted less. Data from ``year`` onwards never affects the forecast.
    """
    counts = materialize(
        requests.dropna(subset=["created_date", _TYPE_COLUMN])
        .filter(col("created_date") < year_start(year + 1))
        .groupBy(_TYPE_COLUMN, (month_index("created_date") - year * 12).alias("step"))
        .count()
    )
    series = _with_seasonality(_monthly_series(counts))
    step = col("step")
    return (
        series.filter(step >= 0)
        .join(_forecast_levels(series.filter(step < 0)), _TYPE_COLUMN)
        .select(
            _TYPE_COLUMN,
            month_label(step + year * 12).alias("month"),
            col("count").alias("actual_requests"),
            (col("level") * col("season")).alias("forecast_requests"),
        )
    )


def _monthly_series(counts: DataFrame) -> DataFrame:
    """Build a zero-filled ``count`` series per active type, indexed by ``step`` (months from the forecast start).

    A series starts at the type's first month of significant volume, so misdated requests do not extend it. Types with
    too few requests to detect a launch are assumed to have existed for at least a year.
    """
    step = col("step")
    past_count = when(step < 0, col("count"))

    def is_launch_candidate(month: Column, count: Column) -> Column:
        limit = month + _PRE_LAUNCH_GAP_MONTHS
        remains_active = (limit >= 0) | exists(
            map_keys("counts"), lambda m: (m > month) & (m <= limit)
        )
        return (month < 0) & (count >= col("usual") * _LAUNCH_SHARE) & remains_active

    launch_step = coalesce(
        array_min(map_keys(map_filter("counts", is_launch_candidate))), lit(-12)
    )
    active_types = (
        counts.groupBy(_TYPE_COLUMN)
        .agg(
            map_from_entries(collect_list(struct(step, "count"))).alias("counts"),
            bool_or(step.between(-12, -1)).alias("current"),
            F.sum(past_count).alias("seen"),
            avg(past_count).alias("usual"),
        )
        .filter("current")
        .withColumn(
            "start",
            when(col("seen") >= 12, launch_step).otherwise(
                least(launch_step, lit(-12))
            ),
        )
    )
    return active_types.withColumn("step", explode(sequence("start", lit(11)))).select(
        _TYPE_COLUMN,
        "start",
        "step",
        coalesce(try_element_at("counts", step), lit(0)).alias("count"),
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add ``season``, the month's seasonal index relative to the yearly mean, estimated from complete years only.

    The smooth prior combines month length with one annual harmonic, if that harmonic exceeds the noise.
    """
    step, month = col("step"), pmod("step", 12)
    in_complete_year = (step < 0) & (step >= ceil(col("start") / 12) * 12)
    observed = when(in_complete_year, col("count")).otherwise(0)
    angle = month * (2 * math.pi / 12)
    type_window = Window.partitionBy(_TYPE_COLUMN)
    total = F.sum(observed).over(type_window)
    seasonal_stats = series.withColumns(
        {
            "total": total,
            "cosine": try_divide(
                2 * F.sum(observed * cos(angle)).over(type_window), total
            ),
            "sine": try_divide(
                2 * F.sum(observed * sin(angle)).over(type_window), total
            ),
        }
    ).withColumn(
        "in_month", F.sum(observed).over(Window.partitionBy(_TYPE_COLUMN, month))
    )

    cosine, sine, total = map(col, ("cosine", "sine", "total"))
    shrinkage_factor = greatest(
        1 - try_divide(lit(4), total * (cosine * cosine + sine * sine)), lit(0.0)
    )
    harmonic = coalesce(
        shrinkage_factor * (cosine * cos(angle) + sine * sin(angle)), lit(0.0)
    )
    month_length_factor = lit(
        [days * 12 / sum(_MONTH_LENGTHS) for days in _MONTH_LENGTHS]
    )[month]
    prior = month_length_factor * greatest(1 + harmonic, lit(0.05))
    prior_weight = _TYPICAL_MONTH_DEVIATION**-2
    return seasonal_stats.select(
        *series.columns,
        ((col("in_month") + prior_weight * prior) / (total / 12 + prior_weight)).alias(
            "season"
        )
    )


def _forecast_levels(history: DataFrame) -> DataFrame:
    """Estimate each type's monthly ``level`` for the forecast year.

    The level is a recency-weighted mean extrapolated by the growth rate. If the last year deviates too far from that
    mean, it is treated as a structural break and only the last year is used.
    """
    yearly_counts = history.groupBy(
        _TYPE_COLUMN, (floor(col("step") / 12) + 1).alias("age")
    ).agg(F.sum("count").alias("count"), F.sum("season").alias("months"))
    age, count, months, growth = map(col, ("age", "count", "months", "growth"))
    weight = F.pow(lit(_LEVEL_DECAY), -age)
    smoothed = F.sum(weight * count) / F.sum(weight * months * exp(growth * age))
    last_count = max_by(count, age)
    last_months = max_by(months, age)
    expected = smoothed * last_months
    stddev = sqrt(expected + 1 + F.pow(expected * _TYPICAL_GROWTH, 2))
    follows_trend = F.abs(last_count - expected) <= _MAX_Z_SCORE * stddev
    level = when(follows_trend, smoothed * exp(growth)).otherwise(
        last_count / last_months
    )
    return (
        _with_growth(yearly_counts)
        .groupBy(_TYPE_COLUMN, "growth")
        .agg(level.alias("level"))
    )


def _with_growth(yearly_counts: DataFrame) -> DataFrame:
    """Add ``growth`` per type: the weighted regression slope of log yearly rates, shrunk according to its variance."""
    age, count, months, weighted_deviation = map(
        col, ("age", "count", "months", "lever")
    )

    def sum_over_type(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(_TYPE_COLUMN))

    weight = F.pow(lit(_GROWTH_DECAY), -age) * months
    centred = yearly_counts.withColumn(
        "lever", weight * (age - sum_over_type(weight * age) / sum_over_type(weight))
    )
    sum_of_squares = sum_over_type(weighted_deviation * age)
    slope = try_divide(
        sum_over_type(weighted_deviation * log((count + 0.5) / months)), sum_of_squares
    )
    year_variance = (
        sum_over_type(weight) / sum_over_type(weight * count * 12 / months)
        + _TYPICAL_YEAR_SHOCK**2
    )
    slope_variance = try_divide(
        sum_over_type(weighted_deviation * weighted_deviation * 12 / months)
        * year_variance,
        sum_of_squares * sum_of_squares,
    )
    shrunk_slope = coalesce(slope / (1 + slope_variance / _TYPICAL_GROWTH**2), lit(0.0))
    return centred.withColumn(
        "growth", greatest(least(shrunk_slope, lit(_MAX_GROWTH)), lit(-_MAX_GROWTH))
    )
