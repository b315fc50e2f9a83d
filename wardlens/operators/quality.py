"""Data quality checks and profiling for service requests."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from wardlens.errors import MissingColumnsError, NotEnoughDataError
from wardlens.functions.columns import quoted
from wardlens.functions.times import days_between

# For minimum row counts up to this threshold, take() is cheaper than a full count().
_EARLY_EXIT_ROWS = 10_000

_RULES_BY_SEVERITY = (
    "missing_created",
    "missing_closed",
    "negative_days",
    "closed_before_created",
)


def lifecycle_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Equal created and closed timestamps are valid."""
    return {
        "missing_created": col("created_date").isNull(),
        "missing_closed": col("closed_date").isNull(),
        "closed_before_created": col("closed_date") < col("created_date"),
        "negative_days": days_between("created_date", "closed_date") < 0,
    }


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_cols)}")
    return df


def require_rows(df: DataFrame, min_rows: int = 1, what: str = "rows") -> DataFrame:
    """Return ``df``, or raise ``NotEnoughDataError`` if it has fewer than ``min_rows`` rows."""
    row_count = (
        len(df.select().take(min_rows)) if min_rows <= _EARLY_EXIT_ROWS else df.count()
    )
    if row_count < min_rows:
        raise NotEnoughDataError(
            f"expected at least {min_rows} {what}, found {row_count}"
        )
    return df


def quality_report(requests: DataFrame) -> DataFrame:
    """Compute ``violations`` and ``rows_checked`` in a single scan, returning one row per lifecycle ``rule``."""
    results = [
        struct(
            lit(rule).alias("rule"),
            count_if(violated).alias("violations"),
            count("*").alias("rows_checked"),
        )
        for rule, violated in lifecycle_rules().items()
    ]
    return requests.agg(array(*results).alias("results")).select(inline("results"))


def with_verdict(requests: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the most severe lifecycle rule violated, or ``accepted`` if there is none."""
    rules = lifecycle_rules()
    violations = [when(rules[rule], rule) for rule in _RULES_BY_SEVERITY]
    return requests.withColumn("verdict", coalesce(*violations, lit("accepted")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``position``, ``name``, ``type`` and ``null_count``, using a single scan."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    index = col("index")
    return (
        df.selectExpr(f"array({null_counts_sql}) AS null_counts")
        .select(posexplode("null_counts").alias("index", "null_count"))
        .select(
            (index + 1).alias("position"),
            names[index].alias("name"),
            types[index].alias("type"),
            "null_count",
        )
    )
