"""Rankings and global aggregates that avoid shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlens.functions.columns import ColumnOrName
from wardlens.workspace import materialize


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def with_global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], data_type: str = "int"
) -> DataFrame:
    """Sort ``df`` and append a 1-based global row number as ``place``.

    Rows are numbered within each sorted partition and then offset; only per-partition statistics reach the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = cumulative_rows + 1 - first_id
        cumulative_rows += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_partition]")
    return sorted_df.withColumn("place", (col("_id") + offset).cast(data_type)).drop(
        "_partition", "_id"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their row number in ``place``.

    Spark also applies the window group limit before the shuffle, so each map task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
