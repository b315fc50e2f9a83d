"""External catalog tables. Each points to a published folder, so replacing a table never modifies its old files."""

import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.functions.columns import quoted
from wardlens.sources.files import write_parquet
from wardlens.sources.filesystem import qualify_path
from wardlens.sources.published import Output

# Replacing a table may take several catalog calls, which must not interleave across jobs sharing a session.
_NAMING = threading.Lock()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified or unqualified name."""
    return spark.table(name)


def qualified_name(spark: SparkSession, name: str) -> str:
    """Prefix an unqualified name with the current catalog and database so a temporary view cannot shadow it."""
    if "." in name:
        return name
    return f"{quoted(spark.catalog.currentCatalog())}.{quoted(spark.catalog.currentDatabase())}.{quoted(name)}"


def replace_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    label: str = "",
) -> DataFrame:
    """Write ``df`` under ``path``, create or replace the table ``name``, and read it back from the catalog."""
    spark = df.sparkSession
    with _NAMING:
        _require_replaceable(spark, qualified_name(spark, name))
    folder = Output(spark, path).publish(
        lambda folder: write_parquet(df, folder, partition_by), label
    )
    return register_external_table(spark, name, folder, df.schema, partition_by)


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register a Parquet folder as the external table ``name`` and read it by its qualified name.

    An unpartitioned table with an unchanged schema is updated with a single ``SET LOCATION``. Any other existing
    table is replaced by creating a staging table and swapping it in by rename, rolling back if the swap fails.
    """
    name = qualified_name(spark, name)
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    location = qualify_path(spark, folder)

    def create_table(table_name: str) -> None:
        columns_ddl = ", ".join(
            f"{quoted(column)} {data_type}" for column, data_type in columns
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        statement = f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION :folder"
        spark.sql(statement, {"name": table_name, "folder": location})
        if partition_by:
            spark.catalog.recoverPartitions(table_name)

    with _NAMING:
        _require_replaceable(spark, name)
        if not spark.catalog.tableExists(name):
            create_table(name)
        elif (
            not partition_by
            and read_table(spark, name).dtypes == columns
            and not _is_partitioned(spark, name)
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {"name": name, "folder": location},
            )
        else:
            _swap_table(spark, name, create_table)
        return read_table(spark, name)


def _require_replaceable(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table, and replacing it could destroy data"
        )


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    metadata_rows = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", {"name": name}
    ).collect()
    return any(row.col_name == "# Partition Information" for row in metadata_rows)


def _swap_table(spark: SparkSession, name: str, create: Callable[[str], None]) -> None:
    table = spark.catalog.getTable(name)
    suffix = uuid.uuid4().hex[:12]
    names = (table.name, f"{table.name}_new_{suffix}", f"{table.name}_old_{suffix}")
    target, staging, backup = (
        ".".join(map(quoted, [*table.namespace, table_name])) for table_name in names
    )
    create(staging)
    _rename(spark, target, backup)
    try:
        _rename(spark, staging, target)
    except BaseException:
        _rename(spark, backup, target)
        raise
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": backup})


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": old, "new": new},
    )
