"""Readers and writers for CSV and Parquet files."""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    shiftleft,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, StructType

from wardlens.errors import NotEnoughDataError
from wardlens.functions.columns import quoted
from wardlens.functions.text import normalise_names
from wardlens.operators.inference import infer_column_types

# Standard CSV escapes a quote inside a quoted field by doubling it, whereas Spark defaults to a backslash.
_CSV_DIALECT = {"header": True, "escape": '"'}

# Holds the raw text of malformed records (too many or too few fields).
_CORRUPT_RECORD_COLUMN = "_ragged_record"

_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable (each is read by a single task), so cap the file size.
    "maxRecordsPerFile": 500_000,
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new Parquet folder, partitioned by the ``partition_by`` columns."""
    df.write.partitionBy(*partition_by).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files with headers. Reading the files in name order preserves row order."""
    df.write.options(**_CSV_WRITE_OPTIONS).csv(path)


def write_wide_csv(header_df: DataFrame, records_df: DataFrame, path: str) -> None:
    """Write CSV files like ``write_csv``, from a single-row header and records stored as ``fields`` arrays.

    Values must not require quoting.
    """
    line = concat_ws(",", "fields")
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    records_df.select(
        concat_ws(
            "\n", when(is_first_in_partition, header_df.select(line).scalar()), line
        )
    ).write.text(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. All values round-trip, except that empty strings become null."""
    options = {**_CSV_DIALECT, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType | str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read arbitrary CSV files, resolving columns from each file's own header and filling missing ones with null.

    Supports LF and CRLF line endings and preserves line breaks in quoted fields. A record with the wrong number of
    fields raises an error, regardless of which columns are selected.

    Args:
        types: Data types keyed by normalised column name. Other columns remain strings, and a failed cast is an error.
            If omitted, types are inferred from all rows, preserving leading zeros and timezone-naive timestamps.
        multi_line: Disable if no field contains a line break, so that large files can be split across tasks.
    """
    dfs = [
        _read_csv_as_strings(spark, files, header, multi_line)
        for files, header in _group_files_by_header(spark, path)
    ]
    if not dfs:
        raise NotEnoughDataError(f"there is no CSV file with a header at {path}")
    raw_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    if types is None:
        column_types = infer_column_types(raw_df)
    else:
        column_types = {
            name: types.get(normalised, "string")
            for name, normalised in zip(raw_df.columns, normalise_names(raw_df.columns))
        }
    return raw_df.select(
        [
            col(quoted(name)).cast(column_types[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], str]]:
    """Return a ``(files, header)`` pair per distinct header line. Headers retain any trailing carriage return."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0 AND value NOT IN ('', '\r')"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
    )
    headers_df = numbered_df.groupBy("file_path").agg(
        min_by("value", "line").alias("header")
    )
    file_groups = headers_df.groupBy("header").agg(collect_list("file_path")).collect()
    escape_glob = partial(re.sub, r"[\\*?\[\]{}]", r"\\\g<0>")
    return sorted(
        (sorted(escape_glob(unquote(file)) for file in files), header)
        for header, files in file_groups
    )


def _read_csv_as_strings(
    spark: SparkSession, files: list[str], header: str, multi_line: bool
) -> DataFrame:
    """Read CSV files that share a header, with every column as a string.

    Spark's line ending detection would also convert CRLF to LF inside quoted fields, so split on LF and strip the
    carriage return from the last field instead. Caveat: in a CRLF file, a quoted last field whose value ends in a
    carriage return loses that character.
    """
    options = {
        **_CSV_DIALECT,
        "multiLine": multi_line,
        "lineSep": "\n",
        "columnPruning": False,
    }
    is_crlf = header.endswith("\r")
    has_multiline_header = header.count('"') % 2 == 1
    schema = (
        spark.read.options(**options)
        .csv(files[0], multiLine=multi_line and has_multiline_header)
        .schema
    )
    fields = [col(quoted(name)) for name in schema.names]
    names = list(schema.names)
    if is_crlf:
        fields[-1] = nullif(regexp_replace(fields[-1], r"\r\z", ""), lit(""))
        names[-1] = names[-1].removesuffix("\r")
    reader = spark.read.schema(schema.add(_CORRUPT_RECORD_COLUMN, "string")).options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    first_col, *other_cols = (col(quoted(name)) for name in schema.names[:-1])
    is_blank = (
        first_col.eqNullSafe("\r")
        & coalesce(*other_cols, lit(None)).isNull()
        & lit(is_crlf)
    )
    error_message = format_string(
        "the CSV record that starts with '%.80s' has the wrong number of fields",
        first_col,
    )
    is_valid = (
        when(is_blank, False)
        .when(col(_CORRUPT_RECORD_COLUMN).isNull(), True)
        .otherwise(raise_error(error_message))
    )
    return reader.csv(files).filter(is_valid).select(fields).toDF(*names)
