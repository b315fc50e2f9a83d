"""Parsing of downloads, where each row's ``body`` holds a complete CSV file with its own header.

Parsing uses only built-in expressions, so the same code works for batch and streaming. Bodies are scanned once, large
ones are split into chunks, and the chunks are repartitioned to be parsed in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_keys,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from wardlens.functions.columns import quoted
from wardlens.functions.csv_text import (
    extract_header,
    parse_value,
    split_expected_fields,
    split_fields,
    split_records,
)
from wardlens.functions.text import tidy_name, normalise_names, deduplicate_names
from wardlens.operators.inference import infer_types
from wardlens.schema import PORTAL_FIELDS, REQUEST_FIELDS, TEXT
from wardlens.session import get_target_parallelism
from wardlens.workspace import materialize

HTTP_OK = 200

# Bodies larger than LARGE_BODY_BYTES are split into chunks of RECORDS_PER_PIECE records.
LARGE_BODY_BYTES = 2 * 1024 * 1024
RECORDS_PER_PIECE = 1000

# Columns retained for rejected records.
REJECTION_COLUMNS = ["extract_id", "record_number", "reason", "record"]


def failed_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that did not get an HTTP 200 response, without the ``body`` column."""
    return downloads.filter(~_is_successful()).drop("body")


def header_names(downloads: DataFrame) -> DataFrame:
    """Return one row per header field with its ``position``, ``raw_name`` and normalized, deduplicated ``name``."""
    index = col("index")
    return (
        _parse_headers(downloads)
        .select("extract_id", "header", deduplicate_names("names").alias("names"))
        .select("extract_id", "names", posexplode("header").alias("index", "raw_name"))
        .select(
            "extract_id",
            (index + 1).alias("position"),
            "raw_name",
            get("names", index).alias("name"),
        )
    )


def parse_records(
    downloads: DataFrame, fields: Mapping[str, DataType] = REQUEST_FIELDS
) -> DataFrame:
    """Parse successful downloads into one row per record, using ``fields`` as the schema.

    Columns are resolved to the first matching normalized header name. Missing columns and empty values become null.
    All other columns are kept as strings in the ``extra_fields`` map. A record with the wrong field count or an
    unparseable value gets a ``reason`` and keeps its raw text in ``record``; see ``accepted`` and
    ``get_rejected_records``.
    """
    schema_names = _field_names_array(fields)
    positions = transform(
        schema_names, lambda name: array_position("names", name).cast("int") - 1
    )
    extra_positions = array_except(sequence(lit(0), size("names") - 1), "positions")
    extra_base_names = transform(
        "extra_positions", lambda position: get("names", position)
    )
    extra_names = F.slice(
        deduplicate_names(concat(schema_names, extra_base_names)),
        len(fields) + 1,
        size("names"),
    )
    files = (
        _parse_headers(_split_into_chunks(downloads))
        .withColumn("positions", positions)
        .withColumn("extra_positions", extra_positions)
        .withColumn("extra_names", extra_names)
    )
    records = _explode_records(files).filter(col("record_number").isNotNull())
    raw = records.selectExpr(
        "extract_id",
        *[
            f"nullif(get(fields, positions[{i}]), '') AS {quoted(name)}"
            for i, name in enumerate(fields)
        ],
        "map_from_arrays(extra_names, transform(extra_positions, n -> nullif(get(fields, n), ''))) AS extra_fields",
        "record_number",
        "IF(size(fields) != size(names), 'wrong number of fields', NULL) AS reason",
        "record",
    )
    values = {
        name: parse_value(raw[quoted(name)], dtype)
        for name, dtype in fields.items()
        if dtype != TEXT
    }
    parse_errors = [
        when(raw[quoted(name)].isNotNull() & value.isNull(), f"unreadable {name}")
        for name, value in values.items()
    ]
    parsed = raw.withColumns({**values, "reason": coalesce("reason", *parse_errors)})
    parsed = parsed.withColumn("reason", _with_pushdown_barrier(col("reason")))
    return parsed.withColumn("record", when(col("reason").isNotNull(), col("record")))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_records``."""
    return parsed.filter(col("reason").isNull()).drop(
        "record_number", "reason", "record"
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records from ``parse_records``, with their source and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(*REJECTION_COLUMNS)


def flatten_extra_fields(raw: DataFrame) -> DataFrame:
    """Flatten the ``extra_fields`` map into string columns so that the table can be exported as CSV."""
    extra_cols = sorted(
        name
        for (name,) in raw.select(explode(map_keys("extra_fields")))
        .distinct()
        .collect()
    )
    base_cols = raw.drop("extra_fields").columns
    flattened = raw.select(
        *base_cols, *[col("extra_fields")[name] for name in extra_cols]
    )
    return flattened.toDF(*normalise_names([*base_cols, *extra_cols]))


def audit(downloads: DataFrame) -> DataFrame:
    """Return one row per download with a ``verdict`` and counts of records, ragged records and missing portal fields.

    Duplicates are detected by SHA-256 digest to avoid comparing bodies.
    """
    files = _parse_headers(
        _split_into_chunks(downloads.withColumn("digest", sha2("body", 256)))
    )
    missing_count = size(array_except(_field_names_array(PORTAL_FIELDS), "names"))
    file_stats = materialize(
        _explode_records(files.withColumn("missing_fields", missing_count))
        .groupBy("extract_id", "digest", "missing_fields")
        .agg(
            count("record_number").alias("records"),
            count_if(array_size("fields") != size("names")).alias("ragged_records"),
        )
    )
    originals = file_stats.groupBy("digest").agg(
        F.min("extract_id").alias("extract_id"), lit(True).alias("original")
    )
    verdict = (
        when(col("records") == 0, "empty")
        .when(col("original").isNull(), "repeat")
        .when(col("ragged_records") > 0, "ragged")
        .otherwise("ok")
    )
    audited = file_stats.join(originals.drop("digest"), "extract_id", "left").select(
        "extract_id",
        verdict.alias("verdict"),
        "records",
        "ragged_records",
        "missing_fields",
    )
    failed = failed_downloads(downloads).select(
        "extract_id", lit("failed").alias("verdict")
    )
    return audited.unionByName(failed, allowMissingColumns=True)


def infer_field_types(downloads: DataFrame) -> DataFrame:
    """Infer the narrowest type for each normalized header name from the well-formed records of all files."""
    records = _explode_records(_parse_headers(_split_into_chunks(downloads)))
    value = when(size("fields") == size("names"), get("fields", col("index")))
    cells = records.select(
        "names", "fields", posexplode("names").alias("index", "name")
    )
    return infer_types(cells.select("name", value.alias("value")))


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(HTTP_OK)


def _field_names_array(fields: Mapping[str, DataType]) -> Column:
    return lit(list(fields))


def _split_into_chunks(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads, splitting large ones into chunks that each repeat the header.

    ``records_before`` is the chunk's record offset in the file. Parsing costs far more than shuffling, so even small
    chunks are repartitioned across all cores.
    """

    def make_chunk(body: Column, offset: Column) -> Column:
        return struct(body.alias("body"), offset.cast("long").alias("records_before"))

    def slice_chunk(start: Column) -> Column:
        return make_chunk(
            concat_ws(
                "\r\n", get("lines", 0), F.slice("lines", start + 2, RECORDS_PER_PIECE)
            ),
            start,
        )

    offsets = sequence(
        lit(0), greatest(size("lines") - 2, lit(0)), lit(RECORDS_PER_PIECE)
    )
    single_chunk = array(make_chunk(col("body"), lit(0)))
    chunks = when(col("lines").isNull(), single_chunk).otherwise(
        transform(offsets, slice_chunk)
    )
    return (
        downloads.filter(_is_successful())
        .withColumn(
            "lines",
            when(octet_length("body") > LARGE_BODY_BYTES, split_records("body")),
        )
        .select(*downloads.drop("body").columns, inline(chunks))
        .repartition(
            get_target_parallelism(downloads.sparkSession),
            "extract_id",
            "records_before",
        )
    )


def _parse_headers(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads with their parsed ``header`` and normalized column ``names``."""
    return (
        downloads.filter(_is_successful())
        .withColumn("header", split_fields(extract_header("body")))
        .withColumn("names", coalesce(transform("header", tidy_name), array()))
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``record``, with its ``record_number`` and ``fields``.

    Each file also produces one row with a null ``record_number`` for its header, even if the header is missing.
    """
    index = col("index")
    records = files.select(
        "*", posexplode_outer(split_records("body")).alias("index", "record")
    )
    fields = _with_pushdown_barrier(
        when(index > 0, split_expected_fields(col("record"), size("names")))
    )
    numbered = records.withColumn(
        "record_number", when(index > 0, col("records_before") + index)
    )
    return numbered.withColumn("fields", fields).drop("body", "index")


def _with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown does not copy it into each filter."""
    return explode(array(expr))
