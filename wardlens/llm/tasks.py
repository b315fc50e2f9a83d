"""Helpers for running Python functions in Spark tasks on size-bounded batches of rows."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wardlens.sources.filesystem import qualify_path, create_file
from wardlens.workspace import get_shared_folder

# Each task holds several off-heap copies of a batch while sending it to Python, so Spark's 64 MB default is too large.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

# Approximate number of bytes converted to Python objects at a time. A larger row gets its own slice.
SLICE_BYTES = 1 << 20

# Number of rows per output batch returned to Spark.
RESULT_ROWS = 256


@cache
def prepare_executors(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is configured and ship this package to the executors, once per session."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive, which Spark already distributes.
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = qualify_path(
        spark, f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    create_file(spark, archive_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively split ``batch`` in half until each slice is a single row or at most ``SLICE_BYTES``."""
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        yield from slice_by_bytes(batch.slice(0, len(batch) // 2))
        yield from slice_by_bytes(batch.slice(len(batch) // 2))


def map_values(
    spark: SparkSession,
    func: Callable[[list], Iterable],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF. ``func`` takes a list of values and returns one result per value."""
    prepare_executors(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(chunk.to_pylist()), arrow_type)
                for chunk in slice_by_bytes(values)
            ]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it twice when filtering on its result.
    return arrow_udf(process_batch, data_type).asNondeterministic()(column)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream the rows of each partition through ``func`` as tuples."""
    prepare_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slice_by_bytes(batch))
        buffer = []
        for result in func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        ):
            buffer.append(result)
            if len(buffer) == RESULT_ROWS:
                yield to_record_batch(buffer)
                buffer = []
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


class WordCache(dict):
    """A bounded memoization cache keyed by word.

    Long words are not cached. Frequent words tend to appear first, so a full cache evicts its newest half.
    """

    # Uses about 50 MB per Python worker, including idle ones. A slightly higher limit would double the hash table.
    MAX_WORDS = 345_000
    MAX_WORD_LENGTH = 40

    def __init__(self, func: Callable):
        super().__init__()
        self.function = func

    def __missing__(self, word: str | bytes):
        value = self.function(word)
        if len(word) <= self.MAX_WORD_LENGTH:
            if len(self) >= self.MAX_WORDS:
                oldest_entries = dict(islice(self.items(), self.MAX_WORDS // 2))
                self.clear()
                self.update(oldest_entries)
            self[word] = value
        return value
