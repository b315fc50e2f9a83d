"""Read CSV files from a landing folder as successfully downloaded extracts.

Quoted fields may contain line breaks, so record boundaries can only be found by scanning from the start of a file.
Each file is therefore read in full by one task, which splits it into chunks for parallel parsing. The file must fit in
that task's memory; ``files.read_csv`` streams files of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from wardlens.operators.downloads import HTTP_OK

CSV_GLOB_OPTIONS = {"pathGlobFilter": "*.csv"}


def read_landed_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each CSV file in ``landing_dir`` as one extract row."""
    return files_to_extracts(
        spark.read.text(landing_dir, wholetext=True, **CSV_GLOB_OPTIONS)
    )


def files_to_extracts(files_df: DataFrame) -> DataFrame:
    """Convert files read with ``wholetext`` to extract rows, using a hash of the file path as the ID."""
    extract_id = xxhash64("_metadata.file_path").alias("extract_id")
    return files_df.select(
        extract_id, lit(HTTP_OK).alias("http_status"), col("value").alias("body")
    )
