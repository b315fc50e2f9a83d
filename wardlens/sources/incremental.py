"""Published tables that support appends, upserts and partition overwrites without a full rewrite."""

import json
from collections.abc import Collection, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank, split_part
from pyspark.sql.types import StructType

from wardlens.literals import create_arrow_df
from wardlens.sources.files import write_parquet
from wardlens.sources.filesystem import create_file, list_names, read_file
from wardlens.sources.published import Output

# Optional boolean tombstone column in a change batch. When true, the row marks its key as deleted.
REMOVED = "_removed"

# Request keys are sequential, so a change batch touches few key ranges. Range IDs wrap around to cap the partition
# count when keys are sparse.
KEYS_PER_RANGE = 4_000_000
KEY_RANGES = 4096

# Temporary column that holds a row's partition ID until the row is written.
PART = "part"

# A task writes one file per table partition it holds. Up to this many files per task do not justify a shuffle.
FILES_PER_TASK = 8

_CONTENTS = "_contents.json"


def key_range_partition() -> Column:
    """Return the partition expression for a table that is range-partitioned by ``unique_key``."""
    return pmod(expr(f"unique_key div {KEYS_PER_RANGE}"), KEY_RANGES)


class AppendTable(Output):
    """An append-only table whose write cost scales with batch size rather than table size.

    Rows are partitioned by the integer expression ``partition``. A merge writes only the batch. A partition with more
    than ``fold_after`` segments is compacted into one, leaving other partitions untouched. Each version has a manifest
    of every partition's segments, so readers scan only the partitions they request.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_after: int = 16,
        partition: Column | None = None,
    ):
        super().__init__(spark, path)
        self.fold_after = fold_after
        self.partition = lit(0) if partition is None else partition

    def merge(self, change: DataFrame, label: str = "", arranged: bool = False) -> None:
        """Apply a change batch unless its label is already committed, then compact partitions as needed.

        Set ``arranged`` to skip the shuffle if ``change`` already has ``PART`` and few table partitions per task.
        """
        if not (label and self.has(label)):
            self._add(change, label, arranged=arranged)
        partitions_to_compact = {
            part_id
            for part_id, segments in self._contents()[1].items()
            if len(segments) > self.fold_after
        }
        if partitions_to_compact:
            self._add(
                self.stored_rows(partitions_to_compact),
                label,
                replacing=partitions_to_compact,
            )

    def partitions(self) -> set[int]:
        """Return the IDs of the non-empty partitions."""
        return set(self._contents()[1])

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of ``df`` map to."""
        return {
            part_id for (part_id,) in df.select(self.partition).distinct().collect()
        }

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add each row's partition ID as the ``PART`` column."""
        return df.withColumn(PART, self.partition)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows of the given partitions (all by default), excluding tombstones."""
        df = self.stored_rows(partitions)
        return df.filter(~col(REMOVED)).drop(REMOVED) if REMOVED in df.columns else df

    def stored_rows(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the stored rows of the given partitions (all by default), including tombstones."""
        schema, segments = self._pieces(partitions)
        return self._scan(
            schema, [folder for folders in segments for folder in folders]
        )

    def folders(self) -> list[str]:
        """Return the folders of the latest version and of every version that its manifest references."""
        version_names = {
            name for segments in self._contents()[1].values() for name in segments
        }
        return sorted(
            {f"{self.path}/{name}" for name in version_names}
            | {self.versions()[-1].folder}
        )

    def _add(
        self,
        df: DataFrame,
        label: str,
        replacing: Collection[int] = (),
        arranged: bool = False,
    ) -> None:
        existing_segments = self._contents()[1] if self.exists() else {}
        segments = {
            part_id: names
            for part_id, names in existing_segments.items()
            if part_id not in replacing
        }

        def write_version(folder: str) -> None:
            write_parquet(
                df if arranged else self.with_partition(df).hint("rebalance", PART),
                folder,
                [PART],
            )
            for name in list_names(self.spark, folder):
                if name.startswith(f"{PART}="):
                    segments.setdefault(int(name.partition("=")[2]), []).append(
                        folder.rpartition("/")[2]
                    )
            manifest = {"schema": df.drop(PART).schema.jsonValue(), "pieces": segments}
            create_file(
                self.spark, f"{folder}/{_CONTENTS}", json.dumps(manifest).encode()
            )

        self.publish(write_version, label, complete=False)

    def _contents(self) -> tuple[StructType, dict[int, list[str]]]:
        """Read the manifest: the schema and, per partition, the versions that hold its segments, oldest first."""
        manifest = json.loads(
            read_file(self.spark, f"{super().folders()[-1]}/{_CONTENTS}")
        )
        segments = {
            int(part_id): names for part_id, names in manifest["pieces"].items()
        }
        return StructType.fromJson(manifest["schema"]), segments

    def _pieces(
        self, partitions: Collection[int] | None
    ) -> tuple[StructType, list[list[str]]]:
        schema, segments = self._contents()
        selected_ids = [
            part_id
            for part_id in segments
            if partitions is None or part_id in partitions
        ]
        return schema, [
            [f"{self.path}/{name}/{PART}={part_id}" for name in segments[part_id]]
            for part_id in selected_ids
        ]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_arrow_df(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*folders)


class UpsertTable(AppendTable):
    """A merge-on-read table in which rows from a later batch replace all earlier rows with the same key.

    The ``partition`` expression must depend only on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int = 16,
        partition: Column | None = None,
    ):
        super().__init__(spark, path, fold_after, partition)
        self.keys = list(keys)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``PART`` and repartition by range, so each key is in one task and each table partition spans few."""
        return self.with_partition(df).repartitionByRange(PART, *self.keys)

    def with_stored(self, df: DataFrame, column: str) -> DataFrame:
        """Union ``df`` with the stored rows that match it on ``column``."""
        if not self.exists():
            return df
        return df.unionByName(
            self.read().join(df.select(column).distinct(), column, "left_semi")
        )

    def stored_rows(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the latest rows per key in the given partitions (all by default), including tombstones."""
        schema, segments = self._pieces(partitions)
        base_df = self._scan(schema, [base_folder for base_folder, *_ in segments])
        delta_folders = [folder for _, *folders in segments for folder in folders]
        if not delta_folders:
            return base_df
        delta_df = self._scan(schema, delta_folders)
        version = split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        version_rank = rank().over(
            Window.partitionBy(self.keys).orderBy(desc("_version"))
        )
        latest_df = (
            delta_df.select("*", version.alias("_version"))
            .withColumn("_recency", version_rank)
            .filter("_recency = 1")
        )
        join_condition = [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys]
        return base_df.join(delta_df, join_condition, "left_anti").union(
            latest_df.drop("_version", "_recency")
        )


class PartitionedTable(Output):
    """A table partitioned by a string column and updated by overwriting whole partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        super().__init__(spark, path)
        self.schema = schema
        self.column = column

    def replace_partitions(self, df: DataFrame, label: str) -> None:
        """Atomically overwrite the partitions present in ``df``.

        Rebalancing writes a few files per partition instead of one per input task, and still splits skewed partitions.
        """
        rebalanced_df = df.hint("rebalance", self.column)
        self.publish(
            lambda folder: write_parquet(rebalanced_df, folder, [self.column]),
            label,
            complete=False,
        )

    def partitions_written(self, label: str) -> set[str]:
        """Return the partition values published under ``label``."""
        folders = (
            version.folder for version in self.versions() if version.label == label
        )
        return {
            unquote(name.partition("=")[2])
            for folder in folders
            for name in self._partitions(folder)
        }

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        folders = self.folders()
        latest_folder_by_partition = {
            name: folder for folder in folders for name in self._partitions(folder)
        }
        paths_by_folder: dict[str, list[str]] = {}
        for name, folder in latest_folder_by_partition.items():
            paths_by_folder.setdefault(folder, []).append(f"{folder}/{name}")
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", folder)
            .parquet(*paths)
            for folder, paths in paths_by_folder.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.read.schema(self.schema).parquet(folders[0])
        )

    def _partitions(self, folder: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, folder)
            if name.startswith(f"{self.column}=")
        ]
