"""Publish exports at stable paths for tools that cannot read versioned outputs.

Each release is staged under ``_releases`` and then swapped into place, with the previous release kept there as a
backup. Renaming a folder is atomic on HDFS and POSIX file systems, but is a copy on most object stores.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from wardlens.sources.filesystem import create_marker, list_names, rename


def publish_outputs(
    spark: SparkSession, folder: str, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Write each output to a staging folder and, once all writers succeed, move it to ``<folder>/<name>``.

    Raises ``FileExistsError`` if a target path holds anything other than a previous release.
    """
    releases_dir = f"{folder}/_releases"
    release_id = uuid.uuid4().hex[:12]
    existing_names = writers.keys() & list_names(spark, folder)
    managed_names = list_names(spark, f"{releases_dir}/_claimed")
    if unmanaged_names := existing_names.difference(managed_names):
        raise FileExistsError(
            f"{folder} already holds {', '.join(sorted(unmanaged_names))}, which is no earlier release"
        )
    for name, write in writers.items():
        write(f"{releases_dir}/next-{release_id}-{name}")
    for name in writers:
        if name not in managed_names:
            create_marker(spark, f"{releases_dir}/_claimed/{name}")
        target_path = f"{folder}/{name}"
        backup_path = f"{releases_dir}/before-{release_id}-{name}"
        if name in existing_names:
            rename(spark, target_path, backup_path)
        try:
            rename(spark, f"{releases_dir}/next-{release_id}-{name}", target_path)
        except BaseException:
            if name in existing_names:
                rename(spark, backup_path, target_path)
            raise
