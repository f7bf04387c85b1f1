"""Unpack an export folder stored as two tables: file metadata and file lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, concat, lit, replace

from basketflow.operators.joins import skew_aware_join
from basketflow.sources.csv_exports import PARTS_MARKER, list_part_paths
from basketflow.sources.files import FileSystem
from basketflow.sources.scratch import create_scratch_folder, create_small_df


@dataclass(frozen=True)
class Archive:
    """An export folder stored as two DataFrames.

    `files` has columns `path`, `header` (null for an empty file) and `line_end`.
    `lines` has columns `path`, `line_id` and `line`.
    """

    files: DataFrame
    lines: DataFrame

    def unpack(self, folder: str) -> None:
        """Write the archived files to `folder`. The target files must not already exist.

        Lines are sorted and written in parallel. A file written by a single task becomes a regular
        file; one that spans partitions remains a directory of part files, so no task has to write all of it.
        """
        spark = self.files.sparkSession
        manifest = [
            {**row.asDict(), "file": file_id}
            for file_id, row in enumerate(self.files.collect())
        ]
        for entry in manifest:
            if {"", ".", ".."} & set(entry["path"].split("/")):
                raise ValueError(f"{entry['path']!r} is not a path inside the folder")
        manifest_df = create_small_df(
            spark, manifest, "file int, path string, header string, line_end string"
        )
        manifest_df = manifest_df.where("header IS NOT NULL")
        headers_df = manifest_df.withColumnRenamed("header", "line")
        lines_df = skew_aware_join(
            self.lines, manifest_df.drop("header"), "path"
        ).unionByName(headers_df, allowMissingColumns=True)
        text_col = concat("line", replace(col("line_end"), lit("\n")))
        staging_dir = f"{create_scratch_folder(spark)}/lines"
        sorted_df = (
            lines_df.select("file", "line_id", text_col)
            .orderBy("file", asc_nulls_first("line_id"))
            .drop("line_id")
        )
        sorted_df.write.partitionBy("file").text(staging_dir, lineSep="\n")

        fs = FileSystem(spark, folder)
        for entry in manifest:
            partition_dir = f"{staging_dir}/file={entry['file']}"
            target_path = f"{folder}/{entry['path']}"
            part_paths = list_part_paths(fs, partition_dir)
            if not part_paths:
                fs.make_empty_file(target_path)
            elif len(part_paths) == 1:
                fs.move(part_paths[0], target_path)
            else:
                fs.make_empty_file(f"{partition_dir}/{PARTS_MARKER}")
                fs.move(partition_dir, target_path)
