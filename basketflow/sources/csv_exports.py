"""Read CSV exports: UTF-8, comma-delimited, with a header line and, by default, no multiline fields.

Files are read as splittable text, so one large file is parsed in parallel by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    count_if,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    size,
)

from basketflow.functions import csv
from basketflow.operators.joins import union_all
from basketflow.schema import column_named
from basketflow.sources.files import FileSystem, TemporaryFolder, literal_path
from basketflow.sources.multiline import assemble_multiline_records
from basketflow.sources.scratch import get_shared_folder

CSV_SUFFIX = ".csv"

# Marks a folder of part files that, concatenated in name order, make up one export.
PARTS_MARKER = "_PARTS"

REJECTED_LINE_SCHEMA = "file_name string, line_number bigint, expected_fields int, found_fields int, line_text string"

_HIDDEN_PREFIXES = ("_", ".")


class UnreadableExportError(ValueError):
    """Raised when an export cannot be loaded as a table."""


class ColumnProfile(NamedTuple):
    """The inferred type and null count of one column, computed over the whole file."""

    column_name: str
    data_type: str
    null_count: int


@dataclass(frozen=True)
class CsvExport:
    """A CSV export: a single file, or ordered part files if it was too large for a single writer."""

    spark: SparkSession
    file_name: str
    paths: tuple[str, ...]

    @property
    def table_name(self) -> str:
        """The name of the raw table that this export is loaded into."""
        return table_name_of(self.file_name)

    @property
    def header(self) -> list[str]:
        """The column names on the first non-blank line, or an empty list if there is no such line."""
        return self._header_line.names if self._header_line else []

    @cached_property
    def profile(self) -> list[ColumnProfile]:
        """Validate the whole file and infer its column types in a single pass."""
        if not self.header:
            raise UnreadableExportError("the file has no header")
        num_columns = len(self.header)
        cell_columns = _cell_names(num_columns)
        stats = (
            _with_cells(self._records(), num_columns)
            .agg(
                count_if(size("fields") > num_columns).alias("too_long"),
                count_if(~col("is_utf8")).alias("not_utf8"),
                array(
                    *(bit_and(csv.compatible_type_mask(name)) for name in cell_columns)
                ).alias("types"),
                array(*(count_if(isnull(name)) for name in cell_columns)).alias(
                    "nulls"
                ),
            )
            .first()
        )
        if stats.too_long:
            raise UnreadableExportError(
                f"{stats.too_long} records have more than the header's {num_columns} fields"
            )
        if stats.not_utf8:
            raise UnreadableExportError(f"{stats.not_utf8} records are not valid UTF-8")
        return list(
            map(
                ColumnProfile,
                self.header,
                map(csv.narrowest_type, stats.types),
                stats.nulls,
            )
        )

    def read(self, infer_types: bool = True) -> DataFrame:
        """Return the records with inferred types, or as strings if `infer_types` is false.

        Validation is eager: raises `UnreadableExportError` if any record is malformed.
        """
        dtypes = [
            column.data_type if infer_types else "string" for column in self.profile
        ]
        df = records_to_columns(self._records(), self.header)
        return df.select(
            *(
                column_named(name).cast(dtype).alias(name)
                for name, dtype in zip(df.columns, dtypes)
            )
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines with more fields than the header, each with its line number.

        Each task numbers the lines of its own split, so only the per-split line counts need a global running sum.
        """
        lines = self._lines()
        splits = lines.groupBy("split").agg(
            count("*").alias("length"), F.max("serial").alias("last_serial")
        )
        splits = splits.withColumn(
            "last_number", F.sum("length").over(Window.orderBy("split"))
        )
        rejected_df = (
            split_records(lines)
            .where(size("fields") > len(self.header))
            .where(~col("is_header"))
        )
        return rejected_df.join(splits, "split").select(
            lit(self.file_name).alias("file_name"),
            (col("last_number") - (col("last_serial") - col("serial"))).alias(
                "line_number"
            ),
            lit(len(self.header)).alias("expected_fields"),
            size("fields").alias("found_fields"),
            col("line").alias("line_text"),
        )

    @cached_property
    def _header_line(self) -> Row | None:
        non_blank_lines = self._part_lines(self._readable_paths[:1]).where(
            ~csv.is_blank(col("line"))
        )
        return (
            csv.with_header_names(non_blank_lines, "line")
            .select("serial", "names")
            .first()
        )

    def _records(self) -> DataFrame:
        return split_records(self._lines().where(~col("is_header")))

    @cached_property
    def _readable_paths(self) -> tuple[str, ...]:
        """The paths to read. Spark skips files starting with '_' or '.', so those are staged in the shared folder."""
        if not any(
            path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES) for path in self.paths
        ):
            return self.paths
        staging = TemporaryFolder(self.spark, get_shared_folder(self.spark))
        staging.copy_from(
            FileSystem(self.spark, self.paths[0]),
            self.paths[0],
            f"{staging.path}/export",
        )
        return (f"{staging.path}/export",)

    def _lines(self) -> DataFrame:
        first_path, *other_paths = self._readable_paths
        parts = [
            self._part_lines([first_path]).withColumn(
                "is_header", col("serial") == self._header_line.serial
            )
        ]
        if other_paths:
            parts.append(
                self._part_lines(other_paths).withColumn("is_header", lit(False))
            )
        return union_all(parts)

    def _part_lines(self, paths: Sequence[str]) -> DataFrame:
        return _decode_lines(self._raw_lines(paths))

    def _raw_lines(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.text(
            list(map(literal_path, paths)), lineSep="\n"
        ).selectExpr(
            "value",
            "struct(length(_metadata.file_name), _metadata.file_name, _metadata.file_block_start) AS split",
            "monotonically_increasing_id() AS serial",
        )


class MultilineCsvExport(CsvExport):
    """A CSV export whose quoted fields may span multiple lines."""

    @cached_property
    def _header_line(self) -> Row | None:
        header_df = (
            self._whole_records.where(~csv.is_blank(col("line")))
            .orderBy("serial")
            .limit(1)
        )
        return (
            csv.with_header_names(header_df, "line").select("serial", "names").first()
        )

    @cached_property
    def _whole_records(self) -> DataFrame:
        records, ends_in_quote = assemble_multiline_records(
            self._raw_lines(self._readable_paths)
        )
        if ends_in_quote:
            raise UnreadableExportError("a quoted field is never closed")
        return _decode_lines(records)

    def _lines(self) -> DataFrame:
        is_header = col("serial") == self._header_line.serial
        return self._whole_records.withColumns(
            {"split": lit(0), "is_header": is_header}
        )


def is_export(path: str) -> bool:
    """Return whether a path, relative to the export folder, is a top-level CSV to ingest."""
    return path.endswith(CSV_SUFFIX) and "/" not in path


def table_name_of(file_name: str) -> str:
    """Return the name of the raw table that a file is loaded into."""
    return file_name.removesuffix(CSV_SUFFIX).lower()


def list_exports(
    spark: SparkSession, folder: str, multiline: bool = False
) -> list[CsvExport]:
    """List the exports directly under `folder`, sorted by name."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there is no export folder at {folder}")
    exports = []
    export_cls = MultilineCsvExport if multiline else CsvExport
    for entry in fs.entries(folder):
        path = f"{folder}/{entry.name}"
        if not is_export(entry.name):
            continue
        if not entry.is_folder:
            exports.append(export_cls(spark, entry.name, (path,)))
        elif fs.exists(f"{path}/{PARTS_MARKER}"):
            exports.append(
                export_cls(spark, entry.name, tuple(list_part_paths(fs, path)))
            )
    return exports


def list_part_paths(fs: FileSystem, folder: str) -> list[str]:
    """List the part files in `folder`, sorted by name length and then by name."""
    names = (
        entry.name
        for entry in fs.entries(folder)
        if not entry.name.startswith(_HIDDEN_PREFIXES)
    )
    return [
        f"{folder}/{name}" for name in sorted(names, key=lambda name: (len(name), name))
    ]


def split_records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and split each remaining `line` into an array of raw `fields`."""
    return lines.where(~csv.is_blank(col("line"))).withColumn(
        "fields", csv.split_fields(col("line"))
    )


def records_to_columns(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return one string column per header name. Missing-value tokens and absent trailing fields become null."""
    return (
        _with_cells(records, len(header))
        .select(*_cell_names(len(header)))
        .toDF(*_sanitize_header(header))
    )


def _decode_lines(raw_df: DataFrame) -> DataFrame:
    line = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return raw_df.withColumns({"line": line, "is_utf8": is_valid_utf8("value")}).drop(
        "value"
    )


def _cell_names(num_columns: int) -> list[str]:
    return [f"cell_{index}" for index in range(num_columns)]


def _with_cells(records: DataFrame, num_columns: int) -> DataFrame:
    cell_columns = _cell_names(num_columns)
    raw_df = records.selectExpr(
        "*",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(cell_columns)),
    )
    unquoted_df = raw_df.withColumns({name: csv.unquote(name) for name in cell_columns})
    return unquoted_df.withColumns(
        {name: csv.null_if_missing(name) for name in cell_columns}
    )


def _sanitize_header(header: Sequence[str]) -> list[str]:
    """Fill in empty column names and add a numeric suffix to duplicates, as Parquet requires."""
    names: dict[str, str] = {}
    for index, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {index}"
        suffix = 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())
