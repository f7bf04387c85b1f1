"""Named Parquet tables under one root folder, with atomic commits so that a failed job cannot corrupt them.

Spark's overwrite mode deletes the target before writing. Here every write is a commit to a new numbered
folder, `<root>/<table>/<number>-<mode>[-<label>]`, and is visible only once Spark has written its success
marker. A table consists of its latest replace commit plus the appends and upserts after it. A table can
therefore be overwritten with a result computed from itself, and a partial write has no effect.

To limit small files, an append or upsert periodically compacts the immediately preceding commits of
similar size into its own. Its mode then ends in `+<number>`, the first commit it covers.

A commit may have a label, such as the name of a load. Each label is applied at most once, which makes
retries idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from basketflow.operators.joins import skew_aware_join, union_all
from basketflow.schema import column_named
from basketflow.sources.files import SUCCESS_MARKER, FileSystem, literal_path
from basketflow.sources.scratch import create_scratch_folder, create_small_df

Compaction = Callable[[DataFrame], DataFrame]

EXTERNAL_TABLE_SUFFIX = ".parquet"

# Number of similarly sized commits that triggers compaction. A row is rewritten once each time the table
# grows by this factor.
MAX_UNMERGED_WRITES = 8

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(\d+)-(create|replace|append|upsert)(?:\.(\w+))?(?:\+(\d+))?(?:-(.+))?"
)


class MissingStoreError(FileNotFoundError):
    """Raised when the store's root folder does not exist."""


class MissingTableError(LookupError):
    """Raised when the store exists but a requested table does not."""


class _Commit(NamedTuple):
    number: int
    path: str
    mode: str = "replace"
    key: str | None = None
    label: str | None = None
    first: int = 0


class Store:
    """A collection of versioned Parquet tables under `root`.

    An external table, written by another system to `<root>/<table>.parquet`, is read as is.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._schemas: dict[str, StructType] = {}
        self._listed: dict[str, list[_Commit]] = {}
        self._complete: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Open the store at `root`, or create an empty one in the cluster's shared folder if no root is given."""
        return cls(spark, root or create_scratch_folder(spark))

    def has(self, name: str) -> bool:
        """Return whether the table exists and can be read."""
        return bool(self._live_writes(name))

    def require(self, *names: str) -> None:
        """Raise `MissingStoreError` or `MissingTableError` unless the store and the given tables exist."""
        if not self._files.exists(self.root):
            raise MissingStoreError(f"there is no store at {self.root}")
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTableError(
                f"the store at {self.root} has no table {', '.join(missing)}"
            )

    def read(self, name: str, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one as of the commit labelled `as_of`. Later commits do not affect it."""
        commits = self._live_writes(name, as_of)
        if not commits:
            self.require(name)
            raise MissingTableError(
                f"table {name} at {self.root} has no write labelled {as_of}"
            )
        return self._rows_of(commits)

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist, so that it can be read before its first write."""
        if not self.has(name):
            schema_ddl = (
                schema
                if isinstance(schema, str)
                else schema.simpleString().removeprefix("struct<")[:-1]
            )
            self._write(
                name, create_small_df(self.spark, [], schema_ddl), "create", None
            )

    def replace(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table's rows and schema."""
        if not self.applied(name, label):
            self._write(name, df, "replace", label)

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        compact: Compaction | None = None,
    ) -> None:
        """Append rows, matching columns by name and filling missing columns with null.

        When several appends are compacted into one, `compact` may sort or aggregate their rows.
        """
        if not self.applied(name, label):
            df = self._aligned(name, df)
            to_compact = self._due_for_merging(name, "append", None)
            if to_compact:
                df = self._rows_of(to_compact).unionByName(df)
            self._write(
                name,
                compact(df) if compact and to_compact else df,
                _format_write_mode("append", to_compact),
                label,
            )

    def upsert(
        self, name: str, df: DataFrame, key: str, label: str | None = None
    ) -> None:
        """Like `append`, but replace all existing rows with the same `key`, using null-safe equality."""
        if not self.applied(name, label):
            df = self._aligned(name, df)
            to_compact = self._due_for_merging(name, "upsert", key)
            if to_compact:
                keys_df = df.select(key).distinct()
                df = skew_aware_join(
                    self._rows_of(to_compact),
                    keys_df,
                    key,
                    "left_anti",
                    match_nulls=True,
                ).unionByName(df)
            self._write(
                name, df, _format_write_mode(f"upsert.{key}", to_compact), label
            )

    def superseded(self, name: str) -> list[str]:
        """Return the folders of commits no longer in the current snapshot, whose data files can be expired."""
        snapshot = self._live_writes(name)
        return [
            commit.path
            for commit in self._writes(name)
            if snapshot and commit < snapshot[-1] and commit not in snapshot
        ]

    def applied(self, name: str, label: str | None) -> bool:
        """Return whether the table has a completed commit with this label."""
        return label is not None and any(
            commit.label == label and self._is_complete(commit)
            for commit in self._writes(name)
        )

    def location(self, name: str) -> str:
        """Return the folder for a table's commits, or for any other object that a job keeps in the store."""
        if not name.strip("."):
            raise ValueError(f"{name!r} cannot name a table")
        return f"{self.root}/{quote(name, safe='')}"

    def delivered_path(self, name: str) -> str:
        """Return the path of an external table, which may be a single Parquet file or a folder of them."""
        return f"{self.root}/{name}{EXTERNAL_TABLE_SUFFIX}"

    def _rows_of(self, commits: list[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(self._schema_of(commits[0]))
        if any(commit.mode == "upsert" for commit in commits[1:]):
            return _merged(
                {
                    commit: reader.parquet(literal_path(commit.path))
                    for commit in commits
                }
            )
        return reader.parquet(*(literal_path(commit.path) for commit in commits))

    def _schema_of(self, commit: _Commit) -> StructType:
        if commit.path not in self._schemas:
            self._schemas[commit.path] = self.spark.read.parquet(
                literal_path(commit.path)
            ).schema
        return self._schemas[commit.path]

    def _due_for_merging(self, name: str, mode: str, key: str | None) -> list[_Commit]:
        """Return the latest commits to compact into the next one with the same mode and key.

        Compaction is size-tiered, with size measured in commits covered, and can cascade into larger tiers.
        """
        candidates = list(
            takewhile(
                lambda commit: (commit.mode, commit.key) == (mode, key),
                self._live_writes(name)[::-1],
            )
        )
        sizes, num_selected = [
            commit.number - commit.first + 1 for commit in candidates
        ], 0
        while True:
            tier = list(
                takewhile(
                    lambda size: size < 2 * (1 + sum(sizes[:num_selected])),
                    sizes[num_selected:],
                )
            )
            if len(tier) + 1 < MAX_UNMERGED_WRITES:
                return candidates[:num_selected][::-1]
            num_selected += len(tier)

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        commits = self._live_writes(name)
        if not commits or commits[0].mode == "create":
            return df
        schema = self._schema_of(commits[0])
        if df.schema.simpleString() == schema.simpleString():
            return df
        unknown_columns = [
            column for column in df.columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(f"table {name} has no column {', '.join(unknown_columns)}")
        input_columns = {column: column_named(column) for column in df.columns}
        return df.select(
            *(
                input_columns.get(field.name, lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            )
        )

    def _write(self, name: str, df: DataFrame, mode: str, label: str | None) -> None:
        number = 1 + max((commit.number for commit in self._writes(name)), default=0)
        suffix = "" if label is None else f"-{quote(label, safe='')}"
        path = f"{self.location(name)}/{number:08d}-{mode}{suffix}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._schemas[path] = df.schema.toNullable()
        self._listed[name].append(_parse_commit_path(path))

    def _writes(self, name: str) -> list[_Commit]:
        """List all commits, complete or not. The cached listing is refreshed only after another writer adds one."""
        folder = self.location(name)
        cached = self._listed.get(name)
        if not cached or self._files.has_entry_starting(
            folder, f"{cached[-1].number + 1:08d}-"
        ):
            commits = (
                _parse_commit_path(f"{folder}/{entry.name}")
                for entry in self._files.entries(folder)
            )
            self._listed[name] = sorted(filter(None, commits))
        return self._listed[name]

    def _is_complete(self, commit: _Commit) -> bool:
        if commit.path not in self._complete and self._files.exists(
            f"{commit.path}/{SUCCESS_MARKER}"
        ):
            self._complete.add(commit.path)
        return commit.path in self._complete

    def _live_writes(self, name: str, as_of: str | None = None) -> list[_Commit]:
        snapshot: list[_Commit] = []
        for commit in reversed(self._writes(name)):
            is_candidate = (
                commit.number < snapshot[0].first and commit.mode != "create"
                if snapshot
                else as_of in (None, commit.label)
            )
            if is_candidate and self._is_complete(commit):
                snapshot.insert(0, commit)
                if commit.mode == "replace":
                    return snapshot
        if (snapshot or as_of is None) and self._files.exists(
            self.delivered_path(name)
        ):
            snapshot.insert(0, _Commit(0, self.delivered_path(name)))
        return snapshot


def _format_write_mode(kind: str, compacted_commits: list[_Commit]) -> str:
    return f"{kind}+{compacted_commits[0].first}" if compacted_commits else kind


def _parse_commit_path(path: str) -> _Commit | None:
    if not (match := _COMMIT_FOLDER_PATTERN.fullmatch(path.rpartition("/")[2])):
        return None
    number, mode, key, first, label = match.groups()
    return _Commit(
        int(number), path, mode, key, label and unquote(label), int(first or number)
    )


def _merged(commit_dfs: dict[_Commit, DataFrame]) -> DataFrame:
    """Union the rows of all commits, dropping those whose key appears in a later upsert (merge-on-read)."""
    versioned_dfs = {
        commit: df.withColumn("_write", lit(commit.number))
        for commit, df in commit_dfs.items()
    }
    merged_df = union_all(versioned_dfs.values())
    for key in {commit.key for commit in commit_dfs} - {None}:
        upserts_df = union_all(
            df for commit, df in versioned_dfs.items() if commit.key == key
        )
        latest_df = upserts_df.groupBy(key).agg(F.max("_write").alias("_latest"))
        merged_df = skew_aware_join(merged_df, latest_df, key, "left", match_nulls=True)
        merged_df = merged_df.where("_latest IS NULL OR _write >= _latest").drop(
            "_latest"
        )
    return merged_df.drop("_write")
