"""Parquet tables with atomic multi-table commits.

Spark cannot overwrite a directory that it is reading, and writes to two directories are not atomic. So a
job writes each changed table to a new directory and then publishes a small, versioned JSON manifest listing
the current directories of all tables. Readers load the latest manifest and never see a partial commit.
Concurrency is optimistic: of two jobs that start from the same version, one commits and the other retries.
"""

import json
import logging
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans.scratch import NO_SUCCESS_FILE
from skyledger.sources.dataset import empty_table
from skyledger.sources.files import FileSystem

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Retention period for replaced directories, so that in-progress reads can finish.
GRACE_S = 3600

COMMIT_ATTEMPTS = 10

# Appended directories are compacted into one after this many appends. Each row is compacted at most once.
APPENDS_PER_MERGE = 100

_APPEND_PREFIX = "append-"
_MERGED_PREFIX = "merged-"


class Snapshot:
    """A view of a store's tables as of one commit. Each table is a set of parts, one directory per part."""

    def __init__(
        self, store: "TableStore", version: int, manifest: dict[str, Any]
    ) -> None:
        self.spark = store.spark
        self.version = version
        # Small metadata values committed with the tables, such as the last applied batch.
        self.marks: dict[str, Any] = manifest["marks"]
        self._store = store
        self._listing = manifest

    @property
    def tables(self) -> list[str]:
        """The names of the tables."""
        return list(self._listing["tables"])

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was created with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def parts(self, table: str) -> dict[str, str]:
        """Return a table's mapping of part names to directories."""
        return self._entry(table)["parts"]

    def named_parts(self, table: str) -> list[str]:
        """Return a table's part names, excluding parts created by appends."""
        return [
            part
            for part in self.parts(table)
            if not part.startswith((_APPEND_PREFIX, _MERGED_PREFIX))
        ]

    def folders(self) -> set[str]:
        """Return the data directories of all tables."""
        return {path for table in self.tables for path in self.parts(table).values()}

    def to_json(self) -> str:
        """Serialize this commit's manifest to JSON."""
        return json.dumps(self._listing)

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given parts. Missing parts are ignored."""
        part_paths = self.parts(table)
        paths = [
            part_paths[part]
            for part in (part_paths if parts is None else parts)
            if part in part_paths
        ]
        if not paths:
            return empty_table(self.spark, self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self.tables:
            raise LookupError(
                f"{self._store.location} has no table {table}, only {self.tables}"
            )
        return self._listing["tables"][table]


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which are invisible to other readers until committed."""

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables if they do not exist. Existing tables are unchanged."""
        for table, schema in schemas.items():
            self._listing["tables"].setdefault(
                table, {"schema": schema.jsonValue(), "parts": {}}
            )

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as part of a table without copying it. The data is never modified."""
        absolute_path = self._store.files.absolute(path)
        self.parts(table)[absolute_path] = absolute_path

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows`."""
        path = self._write(table, rows)
        self.parts(table).clear()
        self.parts(table)["all"] = path

    def replace_part(self, table: str, part: str, rows: DataFrame) -> None:
        """Overwrite one part with `rows`, leaving the other parts unchanged."""
        self.parts(table)[part] = self._write(table, rows)

    def replace_days(
        self, table: str, rows: DataFrame, day: str, prefix: str = ""
    ) -> set[str]:
        """Overwrite one part per date in the `day` column in a single write, and return the ISO dates."""
        path = self._fresh_folder(table)
        dated_df = self._conform(table, rows, f"{day} AS part")
        dated_df.write.options(**NO_SUCCESS_FILE).partitionBy("part").parquet(path)
        days = {
            name.removeprefix("part=")
            for name in self._store.files.names(path, "part=*")
        }
        self.parts(table).update(
            {prefix + name: f"{path}/part={name}" for name in sorted(days)}
        )
        return days

    def append_days(self, table: str, rows: DataFrame, day: Column) -> None:
        """Append rows partitioned by date, so that later updates rewrite only the affected dates."""
        self.replace_days(
            table,
            rows.withColumn("_day", day).hint("rebalance", "_day"),
            "_day",
            f"{_MERGED_PREFIX}{uuid4()}-",
        )

    def take_out(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Drop the parts containing any of the keys, and return their unmatched rows for the caller to rewrite."""
        affected_parts = []
        if self.parts(table):
            matched_df = (
                self.read(table)
                .select(*keys_df.columns, "_metadata.file_path")
                .join(keys_df, keys_df.columns, "semi")
            )
            dir_rows = (
                matched_df.select(F.regexp_replace("file_path", "/[^/]*$", ""))
                .distinct()
                .collect()
            )
            matched_dirs = {
                self._store.files.absolute(unquote(directory))
                for (directory,) in dir_rows
            }
            # An attached part may be a single file.
            affected_parts = [
                part
                for part, path in self.parts(table).items()
                if {path, path.rpartition("/")[0]} & matched_dirs
            ]
        unmatched_df = self.read(table, affected_parts).join(
            keys_df, keys_df.columns, "anti"
        )
        self.drop_parts(table, affected_parts)
        return unmatched_df

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        """Remove the given parts from a table, ignoring any that do not exist."""
        for part in parts:
            self.parts(table).pop(part, None)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, compacting earlier appends once there are `APPENDS_PER_MERGE` of them."""
        parts = self.parts(table)
        prefix = _APPEND_PREFIX
        uncompacted_parts = [part for part in parts if part.startswith(_APPEND_PREFIX)]
        if len(uncompacted_parts) >= APPENDS_PER_MERGE:
            prefix = _MERGED_PREFIX
            rows = self.read(table, uncompacted_parts).unionByName(
                self._conform(table, rows)
            )
            self.drop_parts(table, uncompacted_parts)
        path = self._write(table, rows)
        parts[prefix + path.rpartition("/")[2]] = path

    def _fresh_folder(self, table: str) -> str:
        return self._store.files.fresh_path(f"{self._store.location}/{table}")

    def _write(self, table: str, rows: DataFrame) -> str:
        path = self._fresh_folder(table)
        self._conform(table, rows).write.options(**NO_SUCCESS_FILE).parquet(path)
        return path

    def _conform(self, table: str, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast columns to match the table schema. A null in a non-nullable column fails the write."""
        select_exprs = []
        for field in self.schema(table):
            expr = f"cast({field.name} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('{table}.{field.name} may not be null'))"
            select_exprs.append(f"{expr} AS {field.name}")
        return rows.selectExpr(*select_exprs, *extra_exprs)


class TableStore:
    """A transactional store for the tables at one location."""

    transaction_type = Transaction

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self._version = 0
        self._replaced: deque[tuple[float, set[str]]] = deque()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self, *self._newest())

    def read(self, table: str) -> DataFrame:
        """Read one table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block raises."""
        txn = self.transaction_type(self, *self._newest())
        base_manifest = txn.to_json()
        base_paths = txn.folders()
        yield txn
        if txn.to_json() != base_manifest:
            self.files.publish_text(self._commit_path(txn.version + 1), txn.to_json())
            self._retire(base_paths - txn.folders())

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def _newest(self) -> tuple[int, dict[str, Any]]:
        self._version = self.files.last_number(self._commit_path, self._version)
        if self._version == 0:
            return 0, {"tables": {}, "marks": {}}
        return self._version, json.loads(
            self.files.read_text(self._commit_path(self._version))
        )

    def _retire(self, paths: set[str]) -> None:
        """Queue replaced directories for cleanup and delete those past retention, but only if this run wrote them."""
        now = time.monotonic()
        self._replaced.append((now, paths))
        while self._replaced[0][0] < now - GRACE_S:
            for path in self._replaced.popleft()[1]:
                self.files.discard(path)


def retry_on_conflict(job: Callable[[], Result]) -> Result:
    """Run a job that makes a single commit, retrying against the latest version on a commit conflict."""
    for _ in range(COMMIT_ATTEMPTS - 1):
        try:
            return job()
        except FileExistsError as conflict:
            log.info("Starting over: %s", conflict)
    return job()
