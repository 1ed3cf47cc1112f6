"""Parquet tables with atomic, retryable writes.

Each write goes to its own partition folder, `table_commit=<n>`, and becomes visible only once its
manifest is published. A failed write therefore leaves the table unchanged, and a retry overwrites
the same folder. A table supports one writer at a time.

Writes also trigger compaction to keep reads cheap. A read scans at most `MAX_FOLDERS` folders and
never shuffles; rows superseded by small upserts are filtered out using a broadcast list of their
keys (merge-on-read).
"""

import dataclasses
import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.types import IntegerType, StructType

from docketry.functions.text import quoted
from docketry.operators.joins import skew_join
from docketry.operators.rows import estimate_source_bytes
from docketry.session import session_setting
from docketry.sources import filesystem

COMMIT_COLUMN = "table_commit"

MAX_FOLDERS = 16
# Maximum size of the key list that reads broadcast. An upsert that exceeds it compacts the table.
MAX_HIDDEN_BYTES = 16 << 20
# Number of past commits for which changed keys can be queried.
HISTORY = 100
# Maximum number of partitions a task writes concurrently, and the buffer size for each.
MAX_OPEN_FILES = 32
_OPEN_FILE_BYTES = 8 << 20

_log = logging.getLogger(__name__)


class TableNotBuiltError(LookupError):
    """Raised when a table was never written or its first write did not complete."""


class TableVersion(NamedTuple):
    """A table version. `build` changes on a full overwrite, `commit` on any data change."""

    build: str
    commit: int


class IdempotencyKey(NamedTuple):
    """Identifies an input batch so it is committed only once. `number` increases per source."""

    source: str
    number: int = 0


@dataclasses.dataclass
class _Manifest:
    """Table metadata as of the latest `commit`.

    `live` lists the commits that hold the table's data. `changes` lists the recent commits other
    than compactions, and `upserts` those among them that wrote a key list. Key lists are
    cumulative, and `hidden` is the commit whose list currently filters out superseded rows.
    """

    build: str
    schema: dict
    commit: int
    partition_by: Sequence[str] = ()
    made_from: Sequence | None = None
    note: str = ""
    key: Sequence[str] = ()
    hidden: int | None = None
    live: list[int] = dataclasses.field(default_factory=list)
    changes: list[int] = dataclasses.field(default_factory=list)
    upserts: list[int] = dataclasses.field(default_factory=list)
    deliveries: dict[str, int] = dataclasses.field(default_factory=dict)

    def has_taken(self, delivery: IdempotencyKey) -> bool:
        return delivery.number <= self.deliveries.get(delivery.source, -1)


class Table:
    """A versioned Parquet table stored at `path`.

    Writes accept `made_from`, the version of the source table that the rows were derived from, so
    that a later run can detect whether this table is stale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own_commits: set[int] = set()

    @property
    def version(self) -> TableVersion | None:
        """The current version, or None if nothing has been committed."""
        manifest = self._manifest()
        return manifest and TableVersion(manifest.build, manifest.changes[-1])

    @property
    def made_from(self) -> TableVersion | None:
        """The source table version that the rows were derived from, if one was recorded."""
        manifest = self._manifest()
        return (
            TableVersion(*manifest.made_from)
            if manifest and manifest.made_from
            else None
        )

    @property
    def note(self) -> str | None:
        """The note recorded when the table was last overwritten."""
        manifest = self._manifest()
        return manifest and manifest.note

    @property
    def schema(self) -> StructType:
        """The stored schema, or an empty schema if the table does not exist."""
        manifest = self._manifest()
        return StructType.fromJson(manifest.schema) if manifest else StructType()

    def exists(self) -> bool:
        """Return whether the table has a published manifest."""
        return self._manifest() is not None

    def has_taken(self, delivery: IdempotencyKey) -> bool:
        """Return whether a write with this idempotency key has already been committed."""
        manifest = self._manifest()
        return manifest is not None and manifest.has_taken(delivery)

    def read(self) -> DataFrame:
        """Read the current snapshot. Columns added after a row was written are null."""
        manifest = self._required_manifest()
        return self._current_rows(manifest, manifest.live)

    def keys_changed_since(
        self, version: TableVersion | None, key: str
    ) -> DataFrame | None:
        """Return the `key` values written or deleted after `version`, or None if unknown."""
        manifest = self._required_manifest()
        if not version or version.build != manifest.build:
            return None
        if version.commit < manifest.commit - HISTORY:
            return None
        keys_df = self._scan(
            manifest, [n for n in manifest.changes if n > version.commit]
        ).select(key)
        if upserts := [n for n in manifest.upserts if n > version.commit]:
            key_list_df = self._key_lists(manifest, upserts).filter(
                col("_newest") > version.commit
            )
            keys_df = keys_df.union(key_list_df.select(f"_key.{key}"))
        return keys_df.distinct()

    def create(self, schema: StructType, **fields) -> None:
        """Create an empty table if none exists. If `key` is given, files are sorted by it."""
        if not self.exists():
            self._publish(self._first_manifest(schema, **fields))

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        made_from: TableVersion | None = None,
        note: str = "",
        delivery: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        if not (delivery and self.has_taken(delivery)):
            committed_batches = dict([delivery] if delivery else [])
            fields = {
                "partition_by": partition_by,
                "made_from": made_from,
                "note": note,
            }
            self._write(
                df,
                self._first_manifest(df.schema, deliveries=committed_batches, **fields),
            )

    def append(self, df: DataFrame, *, delivery: IdempotencyKey | None = None) -> None:
        """Append rows, creating the table if needed. Columns are matched by name and may be new."""
        if manifest := self._next_manifest(df, delivery):
            self._write(df, manifest)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        *,
        removed: DataFrame | None = None,
        delivery: IdempotencyKey | None = None,
        made_from: TableVersion | None = None,
    ) -> None:
        """Insert `df`, deleting all existing rows whose key appears in `df` or `removed`.

        Key comparison is null-safe.
        """
        if not (manifest := self._next_manifest(df, delivery)):
            return
        if list(manifest.key) not in ([], list(key)):
            raise ValueError(
                f"{self.path} is keyed by {manifest.key}, not by {list(key)}"
            )
        manifest.key, manifest.made_from = key, made_from or manifest.made_from
        self._write_rows(df, manifest)
        keys_df = self._scan(manifest, [manifest.commit]).select(*key)
        if removed is not None:
            keys_df = keys_df.union(removed.select(*key))
        # Wrap the key in a struct, because struct equality is null-safe for its fields.
        key_list_df = keys_df.select(
            struct(*key).alias("_key"), lit(manifest.commit).alias("_newest")
        )
        if manifest.hidden is not None:
            key_list_df = key_list_df.union(
                self._key_lists(manifest, [manifest.hidden])
            )
        latest_commits_df = key_list_df.groupBy("_key").agg(
            F.max("_newest").alias("_newest")
        )
        latest_commits_df.write.parquet(
            self._key_folder(manifest.commit), mode="overwrite"
        )
        manifest.hidden = manifest.commit
        manifest.upserts = [*manifest.upserts[-HISTORY:], manifest.commit]
        self._finish(manifest)

    def compact(self) -> None:
        """Rewrite all rows as one commit that any Parquet reader can read, keeping the version."""
        manifest = self._required_manifest()
        self._rewrite(manifest, len(manifest.live))

    def _first_manifest(self, schema: StructType, **fields) -> _Manifest:
        """Return the manifest for a new build. Raise if the path contains unrelated data."""
        filesystem.check_safe_to_overwrite(self.spark, self.path, f"{COMMIT_COLUMN}=*")
        commit = previous.commit + 1 if (previous := self._manifest()) else 0
        schema_json = schema.toNullable().jsonValue()
        return _Manifest(
            uuid.uuid4().hex, schema_json, commit, changes=[commit], **fields
        )

    def _next_manifest(
        self, df: DataFrame, delivery: IdempotencyKey | None
    ) -> _Manifest | None:
        """Return the manifest for the next commit, or None if `delivery` is already committed."""
        manifest = self._manifest()
        if manifest is None:
            manifest = self._first_manifest(df.schema)
        elif delivery and manifest.has_taken(delivery):
            return None
        else:
            manifest.commit += 1
            manifest.changes = [*manifest.changes[-HISTORY:], manifest.commit]
            stored = StructType.fromJson(manifest.schema)
            manifest.schema = _merge_schemas(stored, df.schema).jsonValue()
        if delivery:
            manifest.deliveries[delivery.source] = delivery.number
        return manifest

    def _write(self, df: DataFrame, manifest: _Manifest) -> None:
        self._write_rows(df, manifest)
        self._finish(manifest)

    def _write_rows(self, df: DataFrame, manifest: _Manifest) -> None:
        sorted_df = df.sortWithinPartitions(*manifest.key) if manifest.key else df
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        if manifest.partition_by:
            # Below this number of open files, a task can skip sorting by the partition columns.
            max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters"
            with session_setting(df.sparkSession, max_writers_conf, MAX_OPEN_FILES + 1):
                writer.option("parquet.block.size", _OPEN_FILE_BYTES).parquet(
                    self._folder(manifest.commit),
                    partitionBy=list(manifest.partition_by),
                )
        else:
            writer.parquet(self._folder(manifest.commit))
        manifest.live.append(manifest.commit)

    def _finish(self, manifest: _Manifest) -> None:
        """Publish a commit, then compact if the key list or folder count exceeds its limit."""
        self._publish(manifest)
        if not self._hides_few(manifest):
            self._rewrite(manifest, len(manifest.live))
        elif len(manifest.live) > MAX_FOLDERS:
            # Size-tiered compaction: merge a folder with the newer ones once their total size
            # reaches its own, so large folders are rarely rewritten.
            sizes = [
                estimate_source_bytes(self._scan(manifest, [n]))
                for n in reversed(manifest.live)
            ]
            candidate_counts = [
                n + 1 for n, size in enumerate(sizes) if size <= sum(sizes[:n])
            ]
            self._rewrite(manifest, max(candidate_counts, default=2))

    def _rewrite(self, manifest: _Manifest, num_commits: int) -> None:
        """Compact the latest `num_commits` live commits into a single commit."""
        df = self._current_rows(manifest, manifest.live[-num_commits:])
        manifest.commit, manifest.live = (
            manifest.commit + 1,
            manifest.live[:-num_commits],
        )
        manifest.hidden = manifest.hidden if manifest.live else None
        self._write(df, manifest)

    def _current_rows(self, manifest: _Manifest, commits: Iterable[int]) -> DataFrame:
        df = self._scan(manifest, commits)
        if manifest.hidden is not None:
            latest_commits_df = self._key_lists(manifest, [manifest.hidden])
            key = struct(*manifest.key)
            row_index = col("_metadata.row_index")
            df = df.select("*", key.alias("_key"), row_index.alias("_row"))
            if self._hides_few(manifest):
                df = df.join(broadcast(latest_commits_df), "_key", "left")
            else:
                df = skew_join(
                    df, latest_commits_df, ["_key"], "left", spread_by="_row"
                )
            df = df.filter(f"_newest IS NULL OR _newest <= {COMMIT_COLUMN}")
        return df.selectExpr(*map(quoted, StructType.fromJson(manifest.schema).names))

    def _hides_few(self, manifest: _Manifest) -> bool:
        if manifest.hidden is None:
            return True
        return (
            estimate_source_bytes(self._key_lists(manifest, [manifest.hidden]))
            <= MAX_HIDDEN_BYTES
        )

    def _scan(self, manifest: _Manifest, commits: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(COMMIT_COLUMN, IntegerType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(filesystem.escape_glob(self._folder(n)) for n in commits)
        )

    def _key_lists(self, manifest: _Manifest, commits: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        key_schema = StructType([schema[name] for name in manifest.key])
        reader = self.spark.read.schema(
            StructType().add("_key", key_schema).add("_newest", IntegerType())
        )
        return reader.parquet(
            *(filesystem.escape_glob(self._key_folder(n)) for n in commits)
        )

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def _key_folder(self, commit: int) -> str:
        return f"{self.path}/_keys/{commit}"

    def _manifest_file(self, commit: int) -> str:
        return f"{self.path}/_manifests/{commit:010d}.json"

    def _publish(self, manifest: _Manifest) -> None:
        manifest_json = json.dumps(dataclasses.asdict(manifest))
        filesystem.write_atomically(
            self.spark, self._manifest_file(manifest.commit), manifest_json
        )
        _log.info("wrote commit %d of %s", manifest.commit, self.path)
        # A long-running stream deletes its own expired commits, but never those of other runs.
        self._own_commits.add(manifest.commit)
        for commit in self._own_commits - {*manifest.live, manifest.hidden}:
            if commit < manifest.commit - HISTORY:
                self._own_commits.remove(commit)
                for get_path in (self._folder, self._key_folder, self._manifest_file):
                    fs, hadoop_path = filesystem.locate(self.spark, get_path(commit))
                    fs.delete(hadoop_path, True)

    def _manifest(self) -> _Manifest | None:
        pattern = f"{filesystem.escape_glob(self.path)}/_manifests/*.json"
        manifest_json = filesystem.read_last_matching_file(self.spark, pattern)
        return _Manifest(**json.loads(manifest_json)) if manifest_json else None

    def _required_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise TableNotBuiltError(f"no complete table in {self.path}")
        return manifest


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raise if an existing column changes type."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored
    }
    for field in incoming.toNullable():
        stored_type = stored_types.get(field.name.lower())
        incoming_type = field.dataType.simpleString()
        if stored_type not in (None, incoming_type):
            raise TypeError(
                f"column {field.name} is stored as {stored_type}, not as {incoming_type}"
            )
        if stored_type is None:
            stored.add(field)
    return stored
