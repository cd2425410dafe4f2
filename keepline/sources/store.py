"""Versioned Parquet table store with atomic multi-table commits.

Jobs write new subfolders, then commit a small version file (the manifest) listing the folders of every table
partition. Readers use the latest manifest, so they never see partial writes and a failed run has no effect.
Files are never overwritten or deleted. A store supports one writer at a time.

    <root>/customers.parquet                  an unversioned table; used until a manifest lists that name
    <root>/customers/part-<id>/               an unpartitioned table
    <root>/customers/part-<id>/_part=3/       one partition of a large table
    <root>/_versions/000000000007.json        the partitions of every table, and metadata such as stream progress

An upsert rewrites only the partitions containing its keys. An append adds a folder to each affected partition
until the compaction threshold is reached. Reads are plain Parquet scans.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType, TimestampType

from keepline.functions.dates import MILLIS_PER_DAY
from keepline.functions.sql import quote
from keepline.operators.keyed import empty, union_by_name, anti_join
from keepline.operators.sizing import estimated_bytes
from keepline.schemas import DECLARED_SCHEMAS
from keepline.session import run_concurrently
from keepline.sources.files import Folder
from keepline.sources.scratch import materialize, scratch_folder, write_parquet

# Target partition size for tables that are updated by key.
PARTITION_BYTES = 2**28

# Ranges of this many consecutive IDs share a partition, so a batch of new IDs affects only one or two.
KEY_RANGE = 2**20

# Once a table averages this many folders per partition, an append compacts each affected partition into one folder.
FOLDERS_PER_PARTITION = 8


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table, optionally with a subfolder per `folders_by` value or partitioned on the key `by`."""

    rows: DataFrame
    folders_by: str | None = None
    by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append rows to a table partitioned on the column `by`."""

    rows: DataFrame
    by: str


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by key. `replacing` may supply a superset of their keys to delete first."""

    rows: DataFrame
    key: Sequence[str]
    replacing: DataFrame | None = None

    @property
    def by(self) -> str:
        """The table's partition column."""
        return self.key[0]


@dataclass(frozen=True)
class AppendLog:
    """Append rows to a fixed-schema log that isn't read by key. Rows are written once, with zstd compression."""

    rows: DataFrame


Write = Replace | Append | Upsert | AppendLog


def _partition_expr(df: DataFrame, by: str, partitions: int) -> str:
    """Build the partition ID expression: bucket integers by range, timestamps by UTC day and other types by hash."""
    data_type = df.schema[by].dataType
    if isinstance(data_type, IntegralType):
        bucket_expr = f"{by} DIV {KEY_RANGE}"
    elif isinstance(data_type, TimestampType):
        bucket_expr = f"unix_millis({by}) DIV {MILLIS_PER_DAY}"
    else:
        bucket_expr = f"xxhash64({by})"
    return f"coalesce(pmod({bucket_expr}, {partitions}), 0)"


def _merge_table_entry(existing_entry: dict | None, new_entry: dict) -> dict:
    """Return a manifest entry with the existing folders plus the new ones, each labeled `<partition>+<id>`."""
    if existing_entry is None:
        return new_entry
    new_folders = {
        f"{partition_id}+{uuid4().hex}": folder
        for partition_id, folder in new_entry["folders"].items()
    }
    return new_entry | {"folders": existing_entry["folders"] | new_folders}


def _partition_from_label(label: str) -> str:
    """Extract the partition ID from a folder label."""
    return label.partition("+")[0]


class Store:
    """A snapshot of the tables at `root` when opened, plus any writes staged through this instance.

    Missing tables are read from the store at `seed` and copied on first write. After a failed job, `reopen`
    returns the store without that job's uncommitted writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        known_version: int | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        if known_version is None:
            known_version = int(
                (self._folder.last_name("_versions/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        self.version = known_version
        while self._folder.has(_version_file(self.version + 1)):
            self.version += 1
        manifest = (
            self._folder.read_json(_version_file(self.version)) if self.version else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        seed = seed or manifest.get("seed")
        self._seed = (
            Store(spark, seed)
            if seed and Folder(spark, seed).location != self.root
            else None
        )
        # Jobs create missing tables, so a mistyped seed path would otherwise be treated as an empty seed.
        if self._seed and not self.version and not self._seed._folder.has(""):
            raise FileNotFoundError(f"the seed {seed} doesn't exist")

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> Store:
        """Create a store in scratch space, for running a job without modifying its source."""
        return cls(spark, scratch_folder(spark, "tables"), seed)

    @property
    def root(self) -> str:
        """The location of the store."""
        return self._folder.location

    def reopen(self) -> Store:
        """Return a new instance of this store at its latest committed version."""
        return Store(
            self.spark, self.root, self._seed.root if self._seed else None, self.version
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store or its seed."""
        return self._holder(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared or recorded schema."""
        if not (source_store := self._holder(name)):
            raise FileNotFoundError(f"no table {name} at {self.root}")
        return source_store._scan(source_store._entry(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it doesn't exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else empty(self.spark, DECLARED_SCHEMAS[name])
        )

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table, pruning to the partitions for the keys in `keys_df` where possible."""
        entry = self._tables.get(name)
        if entry is None or entry["by"] not in keys_df.columns:
            return self.read_or_empty(name)
        return self._scan(entry, self._touched(entry, keys_df))

    def matching(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the table's rows whose key appears in `df`."""
        return self.read_near(name, df.select(*key)).join(
            df.select(*key).distinct(), list(key), "left_semi"
        )

    def unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key isn't in the table yet. Appending only these makes reruns idempotent."""
        return (
            df.join(self.read_near(name, df).select(*key), list(key), "left_anti")
            if self.has(name)
            else df
        )

    def location(self, name: str) -> str:
        """Return a table's Parquet folder, or a glob pattern of its folders, for catalogs and other tools."""
        if not (source_store := self._holder(name)):
            raise FileNotFoundError(f"no table {name} at {self.root}")
        folders = list(source_store._entry(name)["folders"].values())
        return source_store._folder.path(
            folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        )

    def stage(self, writes: Mapping[str, Write]) -> None:
        """Write tables concurrently. The writes are visible only to this instance until `commit`."""
        actions = {
            name: partial(self._write, name, write) for name, write in writes.items()
        }
        self._tables = self._tables | run_concurrently(self.spark, actions)

    def commit(self) -> None:
        """Commit all staged writes and the `notes` metadata as the next version."""
        version = self.version + 1
        seed = self._seed.root if self._seed else None
        self._folder.create_json(
            _version_file(version),
            {"seed": seed, "tables": self._tables, "notes": self.notes},
        )
        self.version = version

    def publish(self, writes: Mapping[str, Write]) -> None:
        """Write tables and commit them atomically."""
        self.stage(writes)
        self.commit()

    def replace(
        self, name: str, df: DataFrame, folders_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, commit it and read it back."""
        self.publish({name: Replace(df, folders_by)})
        return self.read(name)

    def _holder(self, name: str) -> Store | None:
        return self if self._entry(name) else self._seed and self._seed._holder(name)

    def _entry(self, name: str) -> dict | None:
        if name in self._tables:
            return self._tables[name]
        if name in DECLARED_SCHEMAS and self._folder.has(f"{name}.parquet"):
            return {
                "schema": DECLARED_SCHEMAS[name],
                "by": None,
                "partitions": 1,
                "folders": {"0": f"{name}.parquet"},
            }
        return None

    def _scan(
        self, entry: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = (
            entry["schema"]
            if isinstance(entry["schema"], str)
            else StructType.fromJson(entry["schema"])
        )
        labeled_folders = entry["folders"].items()
        folders = [
            folder
            for label, folder in labeled_folders
            if partitions is None or _partition_from_label(label) in partitions
        ]
        df = self.spark.read.schema(schema).parquet(*map(self._folder.path, folders))
        return df.select(*map(quote, schema.names)) if entry.get("folders_by") else df

    @staticmethod
    def _touched(entry: dict, df: DataFrame) -> set[str]:
        if entry["partitions"] == 1:
            return {"0"}
        partition_ids_df = df.selectExpr(
            _partition_expr(df, entry["by"], entry["partitions"])
        ).distinct()
        return {str(partition_id) for (partition_id,) in partition_ids_df.collect()}

    def _write(self, name: str, write: Write) -> dict:
        entry, df = self._tables.get(name), write.rows
        if isinstance(write, AppendLog):
            if entry is None and self.has(name):
                df = union_by_name([self.read(name), df])
            return _merge_table_entry(
                entry, self._write_partitions(name, df, None, 1, compression="zstd")
            )
        if isinstance(write, Replace) or not self.has(name):
            folders_by = write.folders_by if isinstance(write, Replace) else None
            return self._grown(
                name, self._write_partitions(name, df, write.by, 1, folders_by), {}
            )

        if isinstance(write, Append) and entry and entry["by"] == write.by:
            schema_df = self._scan(entry).filter("false")
            aligned_df = union_by_name([schema_df, df])
            below_folder_limit = (
                len(entry["folders"]) < FOLDERS_PER_PARTITION * entry["partitions"]
            )
            if below_folder_limit and aligned_df.dtypes == schema_df.dtypes:
                return _merge_table_entry(
                    entry,
                    self._write_partitions(
                        name, aligned_df, write.by, entry["partitions"]
                    ),
                )

        if entry and entry["partitions"] > 1:
            df = materialize(df)
        keys_df = df
        if isinstance(write, Upsert) and write.replacing is not None:
            keys_df = write.replacing
        if entry and entry["by"] == write.by:
            affected_partitions = self._touched(
                entry, keys_df.select(write.by).union(df.select(write.by))
            )
            existing_df = self._scan(entry, affected_partitions)
            partitions = entry["partitions"]
            unchanged_folders = {
                label: path
                for label, path in entry["folders"].items()
                if _partition_from_label(label) not in affected_partitions
            }
        else:
            existing_df = self.read(name)
            unchanged_folders = {}
            partitions = 1 + estimated_bytes(existing_df) // PARTITION_BYTES
        retained_df = (
            anti_join(existing_df, keys_df, write.key)
            if isinstance(write, Upsert)
            else existing_df
        )
        return self._grown(
            name,
            self._write_partitions(
                name, union_by_name([retained_df, df]), write.by, partitions
            ),
            unchanged_folders,
        )

    def _write_partitions(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        partitions: int,
        folders_by: str | None = None,
        compression: str | None = None,
    ) -> dict:
        path = f"{name}/part-{uuid4().hex}"
        if partitions == 1:
            write_parquet(df, self._folder.path(path), folders_by, compression)
            folders = {"0": path}
        else:
            partitioned_df = df.withColumn(
                "_part", expr(_partition_expr(df, by, partitions))
            )
            write_parquet(
                partitioned_df.hint("rebalance", "_part"),
                self._folder.path(path),
                "_part",
                compression,
            )
            partition_ids = (
                folder.rpartition("=")[2]
                for folder in self._folder.find(f"{path}/_part=*")
            )
            folders = {
                partition_id: f"{path}/_part={partition_id}"
                for partition_id in partition_ids
            } or {"none": path}
        partition_spec = {"by": by, "partitions": partitions, "folders_by": folders_by}
        return {"schema": df.schema.jsonValue(), **partition_spec, "folders": folders}

    def _grown(
        self, name: str, new_entry: dict, unchanged_folders: dict[str, str]
    ) -> dict:
        """Return the manifest entry after a write, repartitioning the table if its partitions have doubled in size."""
        entry = new_entry | {"folders": unchanged_folders | new_entry["folders"]}
        if entry["by"] and estimated_bytes(
            self._scan(new_entry)
        ) > 2 * PARTITION_BYTES * len(new_entry["folders"]):
            partitions = estimated_bytes(self._scan(entry)) // PARTITION_BYTES
            if partitions >= 2 * entry["partitions"]:
                return self._write_partitions(
                    name, self._scan(entry), entry["by"], partitions
                )
        return entry
