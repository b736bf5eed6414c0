"""Versioned tables that combine landed data with the changes committed by jobs.

Landed tables are immutable and stored in `data_dir` as `<name>.parquet`. A job writes plain
Parquet to a staging directory under `out_dir`, adds a manifest (`pointer.json`) listing each
table's directories, and renames the staging directory to the next commit. Changes to multiple
tables, such as trades, wallets and assets, are therefore atomic: readers and streams never see a
partial write, and nothing is overwritten or deleted. Only one job at a time may use an `out_dir`.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.operators.common.changes import align_to_schema, update_rows
from tickerloom.operators.common.keyed import (
    Keys,
    broadcast_if_small,
    as_key_list,
    lookup,
)
from tickerloom.schemas import TABLES, get_schema_ddl
from tickerloom.session import new_scratch_path, run_concurrently
from tickerloom.sources import folders, intake
from tickerloom.sources.files import COMPRESSION, literal, scan_parquet, scan_partitions
from tickerloom.sources.partitions import PARTITION_COLUMN, UNSORTED, Partitioning

log = logging.getLogger(__name__)

# Streams and recurring jobs may read the rows added to these tables by any past commit.
STREAMED_TABLES = (
    "trades",
    "cash_txns",
    "portfolios",
    "assets",
    "quote_board",
    "bank_statement",
    "bars",
)

_WRITE_KIND_COLUMN = "written_as"

RowFilter = Callable[[DataFrame], DataFrame]


class TableSnapshot(NamedTuple):
    """A table version: its partition directories and the number of ingested `loads` they include.

    If the directories contain superseded rows, `ranked_by` holds the key and rank column names
    used to deduplicate on read.
    """

    schema: str
    folders: Sequence[tuple[int, str]] = ()
    partitioning: Sequence = ()
    loads: int = 0
    ranked_by: Sequence[str] = ()


class TableWrite(NamedTuple):
    """A pending table write: the rows to write and which existing rows to retain."""

    rows: DataFrame
    keeps_older: bool = True
    key: Sequence[str] = ()
    removed: DataFrame | None = None
    ranked_by: Sequence[str] = ()
    staying: RowFilter | None = None


def replace(df: DataFrame, key: Keys = ()) -> TableWrite:
    """Build a full overwrite, partitioned by `key` if given. Files landing later are still added."""
    return TableWrite(df, keeps_older=False, key=as_key_list(key))


def append(df: DataFrame) -> TableWrite:
    """Build a write that appends `df` without rewriting existing data."""
    return TableWrite(df)


def upsert(
    df: DataFrame,
    key: Keys,
    removed: DataFrame | None = None,
    retain_filter: RowFilter | None = None,
) -> TableWrite:
    """Build a write that upserts `df` by `key` and deletes the keys in `removed`.

    The table is partitioned by the first key column, which must not be null, and only the
    affected partitions are rewritten. Their unchanged rows are found by an anti join on the key,
    unless the caller passes a `retain_filter` that selects exactly those rows more cheaply.
    """
    return TableWrite(df, key=as_key_list(key), removed=removed, staying=retain_filter)


def upsert_merge_on_read(df: DataFrame, key: str, rank_column: str) -> TableWrite:
    """Build an append-only upsert. Each row's rank must exceed the stored rank for its key.

    Readers see the highest-ranked row per key. The next `upsert` drops the superseded rows.
    """
    return TableWrite(df, ranked_by=(key, rank_column))


def delete(keys_df: DataFrame) -> TableWrite:
    """Build a write that deletes rows matching `keys_df`. On a child table, this cascades a delete."""
    return upsert(keys_df.limit(0), keys_df.columns, removed=keys_df)


class Warehouse:
    """Reads tables by name and commits changes to multiple tables atomically."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        """Open the warehouse. `out_dir` defaults to a new directory in `spark.checkpoint.dir`."""
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.version = 0
        self.reports: dict[str, dict] = {}
        self._tables: dict[str, TableSnapshot] = {}
        self._landed: dict[str, DataFrame] = {}
        self._loads: dict[str, list[str]] = {}
        self._publishing = threading.Lock()
        if out_dir is not None:
            # Paths stored in commits must resolve from any working directory.
            self.out_dir = folders.qualify_path(spark, str(out_dir))
            self._load_latest_commit()

    @cached_property
    def out_dir(self) -> str:
        """The warehouse's output directory."""
        return folders.qualify_path(self.spark, new_scratch_path(self.spark))

    def __getitem__(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._scan(name, self._table(name)).drop(PARTITION_COLUMN)

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in TABLES

    def rows_for(self, name: str, batch_df: DataFrame, keys: Keys) -> DataFrame:
        """Return the rows whose `keys` occur in `batch_df`, pruning partitions where possible."""
        snapshot = self._table(name)
        keys = as_key_list(keys)
        df = self._scan(name, snapshot)
        if (
            snapshot.partitioning
            and (spec := Partitioning(*snapshot.partitioning)).column in keys
        ):
            df = df.filter(
                col(PARTITION_COLUMN).isin(UNSORTED, *spec.touched_by(batch_df))
            )
        keys_df = batch_df.select(*keys).distinct()
        return lookup(df, keys_df, keys, "left_semi").select(
            *df.drop(PARTITION_COLUMN).columns
        )

    def stored_ranks(
        self, name: str, keys_df: DataFrame, rank_column: str
    ) -> DataFrame:
        """Return the highest stored rank per key in `keys_df`, reading only key and rank columns."""
        df = self._scan(name, self._table(name)._replace(ranked_by=()))
        matched = df.join(keys_df, keys_df.columns, "left_semi")
        return matched.groupBy(*keys_df.columns).agg(
            F.max(rank_column).alias(rank_column)
        )

    def append_count(self, name: str) -> int:
        """Count the commits that have appended to a table since it was last partitioned."""
        return sum(
            partition_id == UNSORTED for partition_id, _ in self._table(name).folders
        )

    def update(self, name: str, changes: DataFrame, key: Keys) -> TableWrite:
        """Build a write that updates rows matched on `key` with the columns in `changes`."""
        return upsert(update_rows(self.rows_for(name, changes, key), changes, key), key)

    def take_in(self, name: str) -> None:
        """Ingest a table's landed files, pinning this job's input. Rewrites do this automatically."""
        if name in TABLES and name not in self._loads:
            landed_path = self.landed_path(name)
            intake_dir = self._intake_path(name)
            self._loads[name] = intake.take_in(
                self.spark, landed_path, TABLES[name], intake_dir
            )

    def as_delivered(self, name: str) -> list[DataFrame]:
        """Read a variable-schema feed: landed rows in their own schema, then any written by jobs."""
        landed = self.spark.read.parquet(self.landed_path(name))
        return [
            landed,
            *[
                df.drop(PARTITION_COLUMN)
                for df in self._written_rows(self._table(name))
            ],
        ]

    def create_if_absent(self, schemas: Mapping[str, str]) -> None:
        """Commit an empty table for each name in `schemas` that does not exist yet."""
        if missing := {
            name: TableSnapshot(ddl)
            for name, ddl in schemas.items()
            if name not in self
        }:
            self._publish(self.new_folder("commits", "drafts"), missing, {})

    def landed_path(self, name: str) -> str:
        """Return the landing path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def added_pattern(self, name: str, version: int | None = None) -> str:
        """Return a glob for directories of rows added or updated in `version` (default: all)."""
        commit = "*" if version is None else f"{version:08d}"
        return f"{literal(self.out_dir)}/commits/{commit}/tables/{name}/{_WRITE_KIND_COLUMN}=added/{PARTITION_COLUMN}=*"

    def added_since(self, name: str, version: int) -> DataFrame:
        """Return the rows added to or updated in a table by commits after `version`."""
        patterns = (
            self.added_pattern(name, v + 1) for v in range(version, self.version)
        )
        paths = [
            path
            for pattern in patterns
            for path in folders.glob_paths(self.spark, pattern)
        ]
        return scan_parquet(self.spark, paths, self._table(name).schema)

    def new_folder(self, name: str, kind: str = "exports") -> str:
        """Return a new unique path under `out_dir`."""
        return f"{self.out_dir}/{kind}/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        writes: Mapping[str, TableWrite],
        reports: Mapping[str, DataFrame | dict] | None = None,
        pre_commit_hook: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Run the writes concurrently, then commit them atomically.

        `reports` are small dictionaries or single-row DataFrames of counts. They are logged, stored
        with the commit and exposed as `self.reports`. `pre_commit_hook` receives the staged rows by
        table name. If the hook or any write fails, the commit is aborted.
        """
        staging_dir, reports = self.new_folder("commits", "drafts"), dict(reports or {})
        results = run_concurrently(
            self.spark,
            *[
                partial(self._write, staging_dir, name, write)
                for name, write in writes.items()
            ],
            *[partial(_report_to_dict, report) for report in reports.values()],
        )
        snapshots = dict(zip(writes, results))

        def read_staged_rows(name: str) -> DataFrame:
            paths = [
                path
                for _, path in self._partitions(f"{staging_dir}/tables/{name}", "added")
            ]
            return scan_parquet(self.spark, paths, snapshots[name].schema)

        if pre_commit_hook:
            pre_commit_hook({name: read_staged_rows(name) for name in writes})
        self._publish(
            staging_dir, snapshots, dict(zip(reports, results[len(writes) :]))
        )

    def superseded_folders(self) -> list[str]:
        """List directories for cleanup that neither the latest commit nor incremental readers need."""
        referenced = {
            path for snapshot in self._tables.values() for _, path in snapshot.folders
        }
        for name in STREAMED_TABLES:
            referenced.update(folders.glob_paths(self.spark, self.added_pattern(name)))
        pattern = f"{literal(self.out_dir)}/{{commits,drafts/commits}}/*/tables/*/*/{PARTITION_COLUMN}=*"
        candidates = folders.glob_paths(self.spark, pattern)
        for name, snapshot in self._tables.items():
            candidates += intake.list_existing_loads(
                self.spark, self._intake_path(name), snapshot.loads
            )
        return [path for path in candidates if path not in referenced]

    def _table(self, name: str) -> TableSnapshot:
        if name not in self:
            raise KeyError(f"No job has written the table {name!r} yet.")
        return self._tables.get(name) or TableSnapshot(TABLES[name])

    def _scan(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        """Read a table with its partition column, using the landing path until first ingested."""
        if snapshot.loads:
            self.take_in(name)
        if name in self._loads or name not in TABLES:
            pending_loads = self._loads.get(name, [])[snapshot.loads :]
            landed = scan_parquet(self.spark, pending_loads, snapshot.schema)
        elif (landed := self._landed.get(name)) is None:
            landed = scan_parquet(self.spark, [self.landed_path(name)], TABLES[name])
            self._landed[name] = landed
        unpartitioned = landed.withColumn(PARTITION_COLUMN, lit(UNSORTED))
        df = reduce(DataFrame.union, self._written_rows(snapshot), unpartitioned)
        return (
            _drop_superseded_rows(df, *snapshot.ranked_by) if snapshot.ranked_by else df
        )

    def _written_rows(self, snapshot: TableSnapshot) -> list[DataFrame]:
        if not snapshot.folders:
            return []
        paths = [path for _, path in snapshot.folders]
        return [
            scan_partitions(self.spark, self.out_dir, paths, snapshot.schema).drop(
                _WRITE_KIND_COLUMN
            )
        ]

    def _write(self, staging_dir: str, name: str, write: TableWrite) -> TableSnapshot:
        """Stage a write and return the table's next snapshot."""
        table_dir = f"{staging_dir}/tables/{name}"
        if write.keeps_older and name in self:
            empty_df = scan_parquet(self.spark, [], self._table(name).schema)
            write = write._replace(rows=align_to_schema(write.rows, empty_df))
            snapshot = self._table(name)._replace(
                schema=get_schema_ddl(empty_df.union(write.rows))
            )
        else:
            self.take_in(name)
            snapshot = TableSnapshot(
                get_schema_ddl(write.rows), loads=len(self._loads.get(name, []))
            )
        if write.key:
            return self._upsert(name, snapshot, write, table_dir)
        path = f"{table_dir}/{_WRITE_KIND_COLUMN}=added/{PARTITION_COLUMN}={UNSORTED}"
        write.rows.write.parquet(path, compression=COMPRESSION)
        if write.ranked_by and (snapshot.folders or name in TABLES):
            snapshot = snapshot._replace(ranked_by=write.ranked_by)
        return snapshot._replace(folders=[*snapshot.folders, (UNSORTED, path)])

    def _upsert(
        self, name: str, snapshot: TableSnapshot, write: TableWrite, table_dir: str
    ) -> TableSnapshot:
        """Write the changes, then rewrite the rest of their partitions and any unpartitioned rows."""
        reuse_spec = (
            write.key[0] in snapshot.partitioning[:1] and not snapshot.ranked_by
        )
        new_spec = Partitioning.by(self.spark, write.key[0])
        spec = Partitioning(*snapshot.partitioning) if reuse_spec else new_spec

        changes = write.rows.withColumn(_WRITE_KIND_COLUMN, lit("added"))
        if write.removed is not None:
            removed = write.removed.withColumn(_WRITE_KIND_COLUMN, lit("removed"))
            changes = changes.unionByName(removed, allowMissingColumns=True)
        spec.write(changes, table_dir, _WRITE_KIND_COLUMN)
        if not (changed_partitions := self._partitions(table_dir, "{added,removed}")):
            return snapshot

        self.take_in(name)
        affected_ids = {
            UNSORTED,
            *[partition_id for partition_id, _ in changed_partitions],
        }
        unaffected = [
            entry
            for entry in snapshot.folders
            if reuse_spec and entry[0] not in affected_ids
        ]
        if name in TABLES or len(unaffected) < len(snapshot.folders):
            existing = self._scan(name, snapshot)
            existing = (
                existing.filter(col(PARTITION_COLUMN).isin(*affected_ids))
                if reuse_spec
                else existing
            )
            if write.staying:
                retained = write.staying(existing)
            else:
                staged = scan_parquet(
                    self.spark,
                    [path for _, path in changed_partitions],
                    snapshot.schema,
                )
                retained = existing.join(staged, list(write.key), "left_anti")
            spec.write(retained, f"{table_dir}/{_WRITE_KIND_COLUMN}=kept")
        partitions = [*unaffected, *self._partitions(table_dir, "{added,kept}")]
        return TableSnapshot(
            snapshot.schema, partitions, spec, len(self._loads.get(name, []))
        )

    def _partitions(self, table_dir: str, kind_glob: str) -> list[tuple[int, str]]:
        paths = folders.glob_paths(
            self.spark,
            f"{literal(table_dir)}/{_WRITE_KIND_COLUMN}={kind_glob}/{PARTITION_COLUMN}=*",
        )
        return [(int(path.rpartition("=")[2]), path) for path in paths]

    def _publish(
        self,
        staging_dir: str,
        changed: dict[str, TableSnapshot],
        reports: dict[str, dict],
    ) -> None:
        with self._publishing:
            commit_dir = self._commit_path(self.version + 1)
            snapshots = dict(self._tables)
            for name, snapshot in changed.items():
                partitions = [
                    (partition_id, path.replace(staging_dir, commit_dir))
                    for partition_id, path in snapshot.folders
                ]
                snapshots[name] = snapshot._replace(folders=partitions)
            table_metadata = {
                name: snapshot._asdict() for name, snapshot in snapshots.items()
            }
            manifest = {"tables": table_metadata, "reports": self.reports | reports}
            folders.create_text_atomically(
                self.spark,
                f"{staging_dir}/pointer.json",
                json.dumps(manifest, indent=2),
            )
            folders.publish(self.spark, staging_dir, commit_dir)
            self.version, self._tables, self.reports = (
                self.version + 1,
                snapshots,
                manifest["reports"],
            )
        log.info(
            "Committed %s to %s %s", ", ".join(changed), self.out_dir, reports or ""
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.out_dir}/commits/{version:08d}"

    def _intake_path(self, name: str) -> str:
        return f"{self.out_dir}/intake/{name}"

    def _load_latest_commit(self) -> None:
        self.version = folders.find_last_sequence_number(self.spark, self._commit_path)
        if self.version:
            path = f"{self._commit_path(self.version)}/pointer.json"
            manifest = json.loads(folders.read_text(self.spark, path))
            self.reports = manifest["reports"]
            self._tables = {
                name: TableSnapshot(**metadata)
                for name, metadata in manifest["tables"].items()
            }


def _drop_superseded_rows(df: DataFrame, key: str, rank_column: str) -> DataFrame:
    """Keep the highest-ranked rows per key.

    Superseded rows are identified from the key and rank columns alone, so full rows are not
    shuffled as long as the superseded set is small enough to broadcast.
    """
    max_rank = F.max(rank_column).over(Window.partitionBy(key)).alias("highest")
    superseded = df.select(key, rank_column, max_rank).filter(
        col(rank_column) < col("highest")
    )
    current = df.join(
        broadcast_if_small(superseded.drop("highest")), [key, rank_column], "left_anti"
    )
    return current.select(*df.columns)


def _report_to_dict(report: DataFrame | dict) -> dict:
    return report if isinstance(report, dict) else report.first().asDict()
