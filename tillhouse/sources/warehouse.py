"""A warehouse that stores each table as a plain Parquet directory, using Spark's built-in writers.

Parquet has no ``UPDATE`` or ``MERGE``, so three strategies make writes safe to retry:

* Appends go to a named batch partition, which a retry overwrites.
* A rewrite stages its new rows (for a merge, only the changed ones) before overwriting the table.
  If the overwrite is interrupted, the next writer completes it from the staged rows.
  A table's initial write skips staging; until it completes, the table reads as empty.
* Tables with concurrent readers, such as dashboards, rotate between several copies.

Each table supports one writer at a time, and the file system must rename directories atomically.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id, xxhash64

from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.files import Folder
from tillhouse.sources.frames import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    in_partitions,
)
from tillhouse.sources.rotation import BUCKET, COPY, TableCopies
from tillhouse.sources.scratch import scratch_path

log = logging.getLogger(__name__)

BATCH_COLUMN = "load_batch"
FIRST_BATCH = "initial"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_NAME = re.compile(r"[\w+-][\w.+-]*", re.ASCII)

Partitions = Sequence[str | None]


class TableUnavailable(RuntimeError):
    """Raised when a table does not exist or has an incomplete rewrite."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout. ``required`` columns are non-nullable.

    A table with multiple ``copies`` is split into ``buckets`` by a hash of ``cluster_by`` instead
    of being partitioned by a column, and can be rewritten without affecting concurrent readers.
    """

    name: str
    columns: Columns
    required: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    copies: int = 1
    buckets: int = 1

    @property
    def bucket(self) -> Column:
        """The expression that computes a row's hash bucket."""
        key_hash = xxhash64(*self.cluster_by) if self.cluster_by else lit(0)
        return pmod(key_hash, lit(self.buckets)).alias(BUCKET)

    @property
    def stored_columns(self) -> Columns:
        """The read schema: the declared columns, plus the batch column if partitioned by it."""
        return (
            {**self.columns, BATCH_COLUMN: "string"}
            if BATCH_COLUMN in self.partition_by
            else self.columns
        )


@dataclass
class StagedWrite:
    """Rows staged for a table rewrite. If ``partitions`` is set, only those are replaced.

    Setting ``replaced`` makes the write an upsert: existing rows are retained unless their key is
    in ``replaced``, which must hold every staged key already in the table. Staged rows with
    duplicate keys are deduplicated by keeping the highest ``rank``.
    """

    table: Table
    path: str
    partitions: Partitions | None = None
    replaced: DataFrame | None = None
    rank: Sequence[str] = ()

    def add(self, df: DataFrame) -> DataFrame:
        """Stage more rows and read them back. The result is valid until the rewrite ends."""
        part_path = f"{self.path}/{uuid.uuid4().hex}"
        _enforce_schema(self.table, df).write.parquet(part_path)
        return _read_parquet(df.sparkSession, self.table, part_path)


@dataclass(frozen=True)
class _RecoveryMarker:
    """Recovery state for an interrupted overwrite.

    Recovery replays the rows staged in ``draft``, or truncates the table if ``draft`` is None.
    """

    draft: str | None = None
    partitions: Partitions | None = None
    by_range: bool = False
    merge_keys: Sequence[str] = ()
    rank: Sequence[str] = ()


def validate_path_component(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it needs escaping or allows path traversal."""
    if not _SAFE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits and _ . + -")
    return name


class Warehouse:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self._definitions: dict[str, Table] = {}
        self.root = self._folder.root
        if not self._folder.exists("_tables") and self._folder.has_match("*"):
            raise ValueError(
                f"{root} holds files but is no warehouse; choose an empty folder"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the directory containing the table's Parquet files."""
        return self._folder.path(validate_path_component(table.name))

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with its tables to share their lifecycle."""
        return self._folder.path(f"_streams/{validate_path_component(stream_name)}")

    def create(self, *tables: Table) -> None:
        """Register the definitions of missing tables, leaving existing tables unchanged."""
        for table in tables:
            if (existing := self._find(table)) is None:
                self._define(table, version=1)
            elif (existing.copies, existing.buckets) != (table.copies, table.buckets):
                raise ValueError(
                    f"{table.name} has another layout; adopt it into a new warehouse"
                )

    def definition(self, table: Table) -> Table:
        """Return the stored table definition, including any schema changes."""
        stored = self._find(table)
        if stored is None:
            raise TableUnavailable(f"{table.name} does not exist in {self.root}")
        return stored

    def alter(
        self, table: Table, add: Columns | None = None, relax: Iterable[str] = ()
    ) -> None:
        """Add nullable columns and relax NOT NULL constraints. Never drop or retype a column."""
        current = self.definition(table)
        added = {
            name: dtype
            for name, dtype in (add or {}).items()
            if name not in current.columns
        }
        relaxed = set(relax) & set(current.required)
        if added or relaxed:
            updated = dataclasses.replace(
                current,
                columns={**current.columns, **added},
                required=[name for name in current.required if name not in relaxed],
            )
            self._define(updated, version=len(self._versions(table)) + 1)

    def is_written(self, table: Table) -> bool:
        """Return whether the table has ever been written to."""
        if table.copies > 1:
            return self._rotation(table).edition.number > 0
        return self._folder.exists(table.name)

    def has_finished_write(self, table: Table) -> bool:
        """Return whether the initial write has completed. Until then, there is no data to lose."""
        return self.is_written(table) and all(
            marker.draft for marker in self._unfinished(table).values()
        )

    def origin(self, table: Table) -> str | None:
        """Return the source identifier recorded by the last write to a multi-copy table."""
        return self._rotation(table).edition.origin

    def has(self, name: str) -> bool:
        """Return whether a table with this name exists."""
        return self._find(Table(name, {})) is not None

    def batches(self, table: Table, within: str | None = None) -> list[str]:
        """List a table's batch names, optionally only ``within`` one top-level partition."""
        parent = table.name if within is None else self._partitions(table, [within])[0]
        names = (
            name.partition("=")[2]
            for name in self._folder.names(f"{parent}/{BATCH_COLUMN}=*")
        )
        return [name for name in names if name != _NULL_PARTITION]

    def batch_counts(self, table: Table) -> Counter[str]:
        """Count the batches in each non-null top-level partition."""
        batch_paths = self._folder.matches(
            f"{table.name}/{table.partition_by[0]}=[^_]*/{BATCH_COLUMN}=*"
        )
        return Counter(path.split("/")[1].partition("=")[2] for path in batch_paths)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, or only the given top-level ``partitions`` without listing the others.

        The DataFrame is valid until the underlying rows are next overwritten.
        """
        table = self.definition(table)
        pending_markers = self._unfinished(table).values()
        if any(marker.draft for marker in pending_markers):
            raise TableUnavailable(
                f"{table.name} is being rewritten; rerun the job if it stopped"
            )
        return self._read_files(table, [] if pending_markers else partitions)

    def read_named(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.read(Table(name, {}))

    def read_for_update(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a table as its writer, creating it if missing and recovering interrupted writes."""
        return self.read(self._open_for_writing(table), partitions)

    def define_view(self, name: str, query: str) -> None:
        """Persist a view unless it already exists. ``query`` references tables as ``{table}``."""
        if not self._folder.exists(
            path := f"_views/{validate_path_component(name)}.sql"
        ):
            self._folder.create_text(path, query)

    def read_view(self, name: str) -> DataFrame:
        """Evaluate a stored view against the current table contents."""
        query = self._folder.read_text(f"_views/{validate_path_component(name)}.sql")
        sources = {
            source: self.read_named(source) for source in re.findall(r"{(\w+)}", query)
        }
        return self.spark.sql(query, **sources)

    def keep_readable(self, table: Table) -> None:
        """Write an empty file if the table has none, so that other tools can infer its schema."""
        table = self.definition(table)
        if not self._folder.has_match(f"{table.name}/{{part-*,*=*}}"):
            partition_dirs = [
                f"{column}={_NULL_PARTITION}" for column in table.partition_by
            ]
            self._write_no_rows(table, "/".join([table.name, *partition_dirs]))

    def sql_source(self, table: Table) -> str:
        """Return a ``FROM`` clause source that relists the table's files each time it is queried."""
        self.keep_readable(table)
        return f"parquet.`{self.path(table)}`"

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. For idempotency, the caller must exclude rows already in the table."""
        self._write(self._open_for_writing(table), df, "append")

    def write_batch(
        self, table: Table, df: DataFrame, batch_name: str | None = None
    ) -> None:
        """Write rows as a named batch, overwriting any earlier attempt at the same batch.

        Without ``batch_name``, rows keep the batch name from their source table.
        """
        table = self._open_for_writing(table)
        if batch_name is not None:
            df = df.withColumn(BATCH_COLUMN, lit(validate_path_component(batch_name)))
            if table.partition_by[0] == BATCH_COLUMN:
                self._empty_partitions(table, [batch_name])
        self._write(table, df, "overwrite", dynamic=True)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        by_range: bool = False,
        buckets: Partitions | None = None,
        origin: str | None = None,
    ) -> None:
        """Overwrite the table. ``df`` may read from it; if ``df`` fails, the table is unchanged.

        With ``by_range``, files cover disjoint ranges of the clustering columns, at the cost
        of a sampling pass over ``df``. Otherwise each file is sorted by those columns. Multi-copy
        tables support replacing only selected ``buckets``, and record the ``origin``.
        """
        # Check first: opening recovers an interrupted initial write as an empty table, which
        # would count as written.
        needs_staging = table.copies == 1 and self.has_finished_write(table)
        table = self._open_for_writing(table)
        if table.copies > 1:
            self._rotate(
                table, df, buckets or list(map(str, range(table.buckets))), origin
            )
        elif needs_staging:
            with self.rewriting(table, by_range=by_range) as staged:
                staged.add(df)
        else:
            with self._noted(
                f"_rewrites/{table.name}", dataclasses.asdict(_RecoveryMarker())
            ):
                self._overwrite(table, df, by_range=by_range)

    def replace_where(
        self, table: Table, column: str, values: Partitions, df: DataFrame
    ) -> None:
        """Replace the rows whose ``column`` is in ``values`` with ``df``.

        If ``column`` is the top-level partition column, only the matching partitions are rewritten.
        """
        table = self._open_for_writing(table)
        if not values:
            return
        if not self.is_written(table):
            self.replace(table, df)
        elif column in table.partition_by[:1]:
            with self.rewriting(table) as staged:
                staged.partitions = values
                staged.add(df)
        else:
            retained_df = self.read(table).filter(~in_partitions(column, values))
            self.replace(
                table, retained_df.union(conform_to_schema(df, table.stored_columns))
            )

    @contextmanager
    def rewriting(
        self, table: Table, *, by_range: bool = False
    ) -> Iterator[StagedWrite]:
        """Yield a staged write and commit it to the table if the block succeeds."""
        table = self._open_for_writing(table)
        root_folder = Folder(self.spark, self.root)
        staging_dir = root_folder.new_subfolder(f"_rewrites/{table.name}/draft-")
        staged = StagedWrite(table, root_folder.path(staging_dir))
        try:
            yield staged
        except Exception:
            root_folder.remove_new_subfolders()
            raise
        merge_keys = () if staged.replaced is None else staged.replaced.columns
        marker = _RecoveryMarker(
            staging_dir, staged.partitions, by_range, merge_keys, staged.rank
        )
        with self._noted(f"_rewrites/{table.name}", dataclasses.asdict(marker)):
            self._carry_out(table, marker, staged.replaced)
        root_folder.remove_new_subfolders()

    def mark(self, topic: str, name: str) -> None:
        """Persist a completion marker for the work item ``name`` under ``topic``."""
        marker = f"_progress/{validate_path_component(topic)}/{validate_path_component(name)}.done"
        if not self._folder.exists(marker):
            self._folder.create_text(marker, "")

    def marks(self, topic: str) -> set[str]:
        """Return the names of the completed work items under ``topic``."""
        names = self._folder.names(f"_progress/{validate_path_component(topic)}/*.done")
        return {name.removesuffix(".done") for name in names}

    @contextmanager
    def owing(self, topic: str, items: Iterable) -> Iterator[set]:
        """Record ``items`` as pending and yield them with any left over from interrupted runs.

        All yielded items are considered complete if the block succeeds.
        """
        parent = f"_owed/{validate_path_component(topic)}"
        items = list(items)
        pending_markers = self._open_notes(parent)
        with self._noted(parent, items):
            yield set(items).union(*pending_markers.values())
        for folder in pending_markers:
            self._folder.create_text(f"{folder}/finished", "")

    def seal(self, table: Table) -> None:
        """Mark the table as sealed to detect later changes. The next write invalidates the mark."""
        if len(events := self.marks(f"seals-{table.name}")) % 2 == 0:
            self.mark(f"seals-{table.name}", f"{len(events)}-sealed")

    def is_sealed(self, table: Table) -> bool:
        """Return whether the table was sealed and has not been written to since."""
        return len(self.marks(f"seals-{table.name}")) % 2 == 1

    def _break_seal(self, table: Table) -> None:
        if len(events := self.marks(f"seals-{table.name}")) % 2 == 1:
            self.mark(f"seals-{table.name}", f"{len(events)}-broken")

    def _rotation(self, table: Table) -> TableCopies:
        return TableCopies(
            self._folder, validate_path_component(table.name), table.copies
        )

    def _rotate(
        self, table: Table, df: DataFrame, buckets: Partitions, origin: str | None
    ) -> None:
        partition_columns = {BUCKET: "int", COPY: "int"}
        physical_table = dataclasses.replace(
            table,
            columns={**table.columns, **partition_columns},
            required=[*table.required, COPY],
            partition_by=list(partition_columns),
        )
        with self._rotation(table).next_edition(buckets, origin) as target_copies:
            copy_expr = expr(
                f"map({', '.join(f'{b}L, {c}' for b, c in target_copies.items())})[{BUCKET}]"
            )
            bucketed_df = df.withColumn(BUCKET, table.bucket).withColumn(
                COPY, copy_expr
            )
            self._write(physical_table, bucketed_df, "overwrite", dynamic=True)

    def _read_files(self, table: Table, partitions: Partitions | None) -> DataFrame:
        if table.copies > 1:
            folders = self._rotation(table).current(partitions)
        else:
            requested = (
                [table.name]
                if partitions is None
                else self._partitions(table, partitions)
            )
            folders = filter(self._folder.exists, requested)
        if not (paths := list(map(self._folder.path, folders))):
            return create_empty_df(self.spark, table.stored_columns)
        return _read_parquet(self.spark, table, *paths, basePath=self.path(table))

    def _versions(self, table: Table) -> list[str]:
        return self._folder.names(
            f"_tables/{validate_path_component(table.name)}@*.json"
        )

    def _find(self, table: Table) -> Table | None:
        if table.name not in self._definitions and (versions := self._versions(table)):
            metadata = json.loads(self._folder.read_text(f"_tables/{versions[-1]}"))
            self._definitions[table.name] = Table(**metadata)
        return self._definitions.get(table.name)

    def _define(self, table: Table, version: int) -> None:
        text = json.dumps(dataclasses.asdict(table), indent=2)
        self._folder.create_text(f"_tables/{table.name}@{version:06d}.json", text)
        self._definitions[table.name] = table

    def _open_for_writing(self, table: Table) -> Table:
        self.create(table)
        table = self.definition(table)
        for folder, marker in self._unfinished(table).items():
            log.warning("recovering from a stopped write of %s", table.name)
            self._carry_out(table, marker)
            self._folder.create_text(f"{folder}/finished", "")
        return table

    @contextmanager
    def _noted(self, parent: str, marker: dict | list) -> Iterator[None]:
        """Write a recovery marker before the block and remove it only if the block succeeds."""
        root_folder = Folder(self.spark, self.root)
        root_folder.create_text(
            f"{root_folder.new_subfolder(f'{parent}/note-')}/note.json",
            json.dumps(marker),
        )
        yield
        root_folder.remove_new_subfolders()

    def _open_notes(self, parent: str) -> dict:
        files = set(self._folder.matches(f"{parent}/note-*/{{finished,note.json}}"))
        folders = (
            path.removesuffix("/note.json") for path in files if path.endswith(".json")
        )
        return {
            folder: json.loads(self._folder.read_text(f"{folder}/note.json"))
            for folder in folders
            if f"{folder}/finished" not in files
        }

    def _unfinished(self, table: Table) -> dict[str, _RecoveryMarker]:
        markers = self._open_notes(f"_rewrites/{table.name}")
        return {folder: _RecoveryMarker(**marker) for folder, marker in markers.items()}

    def _carry_out(
        self,
        table: Table,
        marker: _RecoveryMarker,
        replaced_keys: DataFrame | None = None,
    ) -> None:
        if marker.draft is None:
            df = create_empty_df(self.spark, table.stored_columns)
        else:
            path = self._folder.path(marker.draft)
            df = _read_parquet(self.spark, table, path, recursiveFileLookup="true")
        if keys := marker.merge_keys:
            if replaced_keys is None:
                # After an interruption, some partitions may already contain the staged rows.
                self._finish_commit(table)
                replaced_keys = df.select(*keys)
            existing_df = self._read_files(table, marker.partitions)
            retained_df = lookup_join(existing_df, replaced_keys, keys, "left_anti")
            df = retained_df.unionByName(
                latest_per_key(df, keys, marker.rank) if marker.rank else df
            )
        self._overwrite(table, df, marker.partitions, marker.by_range)

    def _finish_commit(self, table: Table) -> None:
        """Restore missing partitions from Spark's staging directory.

        Spark deletes a partition before moving its replacement in, and may fail in between.
        """
        for staged_path in self._folder.matches(f"{table.name}/.spark-staging-*/*=*"):
            if not self._folder.exists(
                target_path := f"{table.name}/{staged_path.rpartition('/')[2]}"
            ):
                self._folder.put_in_place(staged_path, target_path)

    def _overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Partitions | None = None,
        by_range: bool = False,
    ) -> None:
        if partitions is None:
            self._write(table, df, "overwrite", by_range=by_range)
            self.keep_readable(table)
        elif len(table.partition_by) > 1:
            for value in partitions:
                self._write(table, df, "overwrite", outer=[value])
        elif partitions:
            # Dynamic overwrite skips partitions with no incoming rows, so truncate them explicitly.
            folders = {
                self._partitions(table, [value])[0]: value for value in partitions
            }
            file_glob = f"{table.name}/{{{','.join(f.partition('/')[2] for f in folders)}}}/part-*"
            old_files = set(self._folder.matches(file_glob))
            self._write(table, df, "overwrite", dynamic=True, by_range=by_range)
            stale_folders = {
                path.rpartition("/")[0]
                for path in old_files & set(self._folder.matches(file_glob))
            }
            self._empty_partitions(table, [folders[folder] for folder in stale_folders])

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        dynamic: bool = False,
        by_range: bool = False,
        outer: Partitions = (),
    ) -> None:
        """Write to the table, or only to the single top-level partition given in ``outer``."""
        self._break_seal(table)
        df = _enforce_schema(table, df)
        folder = table.name
        partition_columns = list(table.partition_by)
        df = _repartition_for_write(table, df, by_range)
        if outer:
            column, [folder] = partition_columns.pop(0), self._partitions(table, outer)
            df = df.filter(in_partitions(column, outer)).drop(column)
        df.write.option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        ).parquet(
            self._folder.path(folder),
            mode=mode,
            partitionBy=partition_columns or None,
            compression="snappy",
        )

    def _empty_partitions(self, table: Table, values: Partitions) -> None:
        for partition in self._partitions(table, values):
            if self._folder.exists(partition):
                self._write_no_rows(table, partition)

    def _write_no_rows(self, table: Table, relative_path: str) -> None:
        empty_df = create_empty_df(self.spark, table.stored_columns).drop(
            *table.partition_by
        )
        empty_df.write.parquet(self._folder.path(relative_path), mode="overwrite")

    @staticmethod
    def _partitions(table: Table, values: Partitions) -> list[str]:
        names = {
            _NULL_PARTITION if value is None else validate_path_component(value)
            for value in values
        }
        return [
            f"{table.name}/{table.partition_by[0]}={name}" for name in sorted(names)
        ]


def _read_parquet(
    spark: SparkSession, table: Table, *paths: str, **options: str
) -> DataFrame:
    df = (
        spark.read.schema(to_ddl(table.stored_columns))
        .options(**options)
        .parquet(*paths)
    )
    return df.selectExpr(*(f"`{name}`" for name in table.stored_columns))


def _enforce_schema(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table schema. A null in a required column fails the write."""
    if BATCH_COLUMN in table.partition_by and BATCH_COLUMN not in df.columns:
        df = df.withColumn(BATCH_COLUMN, lit(FIRST_BATCH))
    df = conform_to_schema(df, table.stored_columns)
    null_checks = {
        name: expr(
            f"coalesce(`{name}`, raise_error('{table.name}.{name} is required'))"
        )
        for name in table.required
    }
    return df.withColumns(null_checks) if null_checks else df


def _repartition_for_write(table: Table, df: DataFrame, by_range: bool) -> DataFrame:
    """Balance and sort a clustered table's rows, splitting large partitions across tasks."""
    if not table.cluster_by:
        return df
    sort_columns = [*table.partition_by, *table.cluster_by]
    if by_range:
        # Salt with the input partition ID to spread rows that have identical sort keys.
        salted_df = df.withColumn("_task", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(*sort_columns, "_task").drop(
            "_task"
        )
    else:
        repartitioned_df = df.hint("rebalance", *table.partition_by)
    return repartitioned_df.sortWithinPartitions(*sort_columns)
