"""Versioned Parquet tables maintained by the jobs.

Each write goes to a new folder `<number>.<label>.<token>` and is committed once Spark adds the `_SUCCESS` marker.
Nothing is overwritten or renamed, so readers always see the last committed state, even on an object store. A write
whose label is already committed is skipped, which makes jobs idempotent.

A compaction is a regular write with a manifest of the earlier writes it replaces. Their labels remain committed
after their folders are deleted. Only one job at a time may write to a `KeyedTable` or compact any table.
"""

from __future__ import annotations

import json
import math
import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.sql import with_columns, literal
from shiftledger.operators.merge import lookup_existing, upsert
from shiftledger.schemas import Schema, to_ddl
from shiftledger.scratch import get_shuffle_partitions
from shiftledger.sources import files

# Label of the write that copies an `AppendTable`'s initial rows.
INITIAL_LABEL = "initial"
# When non-null, this column overrides `company_id` as the bucketing key.
OWNER_COLUMN = "owner_id"
SMALL_FILE_BYTES = 16 << 20

_COMPACTED = "compacted"
_MERGED_FILE_FACTOR = 8
_MANIFEST_FILE = "_stands_for.json"
_TENANT_HASH_EXPR = "int(pmod(xxhash64(company_id), 1024))"


class _Write(NamedTuple):
    """A write's folder name. For a compaction, `replaces` lists superseded writes and `keeps` their live partitions."""

    name: str
    replaces: Sequence[str] = ()
    keeps: Sequence[str] = ()

    def holds(self, label: str) -> bool:
        return any(_parse_label(name) == label for name in [self.name, *self.replaces])


@dataclass(frozen=True)
class Table(ABC):
    """Base class for tables stored as a folder of labelled writes.

    Attributes:
        initial: Seed rows. They are read in place until the first write copies them, and are
            ignored after that. Missing columns are filled with nulls.
        own_folders: The write folders created by this instance.
    """

    spark: SparkSession
    path: str
    schema: Schema
    initial: DataFrame | None = field(default=None, kw_only=True)
    own_folders: files.ManagedFolders = field(
        default_factory=files.ManagedFolders, kw_only=True, repr=False, compare=False
    )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""

    @abstractmethod
    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Merge small files, preserving all rows and labels. An immediate rerun is a no-op."""

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        names = sorted(
            name for write in self._writes() for name in [write.name, *write.replaces]
        )
        return [label for label in map(_parse_label, names) if label != _COMPACTED]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.holds(label) for write in self._writes())

    def superseded_folders(self, as_of: float = math.inf) -> list[str]:
        """List the table-relative folders not needed by readers that started at or after the Unix timestamp `as_of`."""
        writes = self._writes(as_of)
        if not writes:
            return []
        active_names = {write.name for write in writes}
        retained_parts = {part for write in writes for part in write.keeps}
        partly_retained_names = {posixpath.dirname(part) for part in retained_parts}
        superseded = []
        for name in takewhile(lambda name: name < writes[-1].name, self._names()):
            if name in partly_retained_names:
                superseded += [
                    part
                    for part in self._partitions_in(name)
                    if part not in retained_parts
                ]
            elif name not in active_names:
                superseded.append(name)
        return superseded

    def _names(self) -> list[str]:
        return [
            posixpath.basename(folder)
            for folder in files.glob(self.spark, f"{self.path}/[0-9]*.*.*")
        ]

    def _partitions_in(self, name: str) -> list[str]:
        return [
            f"{name}/{posixpath.basename(path)}"
            for path in files.glob(self.spark, f"{self.path}/{name}/part=*")
        ]

    def _writes(self, as_of: float = math.inf) -> list[_Write]:
        """Return the active committed writes, oldest first. Superseded writes are never opened."""
        writes, replaced_names = [], set()
        for name in reversed(self._names()):
            folder = f"{self.path}/{name}"
            if name not in replaced_names and files.exists_unmodified_since(
                self.spark, f"{folder}/_SUCCESS", as_of
            ):
                manifest = (
                    files.read_text(self.spark, f"{folder}/{_MANIFEST_FILE}")
                    if _parse_label(name) == _COMPACTED
                    else "{}"
                )
                writes.append(_Write(name, **json.loads(manifest)))
                replaced_names.update(writes[-1].replaces)
        return writes[::-1]

    def _new_folder(self, label: str) -> str:
        if not label.replace("-", "_").isidentifier() or label == _COMPACTED:
            raise ValueError(
                f"A label may hold only letters, digits, '-' and '_', and may not be {_COMPACTED!r}."
            )
        return self._numbered_folder(label)

    def _compaction_folder(
        self, writes: Iterable[_Write], keeps: Sequence[str] = ()
    ) -> str:
        folder = self._numbered_folder(_COMPACTED)
        replaced_names = sorted(
            name for write in writes for name in [write.name, *write.replaces]
        )
        files.write_text(
            self.spark,
            f"{folder}/{_MANIFEST_FILE}",
            json.dumps({"replaces": replaced_names, "keeps": keeps}),
        )
        return folder

    def _numbered_folder(self, label: str) -> str:
        last_version = max(
            (int(name.partition(".")[0]) for name in self._names()), default=0
        )
        return self.own_folders.new(self.path, f"{last_version + 1:08d}.{label}.")

    def _typed(self, df: DataFrame, *extra: str) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.schema.items()
            ),
            *extra,
        )

    def _scan(self, folders: Iterable[str], **extra: str) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(to_ddl({**self.schema, **extra})).parquet(*paths)

    def _starting_rows(self) -> DataFrame:
        if self.initial is None:
            return self._scan([])
        missing_columns = {
            name: f"CAST(NULL AS {self.schema[name]})"
            for name in self.schema.keys() - self.initial.columns
        }
        return with_columns(self.initial, **missing_columns).selectExpr(*self.schema)

    def _small_files(
        self, folders: Iterable[str], small_file_bytes: int
    ) -> dict[str, list[int]]:
        """Return the file sizes for each folder whose average file size is at most `small_file_bytes`."""
        folder_sizes = {
            folder: files.file_sizes(self.spark, f"{self.path}/{folder}/*.parquet")
            for folder in folders
        }
        return {
            folder: sizes
            for folder, sizes in folder_sizes.items()
            if sum(sizes) <= len(sizes) * small_file_bytes
        }


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table. Multiple threads may append concurrently.

    Attributes:
        by_tenant: Cluster the files by `company_id`, so that `read_near` can skip most of them.
    """

    by_tenant: bool = False
    _first_write: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`, unless a write with this label is already committed."""
        with self._first_write:
            if self.initial is not None and not self.labels():
                self._append(self._starting_rows(), INITIAL_LABEL)
        if not self.has(label):
            self._append(df, label)

    def read(self) -> DataFrame:
        names = [write.name for write in self._writes()]
        return self._scan(names) if names else self._starting_rows()

    def read_appended(self, label: str) -> DataFrame:
        """Read the rows appended by the write with this label."""
        names = [write.name for write in self._writes() if write.holds(label)]
        if _COMPACTED not in map(_parse_label, names):
            return self._scan(names)
        return (
            self._scan(names, _label="STRING")
            .filter(f"_label = {literal(label)}")
            .drop("_label")
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read all rows for the tenants in `df`. The result may include other tenants."""
        names = [write.name for write in self._writes()]
        if not (names and self.by_tenant):
            return self.read()
        stored_df = self._scan(names, _slot="INT")
        return stored_df.filter(
            stored_df["_slot"].isin(_collect_distinct(df, _TENANT_HASH_EXPR))
        ).drop("_slot")

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        writes = self._writes()
        sizes = self._small_files((write.name for write in writes), small_file_bytes)
        candidates = [write for write in writes if write.name in sizes]
        if len(candidates) > 1 or any(
            len(sizes[write.name]) > 1 and not write.replaces for write in candidates
        ):
            path_label_expr = (
                r"regexp_extract(_metadata.file_path, r'\.([^./]+)\.[^./]+/[^/]+$')"
            )
            df = self._scan((write.name for write in candidates), _label="STRING")
            df = self._typed(
                df, f"coalesce(_label, url_decode({path_label_expr})) AS _label"
            )
            n_files = 1 + sum(sum(sizes[write.name]) for write in candidates) // (
                _MERGED_FILE_FACTOR * small_file_bytes
            )
            compacted_df = (
                self._clustered(df, n_files) if self.by_tenant else df.coalesce(n_files)
            )
            _save(compacted_df, self._compaction_folder(candidates))

    def _append(self, df: DataFrame, label: str) -> None:
        df = self._typed(df)
        _save(self._clustered(df) if self.by_tenant else df, self._new_folder(label))

    def _clustered(self, df: DataFrame, n_files: int | None = None) -> DataFrame:
        range_args = (
            ["_slot", *self.schema]
            if n_files is None
            else [n_files, "_slot", *self.schema]
        )
        return (
            with_columns(df, _slot=_TENANT_HASH_EXPR)
            .repartitionByRange(*range_args)
            .sortWithinPartitions("_slot")
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with one current row per key, partitioned by month and by a hash bucket of `company_id`, if present.

    Updates are copy-on-write: they read only the affected tenants' buckets and rewrite only the affected partitions.
    Reads use the latest version of each partition. Large partitions are written and read by multiple tasks.

    Attributes:
        keys: The primary key columns. A key must always belong to the same tenant.
        date: SQL expression for the date that determines a row's month partition. The date may be null or change.
        buckets: Bucket count for a new table, by default one per shuffle partition. Fixed once the table is written.
    """

    keys: Sequence[str]
    date: str
    buckets: int | None = None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled `before` if that write exists."""
        parts = self._partitions(before)
        return self._starting_rows() if parts is None else self._scan(parts.values())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the buckets of the tenants in `df`, also pruning by month if `date` is a key column present in `df`."""
        parts = self._partitions()
        return (
            self._starting_rows()
            if parts is None
            else self._scan(self._near(df, parts))
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert `df`, which must be unique by key. It is evaluated several times, so it should be cheap to read."""
        self._rewrite(df, label, lambda stored_df: upsert(stored_df, df, self.keys))

    def delete(self, df: DataFrame, label: str) -> None:
        """Delete rows matching the keys in `df`, which must also include the table's tenant and date columns."""
        self._rewrite(
            df,
            label,
            lambda stored_df: stored_df.join(df, list(self.keys), "left_anti"),
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Delete `old_df` and upsert `new_df` in a single write."""
        changes_df = old_df.unionByName(new_df)
        deletes_df = changes_df.hint("merge")
        self._rewrite(
            changes_df,
            label,
            lambda stored_df: stored_df.join(
                deletes_df, list(self.keys), "left_anti"
            ).unionByName(new_df),
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the entire contents of the table with `df`."""
        if not self.has(label):
            parts = self._partitions() or {}
            self._write(df, self._new_folder(label), parts, replacing=parts)

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        writes = self._writes()
        parts = self._partitions() or {}
        uncompacted = [
            part for part in parts.values() if _parse_label(part) != _COMPACTED
        ]
        fragmented = [
            part
            for part, sizes in self._small_files(uncompacted, small_file_bytes).items()
            if len(sizes) > 1
        ]
        if len(writes) > 1 or fragmented:
            folder = self._compaction_folder(
                writes, keeps=sorted(set(parts.values()) - set(fragmented))
            )
            self._write(self._scan(fragmented), folder, parts, replacing=[])

    def _partitions(self, before: str | None = None) -> dict[str, str] | None:
        """Map each partition to its latest folder, or return None if the table has no committed writes yet."""
        writes = self._writes()
        if before and any(write.replaces and write.holds(before) for write in writes):
            raise LookupError(
                f"The state of {self.path} before {before} has been compacted away."
            )
        writes = list(
            takewhile(lambda write: _parse_label(write.name) != before, writes)
        )
        folders = [
            folder
            for write in writes
            for folder in [*write.keeps, *self._partitions_in(write.name)]
        ]
        return (
            {folder.rpartition("=")[2]: folder for folder in folders}
            if writes
            else None
        )

    def _bucket(self, parts: dict[str, str]) -> str:
        """Build the SQL expression for a row's bucket, e.g. `3of16`, reusing any existing partitions' bucket count."""
        n_buckets = next(
            (part.partition("_")[0].partition("of")[2] for part in parts), None
        )
        n_buckets = n_buckets or self.buckets or get_shuffle_partitions(self.spark)
        tenant_expr = (
            f"coalesce({OWNER_COLUMN}, company_id)"
            if OWNER_COLUMN in self.schema
            else "company_id"
        )
        return (
            f"pmod(xxhash64({tenant_expr}), {n_buckets}) || 'of{n_buckets}'"
            if "company_id" in self.schema
            else "'0of1'"
        )

    def _partition(self, parts: dict[str, str]) -> str:
        return f"{self._bucket(parts)} || '_' || coalesce(string(trunc({self.date}, 'MONTH')), 'undated')"

    def _near(self, df: DataFrame, parts: dict[str, str]) -> list[str]:
        if self.date in self.keys and self.date in df.columns:
            return [
                parts[part]
                for part in _collect_distinct(df, self._partition(parts))
                if part in parts
            ]
        buckets = _collect_distinct(df, self._bucket(parts))
        return [
            folder
            for part, folder in parts.items()
            if part.partition("_")[0] in buckets
        ]

    def _rewrite(
        self, df: DataFrame, label: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the target partitions of `df` and to the partitions that currently contain its keys."""
        if self.has(label):
            return
        parts = self._partitions()
        if parts is None:
            self._write(
                transform(self._starting_rows()),
                self._new_folder(label),
                {},
                replacing=[],
            )
            return
        if self.date not in self.keys:
            # A sort-merge join shuffles only keys and dates. A broadcast would collect every changed key on the driver.
            existing_df = lookup_existing(
                self._scan(self._near(df, parts)), df.hint("merge"), self.keys
            )
            df = df.unionByName(existing_df, allowMissingColumns=True)
        affected_parts = _collect_distinct(df, self._partition(parts)) & parts.keys()
        self._write(
            transform(self._scan(parts[part] for part in affected_parts)),
            self._new_folder(label),
            parts,
            affected_parts,
        )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        parts: dict[str, str],
        replacing: Iterable[str],
    ) -> None:
        # An emptied partition still needs a new folder, or readers would keep using its previous version.
        for part in replacing:
            files.make_folder(self.spark, f"{folder}/part={part}")
        _save(
            self._typed(df, f"{self._partition(parts)} AS part").hint(
                "rebalance", "part"
            ),
            folder,
            "part",
        )


def _parse_label(name: str) -> str:
    return name.split(".")[1]


def _collect_distinct(df: DataFrame, value: str) -> set:
    """Collect the distinct values of a low-cardinality SQL expression, such as a partition name."""
    return {result for (result,) in df.selectExpr(value).distinct().collect()}


def _save(df: DataFrame, folder: str, *partition_columns: str) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, "append", list(partition_columns) or None)
