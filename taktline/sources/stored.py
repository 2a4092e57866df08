"""Versioned, merge-on-read Parquet tables with atomic overwrite, append and upsert.

Each write stores only its own rows in a new folder, which is committed once Spark writes its ``_SUCCESS`` marker.
Reads apply later folders on top of the latest full snapshot. To limit the folder count, every ``merge_after`` folders
in a tier are compacted into one folder in the next tier, so a row is rewritten once per tier rather than once per
batch. Compaction changes neither the data nor the version. Folders are never overwritten or deleted. A table supports
only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from taktline import folders
from taktline.functions.clock import calendar_day
from taktline.plans.lookup import LookupTable, broadcast_bytes
from taktline.plans.screen import split_by_bloom_filter
from taktline.plans.slices import exceeds_shuffle_capacity, get_num_partitions
from taktline.schema import Schema, to_ddl
from taktline.sources.tables import create_small_df

_log = logging.getLogger(__name__)

_FULL, _APPEND, _EDITS = "full", "append", "edits"

# Group folders by version range so that a lookup doesn't have to list the table's entire history.
_VERSIONS_PER_SHELF = 256

# An edit is a tombstone for its key's rows in earlier versions (_hides), an insert (_adds), or both.
_EDIT_MARKS: Schema = {"_hides": "boolean", "_adds": "boolean", "_made_in": "bigint"}

# In a day-partitioned table, an edit also records the machine and day of the row it replaces.
_FORMER: Schema = {"former": "struct<machine_id: string, day: date>"}

# Edits up to this total file size are broadcast without a further size check.
_SMALL_EDITS_BYTES = 4 * 2**20

# Approximate bytes per edit on disk (to estimate the edit count without a scan) and per broadcast key.
_BYTES_PER_EDIT = 24
_BYTES_PER_KEY = 16

Scope = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Folder:
    """A data folder covering versions ``first`` to ``number``. Jobs write tier 0; compaction writes higher tiers."""

    number: int
    first: int
    kind: str
    tier: int = 0
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    @classmethod
    def named(cls, name: str) -> "_Folder":
        version, first_version, kind, tier, attempt = name.removeprefix(
            "version="
        ).split("-")
        return cls(int(version), int(first_version), kind, int(tier), attempt)

    @property
    def name(self) -> str:
        return f"version={self.number:012d}-{self.first}-{self.kind}-{self.tier}-{self.attempt}"


def _version_group_dir(version: int) -> str:
    return f"shelf={version // _VERSIONS_PER_SHELF:010d}"


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, upserted on non-null ``keys``. Keys are unique unless ``grouped`` is set.

    If ``daily_by`` names a timestamp column, the table is partitioned by a derived ``day`` column and sorted
    by machine and timestamp. ``initial`` uses existing data as version 0 without copying it.

    Write methods take a target ``version`` and are no-ops if the table has already reached it. Retries are
    therefore idempotent for jobs that derive the version from their step number.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str] = ()
    grouped: bool = False
    daily_by: str | None = None
    initial: DataFrame | None = None
    merge_after: int = 8
    parquet_options: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none yet."""
        return self._newest(None)

    def read(self, version: int | None = None, scope: Scope = _all_rows) -> DataFrame:
        """Read the table as of ``version`` (default: latest). ``scope`` filters rows before edits are applied."""
        active_folders = self._live(version)
        use_initial = self.initial is not None and not any(
            folder.kind == _FULL for folder in active_folders
        )
        return self._current(
            active_folders, scope, self._fit(self.initial) if use_initial else None
        ).drop("_made_in")

    def replaced_since(self, version: int) -> bool:
        """Return whether changes after ``version`` are unavailable due to an overwrite or deleted folders."""
        return self._batches(version) is None

    def changes_since(self, version: int) -> DataFrame:
        """Return every row or tombstone written after ``version``, including those since superseded.

        Each record has its version in ``_made_in`` and, in a day-partitioned table, its ``former`` machine and day.
        """
        batches = self._batches(version)
        if batches is None:
            raise LookupError(
                f"The changes to {self.path} after version {version} are not known"
            )
        edits_df = self._scan_edits(batches).drop("_hides", "_adds")
        return edits_df.unionByName(self._scan_plain(batches), allowMissingColumns=True)

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the distinct keys written or deleted after ``version``."""
        return self.changes_since(version).select(*self.keys).distinct()

    def gone_since(self, version: int) -> DataFrame:
        """Return the rows in ``version`` that have since been replaced or deleted."""
        batches = self._batches(version)
        if batches is None:
            return self.read(version).exceptAll(self.read())
        edited_keys = LookupTable(
            self._scan_edits(batches).select(*self.keys).distinct(), *self.keys
        )
        return self.read(version, lambda rows: edited_keys.join(rows, "semi"))

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after ``version``."""
        batches = self._batches(version)
        return (
            self.read().exceptAll(self.read(version))
            if batches is None
            else self._current(batches).drop("_made_in")
        )

    def with_former(self, rows: DataFrame) -> DataFrame:
        """Add a ``former`` column with each key's machine and day in this day-partitioned table (null if new)."""
        existing_df = self.read(
            scope=lambda df: df.join(rows.select(*self.keys), list(self.keys), "semi")
        )
        former_df = existing_df.select(
            *self.keys, struct("machine_id", "day").alias("former")
        )
        return rows.join(former_df, list(self.keys), "left")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._add(self._fit(rows), _FULL, version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Their keys must never have existed in the table."""
        self._add(self._fit(rows), _APPEND, version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Insert or replace one row per key. Rows matching ``delete_if`` delete their key instead.

        Day-partitioned tables look up each key's ``former`` machine and day unless ``rows`` already has that column.
        """
        if self.daily_by and "former" not in rows.columns:
            rows = self.with_former(rows)
        adds = True if delete_if is None else ~delete_if.eqNullSafe(True)
        self._add(self._as_edits(rows, hides=True, adds=adds), _EDITS, version)

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Replace all rows for the keys in ``groups`` with ``rows``. Keys with no replacement rows are deleted."""
        edits_df = self._as_edits(groups, hides=True, adds=False).unionByName(
            self._as_edits(rows, hides=False, adds=True)
        )
        self._add(edits_df, _EDITS, version)

    def compact(self) -> None:
        """Compact the latest version into one folder for faster reads. The data and version are unchanged."""
        active_folders = self._live()
        if active_folders and active_folders[-1].kind != _FULL:
            self._write(
                self.read(),
                _Folder(
                    active_folders[-1].number, 0, _FULL, active_folders[-1].tier + 1
                ),
            )

    def superseded(self) -> list[str]:
        """List folders the latest version doesn't need, including failed writes, for a retention job to delete."""
        active = self._live()
        unused = (
            folder for folder in self._listed("version=*") if folder not in active
        )
        return sorted(
            self._path(folder)
            for folder in unused
            if active and folder.number <= active[-1].number
        )

    def _columns(self) -> dict[str, str]:
        return {**self.schema, **({"day": "date"} if self.daily_by else {})}

    def _edit_columns(self) -> dict[str, str]:
        return {**self._columns(), **_EDIT_MARKS, **(_FORMER if self.daily_by else {})}

    def _fit(self, rows: DataFrame, schema: Schema | None = None) -> DataFrame:
        """Select and cast columns to match ``schema`` (default: the table's), filling missing columns with null."""
        if self.daily_by in rows.columns:
            rows = rows.withColumn("day", calendar_day(self.daily_by))
        input_columns, schema = set(rows.columns), schema or self._columns()
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL" for name in schema
        }
        return rows.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in schema.items()
            )
        )

    def _as_edits(self, rows: DataFrame, hides: bool, adds: Column | bool) -> DataFrame:
        return self._fit(
            rows.withColumns({"_hides": lit(hides), "_adds": lit(adds)}),
            self._edit_columns(),
        )

    def _path(self, folder: _Folder) -> str:
        return folders.join(self.path, _version_group_dir(folder.number), folder.name)

    def _listed(self, pattern: str) -> Iterator[_Folder]:
        """Yield folders matching ``pattern``, newest first."""
        for group_dir in folders.iter_child_names(self.spark, self.path, "shelf=*"):
            yield from map(
                _Folder.named,
                folders.iter_child_names(
                    self.spark, folders.join(self.path, group_dir), pattern
                ),
            )

    def _newest(self, max_version: int | None) -> int | None:
        versions = (folder.number for folder in self._listed("version=*/_SUCCESS"))
        return next(
            (v for v in versions if max_version is None or v <= max_version),
            None if self.initial is None else 0,
        )

    def _ending_at(self, version: int) -> list[_Folder]:
        """Return the committed folders ending at ``version``, in ascending tier order."""
        group_path = folders.join(self.path, _version_group_dir(version))
        names = folders.iter_child_names(
            self.spark, group_path, f"version={version:012d}-*/_SUCCESS"
        )
        return sorted(map(_Folder.named, names), key=lambda folder: folder.tier)

    def _live(self, max_version: int | None = None) -> list[_Folder]:
        """Return the minimal set of folders needed to read a version, oldest first."""
        active_folders = []
        version = self._newest(max_version)
        while version is not None and version >= (0 if self.initial is None else 1):
            if not (candidates := self._ending_at(version)):
                raise FileNotFoundError(
                    f"Version {version} of {self.path} has been removed"
                )
            active_folders.append(candidates[-1])
            version = candidates[-1].first - 1
        return active_folders[::-1]

    def _batches(self, since: int) -> list[_Folder] | None:
        """Return the tier-0 folders after version ``since``, or ``None`` if any is missing or is a full snapshot."""
        batches, version = [], self.version()
        while version is not None and version > since:
            candidates = self._ending_at(version)
            if not candidates or candidates[0].tier or candidates[0].kind == _FULL:
                return None
            batches.append(candidates[0])
            version = candidates[0].first - 1
        return batches

    def _scan_plain(self, source_folders: Sequence[_Folder]) -> DataFrame:
        paths = [
            self._path(folder) for folder in source_folders if folder.kind != _EDITS
        ]
        if not paths:
            return create_small_df(self.spark, self._columns())
        reader = self.spark.read.schema(to_ddl(self._columns())).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self._columns())

    def _scan_edits(self, source_folders: Sequence[_Folder]) -> DataFrame:
        paths = [
            self._path(folder) for folder in source_folders if folder.kind == _EDITS
        ]
        if not paths:
            return create_small_df(self.spark, self._edit_columns())
        return self.spark.read.schema(to_ddl(self._edit_columns())).parquet(*paths)

    def _current(
        self,
        source_folders: Sequence[_Folder],
        scope: Scope = _all_rows,
        base_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read ``source_folders`` on top of an optional ``base_df``, dropping rows replaced or deleted by edits."""
        edit_folders = [folder for folder in source_folders if folder.kind == _EDITS]
        rows = self._scan_plain(source_folders) if base_df is None else base_df
        if base_df is not None and len(edit_folders) < len(source_folders):
            rows = rows.unionByName(self._scan_plain(source_folders))
        rows = rows.withColumn("_made_in", lit(-1))
        columns = [*self._columns(), "_made_in"]
        if not edit_folders:
            return scope(rows).select(*columns)
        edits_df = self._scan_edits(edit_folders)
        edit_bytes = sum(
            folders.size(self.spark, self._path(folder)) for folder in edit_folders
        )
        inserts_df = edits_df.filter("_adds").select(*columns)
        tombstones_df = edits_df.filter("_hides")
        estimated_edits = edit_bytes // _BYTES_PER_EDIT
        has_bigint_key = [self._columns()[key] for key in self.keys] == ["bigint"]
        can_broadcast = edit_bytes <= _SMALL_EDITS_BYTES or (
            has_bigint_key
            and estimated_edits * _BYTES_PER_KEY <= broadcast_bytes(self.spark)
        )
        if can_broadcast or not has_bigint_key:
            return self._unhidden(
                scope(rows.unionByName(inserts_df)), tombstones_df, can_broadcast
            ).select(*columns)
        # The edits are too large to broadcast but small relative to the table, so shuffle only Bloom filter matches.
        candidates_df, unaffected_df = split_by_bloom_filter(
            rows, tombstones_df, self.keys, estimated_edits
        )
        merged_df = self._unhidden(
            scope(candidates_df.unionByName(inserts_df)), tombstones_df, can_broadcast
        )
        return scope(unaffected_df).unionByName(merged_df).select(*columns)

    def _unhidden(
        self, rows: DataFrame, tombstones_df: DataFrame, can_broadcast: bool
    ) -> DataFrame:
        is_superseded = col("_made_in") < col("_hidden_in")
        if self.grouped and not can_broadcast:
            latest_tombstones = LookupTable(
                tombstones_df.groupBy(*self.keys).agg(
                    F.max("_made_in").alias("_hidden_in")
                ),
                *self.keys,
            )
            return latest_tombstones.join(rows, "left").filter(
                ~is_superseded.eqNullSafe(True)
            )
        tombstones_df = tombstones_df.selectExpr(
            *(f"`{key}` AS `_{key}`" for key in self.keys), "_made_in AS _hidden_in"
        )
        key_conditions = [col(key) == col(f"_{key}") for key in self.keys]
        return rows.join(
            broadcast(tombstones_df) if can_broadcast else tombstones_df,
            [*key_conditions, is_superseded],
            "anti",
        )

    def _add(self, rows: DataFrame, kind: str, requested_version: int | None) -> None:
        current_version = self.version()
        next_version = 0 if current_version is None else current_version + 1
        version = next_version if requested_version is None else requested_version
        if version < next_version:
            return
        if kind == _EDITS:
            rows = rows.withColumn("_made_in", lit(version).cast("bigint"))
        self._write(rows, _Folder(version, 0 if kind == _FULL else next_version, kind))
        while kind != _FULL and (folders_to_merge := self._due_for_merging()):
            self._merge(folders_to_merge)

    def _due_for_merging(self) -> list[_Folder]:
        candidates = [folder for folder in self._live() if folder.kind != _FULL][
            -self.merge_after :
        ]
        return (
            candidates
            if len(candidates) == self.merge_after > 1
            and candidates[0].tier <= candidates[-1].tier
            else []
        )

    def _merge(self, source_folders: Sequence[_Folder]) -> None:
        kind = _APPEND
        rows = self._scan_plain(source_folders)
        if any(folder.kind == _EDITS for folder in source_folders):
            tombstones_by_key = (
                self._scan_edits(source_folders).filter("_hides").groupBy(*self.keys)
            )
            tombstones_df = tombstones_by_key.agg(F.max("_made_in").alias("_made_in"))
            inserts_df = self._as_edits(
                self._current(source_folders), hides=False, adds=True
            )
            kind = _EDITS
            rows = inserts_df.unionByName(
                self._as_edits(tombstones_df, hides=True, adds=False)
            )
        self._write(
            rows.hint("rebalance"),
            _Folder(
                source_folders[-1].number,
                source_folders[0].first,
                kind,
                source_folders[-1].tier + 1,
            ),
        )

    def _write(self, rows: DataFrame, folder: _Folder) -> None:
        if self.daily_by and (folder.kind != _EDITS or folder.tier):
            sort_columns = list(
                dict.fromkeys(["day", "machine_id", self.daily_by, *self.keys])
            )
            row_count = rows.count()
            partition_args = (
                [get_num_partitions(self.spark, row_count)]
                if exceeds_shuffle_capacity(self.spark, row_count)
                else []
            )
            rows = rows.repartitionByRange(
                *partition_args, *sort_columns
            ).sortWithinPartitions(*sort_columns)
        writer = rows.write.options(**self.parquet_options)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(
            self._path(folder),
            partitionBy=["day"] if self.daily_by and folder.kind != _EDITS else [],
        )
        _log.info("Wrote %s", self._path(folder))
