"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so nothing is ever overwritten. Every write goes to a new directory, and a
*release* is a small JSON manifest listing each table's directories. The manifest is written last, so readers
switch from the previous release to the new one for all tables at once::

    <root>/<table>/<random name>/    Parquet files
    <root>/_releases/0000000007.json
    <root>/_finished/<run>/...       completion markers for the tables a run has written for a release

A store supports one writer at a time. On file systems with atomic rename, a second writer fails at commit.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.merging import (
    CHANGE_COLUMNS,
    apply_changes,
    to_change_set,
    compact_changes,
    drop_deleted_rows,
)
from tableprep.session import run_concurrently
from tableprep.sources.files import Location, escape_glob
from tableprep.sources.scratch import new_dir_path
from tableprep.sources.tables import Tables, short_digest

# Tiered compaction fan-in: this many appended or upserted directories are merged into one at each tier.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its base data directories and the change sets since upserted by ``keys``."""

    schema: str
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    appends: int = 0
    upserts: int = 0


class Release(Tables):
    """A consistent snapshot of a store's tables, keyed by name, with its commit metadata in ``notes``."""

    def __init__(
        self,
        store: "TableStore",
        number: int,
        tables: Mapping[str, StoredTable],
        notes: Mapping,
    ):
        self.spark = store.spark
        self.number = number
        self.notes = dict(notes)
        self._store = store
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(self._stored(name))

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the directories a table is read from. Those that no retained release references may be deleted."""
        table = self._stored(name)
        return [self._store.path(folder) for folder in table.folders + table.changes]

    def key_columns(self, name: str) -> list[str]:
        """Return the table's upsert key columns, or an empty list if it was never upserted."""
        return self._stored(name).keys

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a short digest that changes whenever any of the named tables changes."""
        return short_digest(folder for name in names for folder in self.folders(name))

    def _stored(self, name: str) -> StoredTable:
        if name not in self:
            raise KeyError(f"{self._store.root} has no table {name}")
        return self._tables[name]

    def _open(self, table: StoredTable) -> DataFrame:
        base_df = self._scan(table.schema, table.folders)
        if not table.changes:
            return base_df
        return apply_changes(
            base_df,
            self._scan(f"{table.schema}, {CHANGE_COLUMNS}", table.changes),
            table.keys,
        )

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        paths = [escape_glob(self._store.path(folder)) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)


class Draft(Release):
    """An uncommitted release. Its changes are invisible to readers of the store until ``commit``."""

    def __init__(self, previous: Release, run_key: str | None):
        super().__init__(
            previous._store, previous.number + 1, previous._tables, previous.notes
        )
        self._run_key = run_key

    def write(self, tables: Tables) -> dict[str, DataFrame]:
        """Create or replace whole tables concurrently, and return them as read back from their files."""
        written = self._write_all(tables)
        self._tables.update(written)
        return {name: self._open(table) for name, table in written.items()}

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a staging table that is excluded from the release, and return it as read back."""
        [table] = self._write_all({f"work/{name}": rows}).values()
        return self._open(table)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as read back."""
        table = self._tables.get(name)
        if table and table.changes:
            raise ValueError(f"{name} is maintained by key; upsert the rows instead")
        self._require_same_columns(name, rows)
        written = self._save(name, rows)
        appended_df = self._open(written)
        if table is None:
            self._tables[name] = written
        elif not appended_df.isEmpty():
            merge_fn = partial(self._scan, table.schema)
            folders = self._merged_in_tiers(
                name, table.folders + written.folders, table.appends + 2, merge_fn
            )
            self._tables[name] = replace(
                table, folders=folders, appends=table.appends + 1
            )
        return appended_df

    def upsert(
        self, name: str, rows: DataFrame, keys: Sequence[str], delete: str | None = None
    ) -> None:
        """Upsert one row per key, or delete the key where the extra column named by ``delete`` is true.

        Only ``rows`` are written, and periodically compacted with earlier changes. The base table is never rewritten,
        so the cost scales with the batch size. Changes are merged on read until ``compact`` is called.
        """
        table = self._tables.get(name)
        changes = to_change_set(rows, table.upserts if table else 0, delete)
        if table is None:
            self._tables[name] = replace(
                self._save(name, drop_deleted_rows(changes)), keys=list(keys)
            )
            return
        if table.changes and table.keys != list(keys):
            raise ValueError(
                f"{name} is maintained by the keys {table.keys}, not {list(keys)}"
            )
        self._require_same_columns(name, drop_deleted_rows(changes))
        written = self._save(name, changes)
        if self._open(written).isEmpty():
            return

        def merge_change_sets(folders: Sequence[str]) -> DataFrame:
            return compact_changes(self._scan(written.schema, folders), keys)

        folders = self._merged_in_tiers(
            name, table.changes + written.folders, table.upserts + 1, merge_change_sets
        )
        self._tables[name] = replace(
            table, keys=list(keys), changes=folders, upserts=table.upserts + 1
        )

    def compact(self, name: str) -> None:
        """Rewrite a table with its changes applied, so that reads are plain scans again."""
        self._tables[name] = replace(
            self._save(name, self[name]), keys=self.key_columns(name)
        )

    def drop(self, *names: str) -> None:
        """Drop tables from the release. Their files are retained for readers of earlier releases."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self, **notes: Any) -> Release:
        """Publish the draft as a new release. Raises ``FileExistsError`` if another writer committed first."""
        release = Release(
            self._store, self.number, self._tables, {**self.notes, **notes}
        )
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"number": release.number, "tables": tables, "notes": release.notes}
        self._store.location(_manifest_path(release.number)).create_json(manifest)
        return release

    def _merged_in_tiers(
        self,
        name: str,
        folders: list[str],
        write_count: int,
        merge_fn: Callable[[Sequence[str]], DataFrame],
    ) -> list[str]:
        """Apply tiered compaction so that the directory count grows only logarithmically with the number of writes."""
        num_to_merge = 1
        while write_count % FOLDERS_PER_MERGE == 0:
            write_count //= FOLDERS_PER_MERGE
            num_to_merge += FOLDERS_PER_MERGE - 1
        return (
            folders
            if num_to_merge == 1
            else folders[:-num_to_merge]
            + self._save(name, merge_fn(folders[-num_to_merge:])).folders
        )

    def _require_same_columns(self, name: str, rows: DataFrame) -> None:
        if name in self and self._tables[name].schema != _schema_ddl(rows):
            raise ValueError(
                f"{name} has the columns {self._tables[name].schema}, not {_schema_ddl(rows)}"
            )

    def _write_all(self, tables: Tables) -> dict[str, StoredTable]:
        save = self._save_once if self._run_key else self._save
        return run_concurrently(
            self.spark,
            {name: partial(save, name, rows) for name, rows in tables.items()},
        )

    def _save_once(self, name: str, rows: DataFrame) -> StoredTable:
        for attempt in count():
            marker = self._store.location(
                f"_finished/{self.number}-{self._run_key}/{name}.{attempt}.json"
            )
            if not marker.exists():
                break
            # No release references this table yet, so its files may have been deleted since the marker was written.
            table = StoredTable(**marker.read_json())
            if all(self._store.location(folder).exists() for folder in table.folders):
                return table
        table = self._save(name, rows)
        marker.create_json(asdict(table))
        return table

    def _save(self, name: str, rows: DataFrame) -> StoredTable:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(self._store.path(folder))
        return StoredTable(_schema_ddl(rows), [folder])


class TableStore:
    """The releases under ``root``. Without a root, a new folder under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_dir_path(spark, "store")

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 before the first commit."""
        latest = Location(
            self.spark, f"{escape_glob(self.root)}/_releases/*.json"
        ).last_match()
        return self._read_release(latest) if latest else Release(self, 0, {}, {})

    def release(self, number: int) -> Release:
        """Load an earlier release by number, for comparison or republishing."""
        return self._read_release(self.location(_manifest_path(number)))

    def draft(self, run_key: str | None = None) -> Draft:
        """Start the next release from the current one.

        A ``run_key`` makes the draft resumable: ``write`` and ``stage`` skip any table name already written by an
        uncommitted draft with the same release number and key. The key must therefore change whenever the input does.
        """
        return Draft(self.current(), run_key)

    def publish(
        self,
        tables: Tables,
        checks: Sequence[Callable[[Tables], None]] = (),
        **notes: Any,
    ) -> Release:
        """Write the tables, run each check on the written data, and commit unless a check raises."""
        draft = self.draft()
        written = draft.write(tables)
        for check in checks:
            check(written)
        return draft.commit(**notes)

    def path(self, relative_path: str) -> str:
        """Resolve a path against the store root."""
        return f"{self.root}/{relative_path}"

    def location(self, relative_path: str) -> Location:
        """Return the ``Location`` of a path in the store, such as a metadata file."""
        return Location(self.spark, self.path(relative_path))

    def _read_release(self, location: Location) -> Release:
        manifest = location.read_json()
        # Older manifests have no upsert count, but list one change directory per upsert.
        entries = {
            name: {"upserts": len(table["changes"]), **table}
            for name, table in manifest["tables"].items()
        }
        tables = {name: StoredTable(**table) for name, table in entries.items()}
        return Release(self, manifest["number"], tables, manifest["notes"])


def _manifest_path(number: int) -> str:
    return f"_releases/{number:010d}.json"


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {data_type}" for column, data_type in rows.dtypes)
