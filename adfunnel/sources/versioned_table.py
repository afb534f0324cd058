"""A versioned Parquet table with atomic overwrites.

Overwriting Parquet in place loses data if the job fails between the delete and the rename. Instead, every write goes
to a new folder and is committed by adding a manifest that maps each date partition to its folder. A failed write
leaves the previous version intact. A table supports one writer at a time and any number of concurrent readers.

Superseded files are retained for a grace period, as readers may still be using them. Once it expires, the instance that
wrote them deletes them on its next write, so a streaming table does not grow with the number of micro-batches.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.sources.append_table import empty_frame
from adfunnel.sources.files import Folder, ManagedFolder

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

GRACE_PERIOD = timedelta(days=1)


class Batch(NamedTuple):
    """A micro-batch identifier. Includes the stream ID because batch numbers restart with every new checkpoint."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:09d}"


class _Manifest(NamedTuple):
    """Metadata for one table version: the schema, the partition folders and each stream's last committed batch."""

    number: int
    schema: dict
    folders: dict[str, str]
    batches: dict[str, int]


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Collect the distinct dates in `df` as partition values. The result size depends on days, not on row count."""
    dates_df = df.select(date_col).distinct().toDF("date").selectExpr("string(date)")
    return [date_str or _NULL_PARTITION for (date_str,) in dates_df.collect()]


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by `date_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        grace: timedelta = GRACE_PERIOD,
    ):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self.grace = grace
        self._versions = Folder(spark, f"{path}/_versions")
        self._newest_seen = 0
        self._own_writes: dict[str, ManagedFolder] = {}
        self._replaced: deque[tuple[float, set[str]]] = deque()

    def version(self) -> int:
        """Return the latest version number (the number of commits), or 0 if the table does not exist."""
        # A stream can accumulate years of versions, so use exponential search instead of listing every manifest.
        stride = 1
        while stride:
            if self._versions.has(_manifest_file_name(self._newest_seen + stride)):
                self._newest_seen += stride
                stride *= 2
            else:
                stride //= 2
        return self._newest_seen

    def exists(self) -> bool:
        return self.version() > 0

    def folders(self) -> dict[str, str]:
        """Return the current version's folders, relative to the table path and keyed by date."""
        return self._current().folders

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions or failed writes, for a retention job. Call between writes."""
        all_folders = set()
        for name in Folder(self.spark, self.path).names():
            subdirs = [
                f"{name}/{child}"
                for child in Folder(self.spark, f"{self.path}/{name}").names()
                if "=" in child
            ]
            all_folders.update(subdirs or [name])
        return sorted(all_folders - set(self.folders().values()))

    def has(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._current().batches.get(batch.stream, -1) >= batch.number

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `dates`. It stays readable for `grace` after later writes."""
        manifest = self._current()
        if not manifest.number:
            raise FileNotFoundError(f"no table at {self.path}")
        folders = [
            folder
            for date, folder in manifest.folders.items()
            if dates is None or date in dates
        ]
        return self._scan(folders, StructType.fromJson(manifest.schema))

    def create(self, df: DataFrame) -> bool:
        """Create the table from `df` if it does not exist, and return whether it was created."""
        is_new = not self.exists()
        if is_new:
            self.replace(df)
        return is_new

    def replace(
        self,
        df: DataFrame,
        dates: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only the `dates` partitions, with `df`. Partitions left empty are dropped."""
        manifest = self._current()
        new_folders = self._write(df, self._new_folder())
        if dates is not None and (unexpected_dates := new_folders.keys() - dates):
            raise ValueError(
                f"rows lie outside the dates to replace: {sorted(unexpected_dates)}"
            )
        self._commit(
            manifest,
            df.schema,
            manifest.folders if dates is None else dates,
            new_folders,
            batch,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
        keep_added: bool = False,
    ) -> list[str]:
        """Merge `df` into the table, creating it if needed, and return the affected dates.

        `df` is evaluated once and written by date, so new partitions need no further work. Existing partitions get
        `merge_fn(existing_df, incoming_df)`. Its result replaces the incoming rows or, with `keep_added`, is appended
        to them, which avoids shuffling and writing them twice. Columns missing from either side are filled with null.
        """
        manifest = self._current()
        fields = [*StructType.fromJson(manifest.schema), *df.schema]
        schema = StructType(list({field.name: field for field in fields}.values()))
        target = self._new_folder()
        new_folders = self._write(df, target)
        dates = sorted(new_folders)
        if overlapping_dates := new_folders.keys() & manifest.folders.keys():
            existing_df = self._scan(
                [manifest.folders[date] for date in overlapping_dates], schema
            )
            incoming_folders = [new_folders[date] for date in overlapping_dates]
            merged_df = merge_fn(existing_df, self._scan(incoming_folders, schema))
            if keep_added:
                self._write(merged_df, target)
            else:
                new_folders = {
                    date: folder
                    for date, folder in new_folders.items()
                    if date not in overlapping_dates
                }
                new_folders |= self._write(merged_df, self._new_folder())
                self._delete_own(incoming_folders)
        self._commit(manifest, schema, dates, new_folders, batch)
        return dates

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert `df` on `keys` using `merge`. Null keys never match, and a key must stay in one date partition."""
        return self.merge(
            df,
            lambda target, source: target.join(source, list(keys), "left_anti"),
            keep_added=True,
        )

    def drop_dates(self, should_drop: Callable[[str], bool]) -> list[str]:
        """Drop matching date partitions and delete the files this instance wrote for them, including old versions.

        Returns the paths of matching folders created by other writers. These are unreferenced but not deleted.
        """

        def should_drop_folder(folder: str) -> bool:
            _, separator, date = folder.rpartition(f"{self.date_column}=")
            return bool(separator) and should_drop(date)

        manifest = self._current()
        if dates := list(filter(should_drop, manifest.folders)):
            self._commit(
                manifest, StructType.fromJson(manifest.schema), dates, {}, None
            )
        for write_folder in self._own_writes.values():
            write_folder.delete_entries(should_drop_folder)
        return [
            f"{self.path}/{folder}"
            for folder in self.unused_folders()
            if should_drop_folder(folder)
        ]

    def _current(self) -> _Manifest:
        if version := self.version():
            return _Manifest(
                **json.loads(self._versions.read_text(_manifest_file_name(version)))
            )
        return _Manifest(0, StructType().jsonValue(), {}, {})

    def _commit(
        self,
        base: _Manifest,
        schema: StructType,
        dates: Collection[str],
        folders: dict[str, str],
        batch: Batch | None,
    ) -> None:
        """Commit the version after `base`, replacing `dates` with `folders`. Fails on a concurrent write conflict."""
        unchanged_folders = {
            date: folder for date, folder in base.folders.items() if date not in dates
        }
        batches = base.batches | ({batch.stream: batch.number} if batch else {})
        manifest = _Manifest(
            base.number + 1, schema.jsonValue(), unchanged_folders | folders, batches
        )
        self._versions.add_text(
            _manifest_file_name(manifest.number), json.dumps(manifest._asdict())
        )
        self._retire(set(base.folders.values()) - set(manifest.folders.values()))

    def _retire(self, folders: set[str]) -> None:
        """Schedule `folders` for deletion, and delete any folders whose grace period has expired."""
        now = time.monotonic()
        self._replaced.append((now + self.grace.total_seconds(), folders))
        while self._replaced and self._replaced[0][0] <= now:
            self._delete_own(self._replaced.popleft()[1])

    def _delete_own(self, folders: Iterable[str]) -> None:
        """Delete any of `folders` written by this instance, along with write folders that have no partitions left."""
        for folder in folders:
            write_name, _, partition_name = folder.partition("/")
            if write_folder := self._own_writes.get(write_name):
                write_folder.delete_entries(lambda entry: entry == partition_name)
                if not partition_name or not write_folder.names():
                    self._own_writes.pop(write_name).delete()

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _new_folder(self) -> ManagedFolder:
        target = ManagedFolder(self.spark, self.path, "write=w")
        self._own_writes[target.name] = target
        return target

    def _write(self, df: DataFrame, target: ManagedFolder) -> dict[str, str]:
        """Append `df` to the uncommitted folder `target` and return all of its partition folders, keyed by date."""
        if self.date_column is None:
            df.write.parquet(target.path, mode="append")
            return {"all": target.name}
        # Rebalance to avoid small files for low-volume dates and to split skewed dates across tasks.
        df.hint("rebalance", self.date_column).write.partitionBy(
            self.date_column
        ).parquet(target.path, mode="append")
        return {
            child.partition("=")[2]: f"{target.name}/{child}"
            for child in target.names()
        }


def _manifest_file_name(version: int) -> str:
    return f"{version:012d}.json"
