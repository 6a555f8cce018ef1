"""Parquet tables with idempotent writes, so retrying after a crash does not duplicate rows.

Every incremental write has a *commit ID*. A streaming job derives it from its query and batch
number, so a retried batch detects its earlier write and skips it. The batch is still evaluated,
because Spark only commits streaming state once a batch has been fully consumed.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hertzline.operators.joins import join_lookup
from hertzline.schemas import (
    BOOLEAN,
    INT,
    TOMBSTONE_COLUMN,
    conform_to_schema,
    create_empty_df,
    build_schema,
)
from hertzline.session import force_evaluation, run_concurrently
from hertzline.sources.folders import Folder, new_commit_id

DAY_COLUMN = "event_date"
Days = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPACTED = "compacted"
_CHANGE_NO = "_change_no"


def read_folder(folder: Folder, schema: StructType | None) -> DataFrame:
    """Recursively read all non-hidden Parquet files in a folder.

    If a schema is given, a missing folder yields an empty DataFrame.
    """
    reader = folder.spark.read.option("recursiveFileLookup", "true")
    if schema is None:
        return reader.parquet(folder.path)
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return reader.schema(schema).parquet(folder.path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one subfolder per commit."""

    path: str
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        root = Folder(spark, self.path)
        if root.is_swapping():
            return self._read_all(spark, chain(*root.entries().values()))
        return read_folder(root, self.schema)

    def append(self, df: DataFrame, commit_id: str, order: Sequence[str] = ()) -> None:
        """Append the rows, unless the commit already exists.

        If ``order`` is given, the files are range-partitioned by those columns and streaming
        readers consume them in that order.
        """
        root = Folder(df.sparkSession, self.path)
        if (root / commit_id).exists():
            force_evaluation(df)
            return
        df = conform_to_schema(df, self.schema) if self.schema else df
        staging_dir = root.stage(
            (df.repartitionByRange(*order) if order else df).write.parquet
        )
        if order:
            staging_dir.date_in_name_order()
        staging_dir.move_to(root / commit_id)

    def compact(self, spark: SparkSession) -> None:
        """Compact the commits into one with few files. Streams may append concurrently.

        Each writer's latest commit is retained so that a retry can detect it. Do not compact a
        folder used as a streaming source: the compacted files would be read as new data.
        """
        root = Folder(spark, self.path)
        root.finish_swap()
        commits = root.children()
        latest_by_writer = {
            commit.name.rpartition("-")[0]: commit for commit in commits
        }
        latest_by_writer.pop(_COMPACTED, None)
        commits_to_compact = set(commits) - set(latest_by_writer.values())
        if len(commits_to_compact) > 1:
            df = self._read_all(spark, commits_to_compact).hint("rebalance")
            staging_dir = root.stage(
                lambda path: df.write.parquet(f"{path}/{new_commit_id(_COMPACTED)}")
            )
            for commit in commits_to_compact:
                (staging_dir / commit.name).create()
            root.swap(staging_dir)

    def _read_all(self, spark: SparkSession, commits: Iterable[Folder]) -> DataFrame:
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(*(commit.path for commit in commits))


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten by each run of a batch job."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest version, or the whole folder if it is unversioned."""
        return read_folder(Folder(spark, self.path).current(), schema=None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the rows as a new version and return a DataFrame that reads from it."""
        version_dir = Folder(df.sparkSession, self.path).replace(df.write.parquet)
        return read_folder(version_dir, df.schema)


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``event_date`` that supports per-partition overwrites.

    The layout always matches a plain ``partitionBy``. In any ``days`` argument, None selects the
    null-date partition.
    """

    path: str
    schema: StructType

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has any partitions."""
        return any(self._day_folders(spark).values())

    def read(self, spark: SparkSession, days: Days | None = None) -> DataFrame:
        """Read the current rows. If ``days`` is given, no other partition is listed or scanned."""
        return self.read_with_files(spark, days).drop("file_name")

    def read_with_files(
        self, spark: SparkSession, days: Days | None = None
    ) -> DataFrame:
        """Read the current rows along with their source ``file_name``."""
        dfs = [
            spark.read.schema(self.schema)
            .option("basePath", parent.path)
            .parquet(*(partition.path for partition in partitions))
            .select(*self.schema.names, "_metadata.file_name")
            for parent, partitions in self._day_folders(spark, days).items()
            if partitions
        ]
        if not dfs:
            return create_empty_df(spark, self.schema).withColumn(
                "file_name", F.lit("")
            )
        return reduce(DataFrame.union, dfs)

    def append(self, df: DataFrame, commit_id: str, rebalance: bool = True) -> None:
        """Append the rows to their partitions. Retrying a commit only completes unfinished work.

        Input that is roughly time-ordered needs no ``rebalance``, since each task writes to only
        a few date partitions.
        """
        root = Folder(df.sparkSession, self.path)
        commit_dir = root / "_commits" / commit_id
        if commit_dir.exists():
            force_evaluation(df)
        else:
            self._stage(df, rebalance=rebalance).move_to(commit_dir)
        partitions = commit_dir.children()
        # A swap of other partitions may belong to a job that is still running.
        if root.is_swapping() and any(root.is_swapping(p.name) for p in partitions):
            root.finish_swap()
        run_concurrently(
            root.spark, (partial(p.merge_into, root / p.name) for p in partitions)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with the given rows."""
        root = self.settle(df.sparkSession)
        staging_dir = self._stage(df)
        for partition in self._day_folders(root.spark)[root]:
            (staging_dir / partition.name).create()
        root.swap(staging_dir)

    def rewrite(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame],
        days: Days | None = None,
        across_days: bool = False,
    ) -> None:
        """Overwrite partitions with their transformed rows, sorted by event time within each file.

        A partition that is appended to concurrently is skipped until the next run. Set
        ``across_days`` if rows move between partitions, all of which must be among those selected.
        A concurrent append then fails the whole run instead.
        """
        root = self.settle(spark)

        def list_partition_files() -> dict[str, list[Folder]]:
            return {p.name: p.children() for p in self._day_folders(spark, days)[root]}

        initial_files = list_partition_files()
        staging_dir = self._stage(transform(self.read(spark, days)), "event_ts")
        for name, current_files in list_partition_files().items():
            staged_partition = (staging_dir / name).create()
            if current_files != initial_files.get(name):
                if across_days:
                    raise FileExistsError(
                        f"another writer has added to {(root / name).path}"
                    )
                staged_partition.move_to(staging_dir / "_overtaken" / name)
        root.swap(staging_dir)

    def settle(self, spark: SparkSession) -> Folder:
        """Complete any interrupted partition swap and return the table's root folder."""
        root = Folder(spark, self.path)
        root.finish_swap()
        return root

    def _day_folders(
        self, spark: SparkSession, days: Days | None = None
    ) -> dict[Folder, list[Folder]]:
        partitions = Folder(spark, self.path).entries(f"{DAY_COLUMN}=*")
        if days is None:
            return partitions
        selected = {f"{DAY_COLUMN}={day or _NULL_PARTITION}" for day in days}
        return {
            parent: [d for d in dirs if d.name in selected]
            for parent, dirs in partitions.items()
        }

    def _stage(self, df: DataFrame, *order: str, rebalance: bool = True) -> Folder:
        """Write the rows to a staging folder, partitioned by date.

        Rebalancing writes a small partition as one file and splits a large one across many.
        """
        conformed_df = conform_to_schema(df, self.schema)
        balanced_df = (
            conformed_df.hint("rebalance", DAY_COLUMN) if rebalance else conformed_df
        )
        sorted_df = balanced_df.sortWithinPartitions(DAY_COLUMN, *order)
        root = Folder(df.sparkSession, self.path)
        return root.stage(sorted_df.write.partitionBy(DAY_COLUMN).parquet)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered deltas (last write wins).

    An upsert writes only its own rows. Every ``fold_every`` commits the deltas are compacted into
    a new version, which bounds what a reader has to list and merge. Concurrent writers are
    supported as long as they do not write conflicting values for the same key.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    fold_every: int = 500

    @property
    def _change_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *build_schema(**{_CHANGE_NO: INT, TOMBSTONE_COLUMN: BOOLEAN}),
            ]
        )

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys.

        The ``where`` predicate is pushed down to the files, before the deltas are merged. Once it
        holds for a key, it must hold for all later changes to that key.
        """
        return self._merge(spark, Folder(spark, self.path).current().children(), where)

    def _merge(
        self,
        spark: SparkSession,
        delta_dirs: Sequence[Folder],
        where: Column | None = None,
    ) -> DataFrame:
        if not delta_dirs:
            return create_empty_df(spark, self.schema)

        def read_deltas(folders: Sequence[Folder]) -> DataFrame:
            df = spark.read.schema(self._change_schema).parquet(
                *(folder.path for folder in folders)
            )
            return df if where is None else df.filter(where)

        merged_df = read_deltas(delta_dirs[:1])
        if len(delta_dirs) > 1:
            merged_df = self._overlay(merged_df, read_deltas(delta_dirs[1:]))
        return merged_df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *self.schema.names
        )

    def _overlay(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        """Apply the latest change for each key to the base rows.

        Only the deltas are deduplicated. The base, which holds most rows, is just filtered.
        """
        value_cols = [name for name in base_df.columns if name not in self.keys]
        latest_df = deltas_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), _CHANGE_NO).alias("row")
        )
        unchanged_df = join_lookup(
            base_df, deltas_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.select(*self.keys, "row.*"))

    def has_commit(self, spark: SparkSession, commit_id: str) -> bool:
        """Return whether a commit has been written. The latest commit is never compacted away."""
        delta_dirs = Folder(spark, self.path).current().children(f"*-{commit_id}")
        return any(
            delta_dir.name.partition("-")[2] == commit_id for delta_dir in delta_dirs
        )

    def upsert(self, df: DataFrame, commit_id: str) -> None:
        """Insert or fully replace rows by key. Keys must be unique within ``df``.

        A row with ``_removed`` set to true is a tombstone that deletes its key.
        """
        root = Folder(df.sparkSession, self.path)
        if self.has_commit(df.sparkSession, commit_id):
            force_evaluation(df)
            return
        if len(root.current().children()) >= self.fold_every:
            with suppress(FileExistsError):
                self.fold(df.sparkSession)
        self._add_change(df, commit_id)

    def fold(self, spark: SparkSession) -> None:
        """Compact the current rows into a new version containing a single delta."""
        root = Folder(spark, self.path)
        new_version = root.next_version()
        old_version = root.current()
        compacted_dirs = old_version.children()
        df = self._numbered(self._merge(spark, compacted_dirs), 0)
        root.stage(lambda path: df.write.parquet(f"{path}/000000-folded")).move_to(
            new_version
        )
        for delta_dir in old_version.children():
            if delta_dir not in compacted_dirs:
                self._carry_over(delta_dir)

    def _add_change(self, df: DataFrame, commit_id: str) -> None:
        root = Folder(df.sparkSession, self.path)
        initial_version = root.next_version()
        version_dir = (root.versions() or [initial_version])[-1]
        change_no = len(version_dir.children())
        delta_dir = version_dir / f"{change_no:06d}-{commit_id}"
        root.stage(self._numbered(df, change_no).write.parquet).move_to(delta_dir)
        if root.current() != version_dir:
            self._carry_over(delta_dir)

    def _carry_over(self, delta_dir: Folder) -> None:
        """Replay a delta that raced with another writer's compaction.

        Whichever operation finishes last detects the race.
        """
        self._add_change(
            read_folder(delta_dir, self._change_schema),
            delta_dir.name.partition("-")[2],
        )

    def _numbered(self, df: DataFrame, change_no: int) -> DataFrame:
        return conform_to_schema(
            df.withColumn(_CHANGE_NO, F.lit(change_no)), self._change_schema
        )


def superseded(spark: SparkSession, path: str) -> list[Folder]:
    """List the superseded folders of any table type or of a saved model."""
    return Folder(spark, path).superseded()
