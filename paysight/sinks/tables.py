"""Table sinks with the update behaviour the published reports need.

* ``write_day_partitions``: replace only the day partitions present in a
  result (dynamic partition overwrite); other days survive, an empty result
  changes nothing and a repeated write equals one write.
* ``VersionedTable``: whole-table replacement and keyed upserts on plain
  Parquet. Each write goes to a new numbered version folder and a small
  ``_CURRENT`` pointer names the published version only after the write has
  committed, so readers never see a half-written table and a failed write
  publishes nothing. A caller-chosen version number (a batch id) makes
  replays rewrite the same folder, from the same previous version.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from paysight.functions.time import UTC, instant, ts
from paysight.session import run_folder

POINTER = "_CURRENT"
DAY_FOLDER = "utc_day"


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def write_day_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions by ``columns`` (default: day) present in ``df`` under ``path``; keep the others.

    Rows are brought together by day first, so a day gets few files, and a large day more than one.
    """
    columns = columns or ("day",)
    (
        df.hint("rebalance", *map(F.col, columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def read_day_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared column order (empty if absent)."""
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select([f.name for f in schema.fields])


def written_aside(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed into a run folder, so that publishing it later only copies rows."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, which may hold wildcards."""
    fs, p = _hadoop_fs(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; raises if there is nothing."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


class VersionedTable:
    """A table published as numbered versions behind a pointer file.

    Versions are Parquet by default; ``fmt="csv"`` writes CSV files with a
    header row for spreadsheet users (read back with the declared schema).
    ``day_of`` names an instant column by whose UTC day the rows are stored, in
    order of time, so ``between`` reads only the files of the days asked for.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet", day_of: str | None = None
    ):
        if fmt not in ("parquet", "csv"):
            raise ValueError("fmt must be 'parquet' or 'csv'")
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fmt = fmt
        self.day_of = day_of
        self.published: dict[int, datetime] = {}  # versions that this object published and that are still stored

    def _write(self, df: DataFrame, path: str) -> None:
        if self.day_of:
            df = df.withColumn(DAY_FOLDER, utc_day(F.col(self.day_of))).hint("rebalance", F.col(DAY_FOLDER))
            df = df.sortWithinPartitions(DAY_FOLDER, self.day_of)
        writer = df.write.mode("overwrite").format(self.fmt)
        if self.day_of:
            writer = writer.partitionBy(DAY_FOLDER)
        if self.fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(path)

    def _load(self, path: str) -> DataFrame:
        schema = StructType([*self.schema.fields])
        if self.day_of:
            schema = schema.add(DAY_FOLDER, DateType())
        reader = self.spark.read.schema(schema).format(self.fmt)
        if self.fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(path)

    def _version_path(self, version: int) -> str:
        return os.path.join(self.root, f"version={version:012d}")

    def current_version(self) -> int | None:
        fs, p = _hadoop_fs(self.spark, os.path.join(self.root, POINTER))
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream)
            )
            return int(reader.readLine().strip())
        finally:
            stream.close()

    def publish(self, version: int, at=None) -> None:
        """Make ``version`` the published table; ``at`` is the time that counts for ``clean_up``, by default now."""
        self._publish(version)
        self.published[version] = instant(at) if at is not None else datetime.now(UTC)

    def clean_up(self, keep: timedelta = timedelta(days=7), as_of=None) -> list[int]:
        """Delete versions published more than ``keep`` before ``as_of`` (by default now); returns their numbers.

        The published version and the newest one always stay. Only versions that this object wrote are deleted, so
        a long-running job looks after its own; what earlier runs left is for the storage's owner to delete.
        """
        limit = (instant(as_of) if as_of is not None else datetime.now(UTC)) - keep
        needed = {self.current_version(), max(self.published, default=None)}
        old = sorted(version for version, at in self.published.items() if at < limit and version not in needed)
        for version in old:
            _remove(self.spark, self._version_path(version))
            del self.published[version]
        return old

    def _publish(self, version: int) -> None:
        # Written aside and renamed over the pointer, so a reader or a stop never meets a half-written one.
        fs, p = _hadoop_fs(self.spark, os.path.join(self.root, POINTER))
        _, aside = _hadoop_fs(self.spark, os.path.join(self.root, f"{POINTER}.{uuid.uuid4().hex}"))
        out = fs.create(aside, True)
        try:
            out.write(bytearray(f"{version}\n".encode()))
        finally:
            out.close()
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            fs.makeQualified(aside), fs.makeQualified(p), overwrite
        )

    def read(self, version: int | None = None) -> DataFrame:
        """The published version (or a given one); an empty frame before the first write."""
        version = self.current_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        df = self._load(self._version_path(version))
        return df.select([f.name for f in self.schema.fields])

    def between(self, start, end) -> DataFrame:
        """Published rows whose ``day_of`` column lies in [start, end]; files of other days are not read."""
        version = self.current_version()
        if version is None:
            return self.read()
        days = F.col(DAY_FOLDER).between(utc_day(ts(start)), utc_day(ts(end)))
        rows = self._load(self._version_path(version)).where(days & F.col(self.day_of).between(ts(start), ts(end)))
        return rows.select([f.name for f in self.schema.fields])

    def replace(
        self, df: DataFrame, skip_empty: bool = True, version: int | None = None, publish: bool = True, published_at=None
    ) -> int | None:
        """Write ``df`` as a new version of the whole table and publish it.

        Returns the version written, or None when skipped as empty. The new
        version is read back for the emptiness check (from Parquet metadata),
        so the result is computed once. With ``publish=False`` the caller
        publishes later, for example after other tables have been written.
        """
        current = self.current_version()
        if version is None:
            version = (current or 0) + 1
        path = self._version_path(version)
        self._write(df.select([f.name for f in self.schema.fields]), path)
        if skip_empty and self._load(path).isEmpty():
            return None
        if publish:
            self.publish(version, published_at)
        return version

    def upsert_latest(
        self, new: DataFrame, keys: list[str], order: list[str], version: int | None = None, publish: bool = True
    ) -> int:
        """Merge ``new`` into the table, keeping per key the row greatest by ``order``.

        Keys without new rows keep their row; an older row never replaces a
        newer one, so replaying a batch changes nothing. Without ``order``
        rows of one key must be interchangeable (any one is kept). With ``version`` the
        merge is computed from the version before it, which keeps replays of
        the same batch id identical.
        """
        current = self.current_version()
        if version is None:
            version = (current or 0) + 1
        if current is None:
            base_version = None
        else:
            base_version = min(current, version - 1) if version > 1 else None
        cols = [f.name for f in self.schema.fields]
        old = self.read(base_version) if base_version is not None else self.spark.createDataFrame([], self.schema)
        merged = old.select(cols).unionByName(new.select(cols))
        if order:
            rank = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) for c in order])
            winners = merged.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).drop("_rank")
        else:
            winners = merged.dropDuplicates(keys)
        self._write(winners, self._version_path(version))
        if publish:
            self.publish(version)
        return version


class FoldedParts:
    """The partitions of a change log that this object wrote, so that it can delete those a base table covers."""

    def __init__(self, spark: SparkSession, log_path: str):
        self.spark = spark
        self.log_path = log_path
        self.batches: set[int] = set()

    def clean_up(self, covered: int) -> list[int]:
        """Delete own partitions of batches up to ``covered``; returns their numbers."""
        old = sorted(batch for batch in self.batches if batch <= covered)
        for batch in old:
            _remove(self.spark, os.path.join(self.log_path, f"batch_id={batch}"))
        self.batches.difference_update(old)
        return old


class KeyedLog:
    """A keyed table kept as an append-only log of row versions, resolved on read.

    Each write appends only the changed rows of one batch to that batch's
    partition (a replayed batch overwrites just its own partition), so a
    micro-batch costs its own size, never the table's. Reading keeps, per
    key, the row of the latest batch; ``compact`` folds the log into a new
    base version so later reads skip the folded partitions. A key has at
    most one row per batch, so the read's window per key stays small.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str]):
        from pyspark.sql.types import LongType, StructField

        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.stored = StructType([*schema.fields, StructField("batch_id", LongType())])
        self.base = VersionedTable(spark, os.path.join(root, "base"), self.stored)
        self.log_path = os.path.join(root, "log")
        self.parts = FoldedParts(spark, self.log_path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select([f.name for f in self.schema.fields]).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_day_partitions(rows, self.log_path, "batch_id")
        self.parts.batches.add(batch_id)

    def clean_up(self, keep: timedelta = timedelta(days=7), as_of=None) -> None:
        """Delete what compaction left behind: parts of the log that the base covers, and bases older than ``keep``.

        A reader that began before the last compaction may still need the parts, so call this some time after it.
        """
        self.parts.clean_up((self.base.current_version() or 1) - 2)
        self.base.clean_up(keep, as_of)

    def _rows(self) -> DataFrame:
        covered = (self.base.current_version() or 1) - 2
        log = read_day_partitions(self.spark, self.log_path, self.stored).where(F.col("batch_id") > covered)
        return self.base.read().unionByName(log)

    def _latest(self) -> DataFrame:
        rank = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return self._rows().withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).drop("_rank")

    def read(self) -> DataFrame:
        return self._latest().select([f.name for f in self.schema.fields])

    def compact(self) -> None:
        """Fold logged batches into a new base version (version = last batch + 2).

        A base that already covers the last batch is left alone, so a replayed
        batch never rebuilds a version from itself.
        """
        last = read_day_partitions(self.spark, self.log_path, self.stored).agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        target = int(last) + 2
        current = self.base.current_version()
        if current is not None and current >= target:
            return
        self.base.replace(self._latest(), skip_empty=False, version=target)
