"""Exactly-once state and output tables for ``foreachBatch`` sinks.

Structured Streaming records which micro-batches committed in the query's
checkpoint and replays an uncommitted batch with the same id and the same
input after a failure. The tables here make every batch's output replay-safe
without deleting anything:

- ``VersionedTable`` keeps one Parquet version per batch id. Batch b reads
  the newest version older than b, merges its input and writes version b to
  a fresh folder; a log records the completed folder. A replayed batch
  writes a new folder from the same inputs, and readers take one logged
  folder per version, so a partial or repeated attempt is never read twice.
- ``BatchLog`` keeps the rows each batch emitted (one logged folder per
  batch id, same rule), for emitted results and per-batch metrics.

Reading state from files every batch also cuts the lineage between batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.session import small_table


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """None if ``path`` doesn't exist, which only a log that nothing was written to may do."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A folder that the log names; an error if it is missing."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


class _Logged:
    def __init__(self, path: str, schema=None):
        self.path = path.rstrip("/")
        self.schema = schema

    def _log(self, spark: SparkSession) -> DataFrame | None:
        return _read_or_none(spark, f"{self.path}/_log", "id long, folder string")

    def _write(self, df: DataFrame, ident: int) -> None:
        folder = f"{self.path}/id={ident}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        small_table(df.sparkSession, [(ident, folder)], "id long, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_log")

    def _folders(self, spark: SparkSession, upto: int | None = None) -> list[tuple[int, str]]:
        log = self._log(spark)
        if log is None:
            return []
        if upto is not None:
            log = log.where(F.col("id") <= upto)
        # one folder per id; the log holds one row per completed batch (bounded metadata)
        rows = log.groupBy("id").agg(F.max("folder").alias("folder")).orderBy("id").collect()
        return [(r["id"], r["folder"]) for r in rows]


class VersionedTable(_Logged):
    """A table rewritten as a new version by each micro-batch."""

    def latest(self, spark: SparkSession, before: int | None = None) -> tuple[int, str] | None:
        """``(version, folder)`` of the newest version older than ``before``, in one small query."""
        log = self._log(spark)
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("id") < before)
        row = log.orderBy(F.col("id").desc(), F.col("folder").desc()).limit(1).collect()
        return (row[0]["id"], row[0]["folder"]) if row else None

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        found = self.latest(spark, before)
        return None if found is None else found[0]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest version (older than ``before`` when given), or None before the first write."""
        found = self.latest(spark, before)
        return None if found is None else _read(spark, found[1], self.schema)

    def write(self, df: DataFrame, version: int) -> None:
        self._write(df, version)


class BatchLog(_Logged):
    """Rows emitted by micro-batches, one logged folder per batch id (with a ``batch`` column)."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Everything emitted so far, or None."""
        folders = [f for _, f in self._folders(spark)]
        if not folders:
            return None
        reader = spark.read.schema(self.schema) if self.schema is not None else spark.read
        return reader.parquet(*folders)


def run_available(stream: DataFrame, process, checkpoint: str, name: str | None = None):
    """Runs ``process(batch_df, batch_id)`` over everything available now, then stops.

    Restarting with the same checkpoint resumes after the last committed
    batch; new input is picked up by the next run.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class UpsertTable:
    """A keyed table kept current by a stream of upserts, merged on read.

    Each micro-batch writes only its own rows, reduced to the newest per
    key, to a change log; every ``compact_every`` batches the pending
    changes are folded into a new snapshot. Reading merges the newest
    snapshot with the changes logged after it, so a batch costs a write of
    its own size and a full rewrite happens once per compaction, not once
    per batch. All writes are replay-safe (see ``VersionedTable`` and
    ``BatchLog``); a newer ordering value always wins, an older or equal one
    never replaces it.
    """

    def __init__(self, path: str, keys, order_by, columns, compact_every: int = 8):
        self.path = path.rstrip("/")
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.order_by = [order_by] if isinstance(order_by, str) else list(order_by)
        self.columns = list(columns)
        self.compact_every = max(1, compact_every)
        self.snapshots = VersionedTable(f"{self.path}/snapshots")
        self.changes = BatchLog(f"{self.path}/changes")

    def _latest(self, df: DataFrame) -> DataFrame:
        from quarry.operators.aggregates import latest_per_key
        return latest_per_key(df.select(*self.columns), self.keys, self.order_by)

    def _pending(self, spark: SparkSession, after: int | None, upto: int | None = None) -> DataFrame | None:
        folders = [f for i, f in self.changes._folders(spark, upto) if after is None or i > after]
        return spark.read.parquet(*folders).select(*self.columns) if folders else None

    def _merged(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        found = self.snapshots.latest(spark, None if upto is None else upto + 1)
        snap_version = None if found is None else found[0]
        base = None if found is None else _read(spark, found[1])
        pending = self._pending(spark, snap_version, upto)
        if pending is None:
            return base
        rows = pending if base is None else base.select(*self.columns).unionByName(pending)
        return self._latest(rows)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Logs the batch's newest row per key, and compacts on every ``compact_every``-th batch."""
        self.changes.write(self._latest(batch), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.snapshots.write(self._merged(batch.sparkSession, batch_id), batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table: newest snapshot merged with the changes logged after it."""
        return self._merged(spark)
