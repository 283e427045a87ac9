"""Streaming trip jobs: latest-version upsert, and counts with an arrival-time lateness rule.

Trips are read as a stream of Parquet files in arrival order. Lateness is a
per-row rule on the arrival time (``received_at``) relative to the end of
the row's pickup window, so the counts do not depend on how rows are cut
into micro-batches. A window's result is emitted once the arrivals seen so
far have passed its lateness bound; the emitted rows are final.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.frequency import top_k
from quarry.session import run_dir, small_table
from quarry.sources.tables import TRIPS_SCHEMA
from quarry.streaming.state import BatchLog, UpsertTable, VersionedTable, run_available

ACTIVITY_START = "2026-03-01 00:00:00"
ACTIVITY_END = "2026-04-01 00:00:00"


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of trip rows from Parquet files landing under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(TRIPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str = "trips",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The warehouse table itself, one file or a folder of part files, as a stream source."""
    return trip_stream(spark, f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet", max_files_per_trigger)


def _ts(text: str):
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def upsert_latest_trips(stream: DataFrame, target: str, checkpoint: str, compact_every: int = 8):
    """Keeps ``target`` holding the latest received version of every trip.

    Each batch logs its own latest row per trip_id; snapshots fold the log in
    every ``compact_every`` batches, and reads merge the snapshot with the
    pending batches. An older or equal version never replaces a newer one.
    """
    table = UpsertTable(target, "trip_id", "received_at", TRIPS_SCHEMA.fieldNames(), compact_every)
    run_available(stream, table.apply, checkpoint)
    return table


def stream_trip_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams trips into a table of the latest version per trip; returns the final table."""
    base = out_dir or run_dir(spark, "trip_upsert")
    table = upsert_latest_trips(table_stream(spark, tables_dir), f"{base}/latest", f"{base}/checkpoint")
    return table.read(spark)


def _classify(batch: DataFrame, bucket: str, bucket_end, grace: str) -> DataFrame:
    """Adds the window key and the row's outcome: 'outside', 'late' or 'counted'."""
    in_window = (F.col("pickup_at") >= _ts(ACTIVITY_START)) & (F.col("pickup_at") < _ts(ACTIVITY_END))
    deadline = bucket_end + F.expr(f"INTERVAL {grace}")
    status = (F.when(~in_window | F.col("pickup_at").isNull(), F.lit("outside"))
              .when(F.col("received_at") < deadline, F.lit("counted")).otherwise(F.lit("late")))
    return batch.withColumn("_status", status).withColumn("_deadline", deadline)


def _progress(table: VersionedTable, spark: SparkSession, batch_id: int):
    prev = table.read(spark, before=batch_id)
    return None if prev is None else prev.first()["max_received"]


def count_pickups_by_day_zone(stream: DataFrame, out_dir: str, checkpoint: str, k: int = 3):
    """Streamed trip counts per (pickup day, zone) with a two-day lateness bound.

    Rows with pickup outside the activity window are set aside; a row counts
    only if it arrives before its pickup date + 3 days. Per batch: the counts
    table is merged, set-aside and late rows are counted in a metrics log, and
    the top-k zones of every day whose bound the arrivals have passed are
    emitted once to the ``rankings`` log.
    """
    counts = VersionedTable(f"{out_dir}/counts", "day date, pulocationid int, n long")
    progress = VersionedTable(f"{out_dir}/progress", "max_received timestamp_ntz")
    rankings = BatchLog(f"{out_dir}/rankings")
    metrics = BatchLog(f"{out_dir}/metrics")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _classify(batch.select("pickup_at", "pulocationid", "received_at", F.to_date("pickup_at").alias("day")), "day",
                         F.to_date("pickup_at").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"),
                         "2 DAYS").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary = rows.agg(F.max("received_at").alias("m"),
                               F.count(F.when(F.col("_status") == "outside", 1)).alias("outside"),
                               F.count(F.when(F.col("_status") == "late", 1)).alias("late"),
                               F.count(F.when(F.col("_status") == "counted", 1)).alias("counted")).first()
            fresh = (rows.where(F.col("_status") == "counted")
                     .groupBy("day", "pulocationid").agg(F.count(F.lit(1)).alias("n")))
            prev = counts.read(spark, before=batch_id)
            merged = fresh if prev is None else prev.unionByName(fresh)
            merged = merged.groupBy("day", "pulocationid").agg(F.sum("n").alias("n"))
            counts.write(merged, batch_id)
            before = _progress(progress, spark, batch_id)
            seen = max([t for t in (before, summary["m"]) if t is not None], default=None)
            progress.write(small_table(spark, [(seen,)], "max_received timestamp_ntz"), batch_id)
            metrics.write(small_table(
                spark, [(batch_id, summary["outside"], summary["late"], summary["counted"])],
                "batch_id long, outside_window long, late long, counted long"), batch_id)
            if seen is not None:
                closes = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 3 DAYS")
                closed = closes <= F.lit(seen).cast("timestamp_ntz")
                if before is not None:
                    closed = closed & (closes > F.lit(before).cast("timestamp_ntz"))
                final = counts.read(spark, before=batch_id + 1).where(closed)
                rankings.write(top_k(final, "pulocationid", k, partition_by=["day"]).select(
                    "day", F.col("rank").cast("int").alias("rank"), "pulocationid", "n"), batch_id)
        finally:
            rows.unpersist()

    run_available(stream, process, checkpoint)
    return counts, rankings, metrics


def stream_pickups_per_day_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed trips per pickup day and zone under the two-day lateness rule; final counts."""
    base = out_dir or run_dir(spark, "pickups_per_day_zone")
    counts, _, _ = count_pickups_by_day_zone(table_stream(spark, tables_dir), base, f"{base}/checkpoint")
    return counts.read(spark)


def stream_top_zones_per_day(spark: SparkSession, tables_dir: str, k: int = 3, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The k busiest zones per day under the lateness rule, ranked by the final counts.

    The rankings emitted as days closed stay in the log beside the counts. They equal the result
    if files arrive in order; a row that was received in time but lands in a later file changes
    the counts after its day's ranking went out.
    """
    base = out_dir or run_dir(spark, "top_zones_per_day")
    stream = table_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    counts, _, _ = count_pickups_by_day_zone(stream, base, f"{base}/checkpoint", k)
    final = counts.read(spark)
    if final is None:
        return small_table(spark, [], "day date, rank int, pulocationid int, n long")
    return top_k(final, "pulocationid", k, partition_by=["day"]).select(
        "day", F.col("rank").cast("int").alias("rank"), "pulocationid", "n")


def count_hourly_pickups(stream: DataFrame, out_dir: str, checkpoint: str):
    """Streamed trip counts and riders per one-hour pickup window, accepting rows that arrive
    before the window end + 6 hours; closed windows are emitted once to the ``closed`` log."""
    state = VersionedTable(f"{out_dir}/windows",
                           "window_start timestamp_ntz, n long, riders_sum double, riders_n long")
    progress = VersionedTable(f"{out_dir}/progress", "max_received timestamp_ntz")
    closed_log = BatchLog(f"{out_dir}/closed")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = F.date_trunc("hour", F.col("pickup_at")).cast("timestamp_ntz")
        rows = _classify(batch.withColumn("window_start", start), "window_start",
                         start + F.expr("INTERVAL 1 HOUR"), "6 HOURS")
        fresh = (rows.where(F.col("_status") == "counted").groupBy("window_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("passenger_count").alias("riders_sum"),
                      F.count("passenger_count").alias("riders_n")))
        prev = state.read(spark, before=batch_id)
        merged = fresh if prev is None else prev.unionByName(fresh)
        merged = merged.groupBy("window_start").agg(F.sum("n").alias("n"), F.sum("riders_sum").alias("riders_sum"),
                                                    F.sum("riders_n").alias("riders_n"))
        state.write(merged, batch_id)
        before = _progress(progress, spark, batch_id)
        m = batch.agg(F.max("received_at")).first()[0]
        seen = max([t for t in (before, m) if t is not None], default=None)
        progress.write(small_table(spark, [(seen,)], "max_received timestamp_ntz"), batch_id)
        if seen is not None:
            closes = F.col("window_start") + F.expr("INTERVAL 7 HOURS")
            cond = closes <= F.lit(seen).cast("timestamp_ntz")
            if before is not None:
                cond = cond & (closes > F.lit(before).cast("timestamp_ntz"))
            closed_log.write(_hourly_output(state.read(spark, before=batch_id + 1).where(cond)), batch_id)

    run_available(stream, process, checkpoint)
    return state, closed_log


def _hourly_output(state_df: DataFrame) -> DataFrame:
    return state_df.select("window_start", "n",
                           F.when(F.col("riders_n") > 0, F.col("riders_sum")).alias("riders"))


def stream_hourly_pickups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed trips per one-hour pickup window, rows accepted up to six hours after the window."""
    base = out_dir or run_dir(spark, "hourly_pickups")
    state, _ = count_hourly_pickups(table_stream(spark, tables_dir), base, f"{base}/checkpoint")
    final = state.read(spark)
    if final is None:
        return small_table(spark, [], "window_start timestamp_ntz, n long, riders double")
    return _hourly_output(final)


STREAM_PICKUPS_PER_DAY_ZONE_SQL = """
SELECT CAST(pickup_at AS DATE) AS day, pulocationid, count(*) AS n FROM trips
WHERE pickup_at >= TIMESTAMP '2026-03-01' AND pickup_at < TIMESTAMP '2026-04-01'
  AND received_at < CAST(CAST(pickup_at AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY 1, 2
"""

STREAM_TOP_ZONES_PER_DAY_SQL = """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, pulocationid) AS INTEGER) AS rank,
       pulocationid, n
FROM (""" + STREAM_PICKUPS_PER_DAY_ZONE_SQL + """) QUALIFY rank <= 3
"""

STREAM_HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', pickup_at) AS window_start, count(*) AS n, sum(passenger_count) AS riders FROM trips
WHERE pickup_at >= TIMESTAMP '2026-03-01' AND pickup_at < TIMESTAMP '2026-04-01'
  AND received_at < date_trunc('hour', pickup_at) + INTERVAL 7 HOUR
GROUP BY 1
"""

STREAM_TRIP_UPSERT_SQL = """
SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
"""
