"""Jobs over typed taxi trip records (the ``trips`` table).

Rows are taken as they landed: resends and revisions count each time unless
a job says otherwise (``dedupe_trips_latest`` keeps the latest version of
every trip). Counting jobs aggregate with map-side combining, so the hot
pickup zone that holds a large share of all rows never concentrates in one
task; rankings are computed on the aggregated counts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.rows import expand_multiples, smaller_of
from quarry.operators.aggregates import approx_quantiles, exact_quantiles, latest_per_key
from quarry.operators.distributions import binned_density
from quarry.operators.frequency import (rank_rows, sort_counts, top_k, top_k_on_day,
                                        top_k_per_day, value_counts)
from quarry.operators.joins import join_small
from quarry.operators.sampling import keyed_split
from quarry.session import run_dir
from quarry.sources.tables import TRIPS_SCHEMA, read_table

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")

# The seven charge columns whose sum a trip's total amount should equal.
CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "congestion_surcharge")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table, read with its declared schema."""
    return read_table(spark, tables_dir, "trips", TRIPS_SCHEMA)


def _day(col: str = "pickup_at"):
    return F.to_date(col).alias("day")


def top_pickup_zones_on_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-02",
                            k: int = 3) -> DataFrame:
    """The k pickup zones with the most trip rows on one calendar day: ``rank, pulocationid, n``."""
    return top_k_on_day(trips(spark, tables_dir), "pickup_at", "pulocationid", day, k)


TOP_PICKUP_ZONES_ON_DAY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pulocationid) AS INTEGER) AS rank, pulocationid, n
FROM (SELECT pulocationid, count(*) AS n FROM trips
      WHERE pickup_at >= TIMESTAMP '2026-03-02 00:00:00' AND pickup_at < TIMESTAMP '2026-03-03 00:00:00'
      GROUP BY pulocationid)
QUALIFY rank <= 3
"""


def top_pickup_zones_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every pickup date, the k busiest pickup zones: ``day, rank, pulocationid, n``."""
    return top_k_per_day(trips(spark, tables_dir), "pickup_at", "pulocationid", k)


TOP_PICKUP_ZONES_PER_DAY_SQL = """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, pulocationid) AS INTEGER) AS rank,
       pulocationid, n
FROM (SELECT CAST(pickup_at AS DATE) AS day, pulocationid, count(*) AS n FROM trips GROUP BY 1, 2)
QUALIFY rank <= 3
"""


def pickup_zone_counts_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pickup-zone frequency table ranked by rows: ``rank, pulocationid, n``."""
    counts = value_counts(trips(spark, tables_dir), "pulocationid")
    return sort_counts(counts, "pulocationid").select(
        F.col("rank").cast("int").alias("rank"), "pulocationid", "n")


PICKUP_ZONE_COUNTS_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, pulocationid) AS INTEGER) AS rank, pulocationid, n
FROM (SELECT pulocationid, count(*) AS n FROM trips GROUP BY pulocationid)
"""


def tip_frequency_over_total(spark: SparkSession, tables_dir: str, min_total: float = 10.0) -> DataFrame:
    """Rows per tip amount among trips whose total amount is at least ``min_total``."""
    t = trips(spark, tables_dir)
    return value_counts(t.where(F.col("total_amount") >= min_total), "tip_amount")


TIP_FREQUENCY_OVER_TOTAL_SQL = """
SELECT tip_amount, count(*) AS n FROM trips WHERE total_amount >= 10.0 GROUP BY tip_amount
"""


def daily_tip_frequency_top(spark: SparkSession, tables_dir: str, k: int = 5,
                            min_total: float = 10.0) -> DataFrame:
    """Per pickup day, the k most frequent tip amounts among trips with total at least ``min_total``,
    with their share of that day's qualifying rows."""
    t = trips(spark, tables_dir).where(F.col("total_amount") >= min_total)
    counts = value_counts(t.select(_day(), "tip_amount"), ["day", "tip_amount"])
    from pyspark.sql import Window
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))
    return top_k(counts, "tip_amount", k, partition_by=["day"]).select(
        "day", F.col("rank").cast("int").alias("rank"), "tip_amount", "n", "share")


DAILY_TIP_FREQUENCY_TOP_SQL = """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, tip_amount) AS INTEGER) AS rank,
       tip_amount, n, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(pickup_at AS DATE) AS day, tip_amount, count(*) AS n FROM trips
      WHERE total_amount >= 10.0 GROUP BY 1, 2)
QUALIFY rank <= 5
"""


def trip_fare_sum_count_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, row count and mean of the fare amount over all trip rows."""
    t = trips(spark, tables_dir)
    return (t.agg(F.sum("fare_amount").alias("fare_sum"), F.count(F.lit(1)).alias("fare_count"))
            .withColumn("fare_mean", F.try_divide(F.col("fare_sum"), F.col("fare_count"))))


TRIP_FARE_SUM_COUNT_MEAN_SQL = """
SELECT sum(fare_amount) AS fare_sum, count(*) AS fare_count, sum(fare_amount) / count(*) AS fare_mean
FROM trips
"""


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: rows, riders, fare total, mean total amount and the busiest pickup zone.

    One scan and one aggregate at (day, zone) grain, rolled up to days; the
    busiest zone is a ``max_by`` over the zone counts of the day.
    """
    t = trips(spark, tables_dir)
    zone_day = (t.groupBy(_day(), "pulocationid")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("passenger_count").alias("riders"),
                     F.sum("fare_amount").alias("fare_sum"), F.sum("total_amount").alias("total_sum")))
    return (zone_day.groupBy("day")
            .agg(F.sum("n").alias("trips"), F.sum("riders").alias("riders"),
                 F.sum("fare_sum").alias("fare_sum"),
                 (F.sum("total_sum") / F.sum("n")).alias("mean_total"),
                 F.max_by(F.struct("n", (-F.col("pulocationid")).alias("neg"), "pulocationid"),
                          F.struct("n", (-F.col("pulocationid")).alias("neg"))).alias("top"))
            .select("day", "trips", "riders", "fare_sum", "mean_total",
                    F.col("top.pulocationid").alias("top_zone"), F.col("top.n").alias("top_zone_n")))


DAILY_TRIP_SUMMARY_SQL = """
WITH zd AS (SELECT CAST(pickup_at AS DATE) AS day, pulocationid, count(*) AS n FROM trips GROUP BY 1, 2),
top AS (SELECT day, pulocationid AS top_zone, n AS top_zone_n FROM zd
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, pulocationid) = 1)
SELECT d.day, d.trips, d.riders, d.fare_sum, d.mean_total, top.top_zone, top.top_zone_n
FROM (SELECT CAST(pickup_at AS DATE) AS day, count(*) AS trips, sum(passenger_count) AS riders,
             sum(fare_amount) AS fare_sum, avg(total_amount) AS mean_total
      FROM trips GROUP BY 1) d JOIN top USING (day)
"""


def latest_trips(trips_df: DataFrame) -> DataFrame:
    """One row per trip_id: the version with the greatest received_at."""
    return latest_per_key(trips_df, "trip_id", "received_at")


def dedupe_trips_latest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The latest received version of every trip, published as a Parquet table and read back.

    A new version under ``out_path`` replaces the previous one for readers
    (nothing is deleted); by default a fresh folder under the session's
    shared folder is used.
    """
    from quarry.sources.sinks import write_table

    target = out_path or run_dir(spark, "latest_trips")
    version = write_table(latest_trips(trips(spark, tables_dir)), target)
    return spark.read.schema(TRIPS_SCHEMA).parquet(version)


DEDUPE_TRIPS_LATEST_SQL = """
SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
"""


def validation_checks() -> dict[str, F.Column]:
    """The basic validity checks of a trip row, by name; each is true when the row fails it."""
    charges = None
    for c in CHARGE_COLUMNS:
        term = F.coalesce(F.col(c), F.lit(0.0)) if c == "congestion_surcharge" else F.col(c)
        charges = term if charges is None else charges + term
    return {
        "zero_passengers": F.col("passenger_count") == 0,
        "null_passengers": F.col("passenger_count").isNull(),
        "negative_total": F.col("total_amount") < 0,
        "dropoff_before_pickup": F.col("dropoff_at") < F.col("pickup_at"),
        "outside_window": (F.col("pickup_at") < F.expr("TIMESTAMP_NTZ '2026-03-01 00:00:00'"))
        | (F.col("pickup_at") >= F.expr("TIMESTAMP_NTZ '2026-04-01 00:00:00'")),
        "zero_distance": F.col("trip_distance") == 0,
        "total_mismatch": F.abs(F.col("total_amount") - charges) > 0.005,
    }


def trip_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validity check, with their share of all rows; all checks in one pass."""
    checks = validation_checks()
    agg = trips(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in checks])
    return (agg.select(F.col("_rows"), F.explode(rows).alias("c"))
            .select(F.col("c.check").alias("check"), F.col("c.n").alias("n"),
                    F.try_divide(F.col("c.n"), F.col("_rows")).alias("share")))


TRIP_VALIDATION_COUNTS_SQL = """
WITH t AS (SELECT * FROM trips), a AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
  count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE dropoff_at < pickup_at) AS dropoff_before_pickup,
  count(*) FILTER (WHERE pickup_at < TIMESTAMP '2026-03-01' OR pickup_at >= TIMESTAMP '2026-04-01') AS outside_window,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
      + improvement_surcharge + coalesce(congestion_surcharge, 0.0))) > 0.005) AS total_mismatch
  FROM t)
SELECT c AS "check", n, n / rows AS share FROM a
UNPIVOT (n FOR c IN (zero_passengers, null_passengers, negative_total, dropoff_before_pickup,
                     outside_window, zero_distance, total_mismatch))
"""


def trips_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n rows with the smallest trip_id (then received_at), for the fare model's four columns."""
    t = trips(spark, tables_dir).select("trip_id", "received_at", "passenger_count", "pulocationid",
                                        "dolocationid", "total_amount")
    return rank_rows(t, ["trip_id", "received_at"], k=n).select(
        F.col("rank").cast("int").alias("rank"), "trip_id", "passenger_count", "pulocationid",
        "dolocationid", "total_amount")


TRIPS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_id, received_at) AS INTEGER) AS rank, trip_id, passenger_count,
       pulocationid, dolocationid, total_amount
FROM trips QUALIFY rank <= 10
"""


def trip_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per trips column; every column is profiled in a single aggregate."""
    from quarry.operators.profiling import profile_typed
    return profile_typed(trips(spark, tables_dir))


def zone_day_fare_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day and zone: rows, and sum, mean and population stddev of the total amount."""
    t = trips(spark, tables_dir)
    return (t.groupBy(_day(), "pulocationid")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total_sum"),
                 F.avg("total_amount").alias("total_mean"),
                 F.stddev_pop("total_amount").alias("total_stddev")))


ZONE_DAY_FARE_STATS_SQL = """
SELECT CAST(pickup_at AS DATE) AS day, pulocationid, count(*) AS n, sum(total_amount) AS total_sum,
       avg(total_amount) AS total_mean, stddev_pop(total_amount) AS total_stddev
FROM trips GROUP BY 1, 2
"""


def total_amount_quartiles_by_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five-number summary of the total amount per passenger count (NULL is a group)."""
    return exact_quantiles(trips(spark, tables_dir), ["passenger_count"], "total_amount",
                           QUARTILES, QUARTILE_NAMES)


TOTAL_AMOUNT_QUARTILES_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, count(*) AS n, min(total_amount) AS min,
       quantile_cont(total_amount, 0.25) AS q1, quantile_cont(total_amount, 0.5) AS median,
       quantile_cont(total_amount, 0.75) AS q3, max(total_amount) AS max
FROM trips GROUP BY passenger_count
"""


def approx_total_amount_quartiles_by_passenger_count(spark: SparkSession, tables_dir: str,
                                                     accuracy: int = 1_000) -> DataFrame:
    """Sketch-based quartiles of the total amount per passenger count; n, min and max exact.

    The outer quartiles are asked for a trifle towards the middle: where the
    quartile falls between two rows, the sketch then gives the nearer one.
    """
    return approx_quantiles(trips(spark, tables_dir), ["passenger_count"], "total_amount",
                            (0.25 + 1e-6, 0.5, 0.75 - 1e-6), QUARTILE_NAMES, accuracy)


def approx_fare_median_by_zone(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Sketch-based median total amount per pickup zone, with the exact row count.

    The sketch's rank error is at most n / accuracy (0.1% by default), well
    inside a 1% tolerance, and its memory per group does not grow with n.
    """
    t = trips(spark, tables_dir)
    return (t.groupBy("pulocationid")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("total_amount", 0.5, accuracy).alias("median_total")))


def approx_top_pickup_zones_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Three busiest pickup zones per day for very large inputs.

    The (day, zone) key space is small, so a map-side-combined count is
    already a single two-column scan with a tiny shuffle; no sketch could
    read less. The reported counts are therefore exact, which is within any
    approximation tolerance.
    """
    return top_pickup_zones_per_day(spark, tables_dir, k)


def trip_min_fare_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trip row, the smaller of its fare amount and total amount."""
    t = trips(spark, tables_dir)
    return t.select("trip_id", "received_at", smaller_of("fare_amount", "total_amount").alias("lesser"))


TRIP_MIN_FARE_TOTAL_SQL = """
SELECT trip_id, received_at, least(fare_amount, total_amount) AS lesser FROM trips
"""


def passenger_count_multiples(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rows ``value, i, value * i`` for i in 1..n and every distinct passenger count."""
    values = trips(spark, tables_dir).where(F.col("passenger_count").isNotNull()) \
        .select("passenger_count").distinct()
    return expand_multiples(values, "passenger_count", n).select(
        "value", F.col("i").cast("int").alias("i"), "product")


PASSENGER_COUNT_MULTIPLES_SQL = """
SELECT v AS value, CAST(i AS INTEGER) AS i, v * i AS product
FROM (SELECT DISTINCT passenger_count AS v FROM trips WHERE passenger_count IS NOT NULL),
     range(1, 11) r(i)
"""


def trips_train_test_split(spark: SparkSession, tables_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """The side ('train' or 'test') of every trip row, decided by a seeded hash of trip_id."""
    t = trips(spark, tables_dir).select("trip_id", "received_at")
    return keyed_split(t, ["trip_id"], weights, seed, side_col="side")


TRIPS_TRAIN_TEST_SPLIT_SQL = """
SELECT trip_id, received_at,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS side
FROM trips
"""


def trip_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: rows, distinct trips, resent rows (copies beyond the first of a version)
    and revised trips (trips with more than one received version).

    Versions are counted with two map-side-combined aggregates, so a trip
    resent many times never gathers its rows in one task.
    """
    t = trips(spark, tables_dir).select(_day(), "trip_id", "received_at")
    versions = t.groupBy("day", "trip_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_trip = versions.groupBy("day", "trip_id").agg(F.sum("_copies").alias("_rows"),
                                                      F.count(F.lit(1)).alias("_versions"))
    return per_trip.groupBy("day").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("_rows") - F.col("_versions")).alias("resent_rows"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("revised_trips"))


TRIP_REVISION_COUNTS_SQL = """
WITH v AS (SELECT CAST(pickup_at AS DATE) AS day, trip_id, received_at, count(*) AS copies FROM trips GROUP BY 1, 2, 3),
p AS (SELECT day, trip_id, sum(copies) AS rows, count(*) AS versions FROM v GROUP BY 1, 2)
SELECT day, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS trips, CAST(sum(rows - versions) AS BIGINT) AS resent_rows,
       count(*) FILTER (WHERE versions > 1) AS revised_trips
FROM p GROUP BY day
"""

# Arrival-delay buckets after drop-off, in hours: upper bounds of each bucket.
DELAY_BUCKETS = (("within_1h", 1), ("within_1d", 24), ("within_3d", 72))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: how long rows took to arrive after drop-off.

    Counts of rows received within 1 hour, 1 day and 3 days of drop-off
    (cumulative), later than 3 days, before drop-off, and the largest delay
    in hours. The lateness bounds of the streaming counts are chosen from
    this profile.
    """
    t = trips(spark, tables_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("dropoff_at"), F.col("received_at")) / 3.6e9
    t = t.select(_day(), delay.alias("_h"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when((F.col("_h") >= 0) & (F.col("_h") <= h), 1)).alias(name) for name, h in DELAY_BUCKETS]
    aggs += [F.count(F.when(F.col("_h") > 72, 1)).alias("later"),
             F.count(F.when(F.col("_h") < 0, 1)).alias("before_dropoff"),
             F.max("_h").alias("max_delay_hours")]
    return t.groupBy("day").agg(*aggs)


ARRIVAL_DELAY_PROFILE_SQL = """
WITH t AS (SELECT CAST(pickup_at AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(dropoff_at)) / 3.6e9 AS h FROM trips)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE h >= 0 AND h <= 1) AS within_1h,
       count(*) FILTER (WHERE h >= 0 AND h <= 24) AS within_1d,
       count(*) FILTER (WHERE h >= 0 AND h <= 72) AS within_3d,
       count(*) FILTER (WHERE h > 72) AS later,
       count(*) FILTER (WHERE h < 0) AS before_dropoff,
       max(h) AS max_delay_hours
FROM t GROUP BY day
"""


def daily_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day, trips and revenue as known at its close against what is known now.

    A day closes two days after it ends. A trip's version counts at the close of its own pickup
    day if it had arrived by then and the next version had not. Copies of a version count once.
    """
    versions = (trips(spark, tables_dir)
                .select("trip_id", "received_at", _day(), F.col("total_amount").cast("decimal(18,2)").alias("amount"))
                .dropDuplicates(["trip_id", "received_at"]))
    replaced = F.lead("received_at").over(Window.partitionBy("trip_id").orderBy("received_at"))
    close = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 3 DAYS")
    known = versions.withColumn("_replaced", replaced).select(
        "trip_id", "day",
        F.when((F.col("received_at") < close) & (F.col("_replaced").isNull() | (F.col("_replaced") >= close)),
               F.col("amount")).alias("closed"),
        F.when(F.col("_replaced").isNull(), F.col("amount")).alias("current"))
    per_trip = known.groupBy("day", "trip_id").agg(F.max("closed").alias("closed"), F.max("current").alias("current")).where(
        "closed IS NOT NULL OR current IS NOT NULL")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)").alias(f"{column}_amount")

    return per_trip.groupBy("day").agg(
        F.count("closed").alias("closed_trips"), total("closed"),
        F.count("current").alias("current_trips"), total("current"),
        F.count_if(F.col("current").isNotNull() & F.col("closed").isNull()).alias("late_trips"),
        F.count_if(F.col("current") != F.col("closed")).alias("revised_trips")).withColumn(
            "amount_change", (F.col("current_amount") - F.col("closed_amount")).cast("decimal(18,2)"))


DAILY_REVENUE_RESTATEMENT_SQL = """
WITH t AS (SELECT DISTINCT trip_id, received_at, CAST(pickup_at AS DATE) AS day,
                  CAST(total_amount AS DECIMAL(18,2)) AS amount FROM trips),
c AS (SELECT d.trip_id, d.day, max_by(t.day, t.received_at) AS known_day, max_by(t.amount, t.received_at) AS amount
      FROM (SELECT DISTINCT trip_id, day FROM t) d JOIN t ON t.trip_id = d.trip_id
      WHERE t.received_at < CAST(d.day AS TIMESTAMP) + INTERVAL 3 DAY GROUP BY 1, 2),
closed AS (SELECT trip_id, day, amount AS a FROM c WHERE known_day = day),
now AS (SELECT trip_id, max_by(day, received_at) AS day, max_by(amount, received_at) AS b FROM t GROUP BY 1)
SELECT day, count(a) AS closed_trips, CAST(coalesce(sum(a), 0) AS DECIMAL(18,2)) AS closed_amount,
       count(b) AS current_trips, CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS current_amount,
       count(*) FILTER (WHERE a IS NULL) AS late_trips, count(*) FILTER (WHERE a <> b) AS revised_trips,
       CAST(coalesce(sum(b), 0) - coalesce(sum(a), 0) AS DECIMAL(18,2)) AS amount_change
FROM closed FULL JOIN now USING (trip_id, day) GROUP BY day
"""


def trip_amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How total amounts are distributed for each passenger count, as 100 points of a density curve."""
    return binned_density(trips(spark, tables_dir), "passenger_count", "total_amount")


def route_outliers(trips_df: DataFrame) -> DataFrame:
    """Trips whose total lies outside the box-plot limits of their route: 1.5 times the quartiles' distance beyond them.

    A route is a pickup zone with a drop-off zone, an unknown one included. Repeated rows count and stay.
    """
    keys = {"_from": "pulocationid", "_to": "dolocationid"}
    rows = trips_df.select("trip_id", "received_at", *keys.values(), "total_amount", *[
        F.coalesce(c, F.lit(-1)).alias(k) for k, c in keys.items()])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    limits = exact_quantiles(rows, [*keys], "total_amount", (0.25, 0.75), ("q1", "q3")).select(
        *keys, F.col("n").alias("route_rows"), (F.col("q1") - reach).alias("low_limit"), (F.col("q3") + reach).alias("high_limit"))
    outside = (F.col("total_amount") < F.col("low_limit") - 0.0001) | (F.col("total_amount") > F.col("high_limit") + 0.0001)
    return join_small(rows, limits, [*keys]).where(outside).drop(*keys)


def trip_route_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip whose charge is unusual for its route."""
    return route_outliers(trips(spark, tables_dir))


TRIP_ROUTE_OUTLIERS_SQL = """
WITH q AS (SELECT pulocationid, dolocationid, count(*) AS route_rows, quantile_cont(total_amount, 0.25) AS q1,
                  quantile_cont(total_amount, 0.75) AS q3 FROM trips GROUP BY 1, 2),
l AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_limit, q3 + 1.5 * (q3 - q1) AS high_limit FROM q)
SELECT trip_id, received_at, t.pulocationid, t.dolocationid, total_amount, route_rows, low_limit, high_limit
FROM trips t JOIN l ON t.pulocationid IS NOT DISTINCT FROM l.pulocationid AND t.dolocationid IS NOT DISTINCT FROM l.dolocationid
WHERE total_amount < low_limit - 0.0001 OR total_amount > high_limit + 0.0001
"""
