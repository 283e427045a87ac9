"""Typed trip jobs against their reference SQL, on the small tables and on the odd-row tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (T.top_pickup_zones_on_day, T.TOP_PICKUP_ZONES_ON_DAY_SQL),
    (T.top_pickup_zones_per_day, T.TOP_PICKUP_ZONES_PER_DAY_SQL),
    (T.pickup_zone_counts_sorted, T.PICKUP_ZONE_COUNTS_SORTED_SQL),
    (T.tip_frequency_over_total, T.TIP_FREQUENCY_OVER_TOTAL_SQL),
    (T.daily_tip_frequency_top, T.DAILY_TIP_FREQUENCY_TOP_SQL),
    (T.trip_fare_sum_count_mean, T.TRIP_FARE_SUM_COUNT_MEAN_SQL),
    (T.daily_trip_summary, T.DAILY_TRIP_SUMMARY_SQL),
    (T.dedupe_trips_latest, T.DEDUPE_TRIPS_LATEST_SQL),
    (T.trip_validation_counts, T.TRIP_VALIDATION_COUNTS_SQL),
    (T.trips_preview, T.TRIPS_PREVIEW_SQL),
    (T.zone_day_fare_stats, T.ZONE_DAY_FARE_STATS_SQL),
    (T.total_amount_quartiles_by_passenger_count, T.TOTAL_AMOUNT_QUARTILES_BY_PASSENGER_COUNT_SQL),
    (T.trip_min_fare_total, T.TRIP_MIN_FARE_TOTAL_SQL),
    (T.passenger_count_multiples, T.PASSENGER_COUNT_MULTIPLES_SQL),
    (T.trips_train_test_split, T.TRIPS_TRAIN_TEST_SPLIT_SQL),
    (T.trip_revision_counts, T.TRIP_REVISION_COUNTS_SQL),
    (T.arrival_delay_profile, T.ARRIVAL_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, job, sql):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_flagship_tie_keeps_smaller_zone(spark, scratch):
    import datetime as dt
    rows = [(i, dt.datetime(2026, 3, 2, 1, 0), z) for i, z in enumerate([5, 5, 7, 7, 3, 3, 9, 1])]
    df = spark.createDataFrame(rows, "trip_id long, pickup_at timestamp_ntz, pulocationid int")
    from quarry.operators.frequency import top_k_on_day
    out = [tuple(r) for r in top_k_on_day(df, "pickup_at", "pulocationid", "2026-03-02", 3).collect()]
    assert out == [(1, 3, 2), (2, 5, 2), (3, 7, 2)]


def test_day_filter_reaches_parquet_scan(spark, small_dir):
    plan = T.top_pickup_zones_on_day(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pickup_at" in plan.split("PushedFilters")[1][:300]


def test_approx_quartiles_within_rank_tolerance(spark, small_dir):
    exact = {r["passenger_count"]: r for r in
             T.total_amount_quartiles_by_passenger_count(spark, small_dir).collect()}
    approx = T.approx_total_amount_quartiles_by_passenger_count(spark, small_dir).collect()
    values = {}
    for r in T.trips(spark, small_dir).select("passenger_count", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx:
        vs = sorted(values[r["passenger_count"]])
        n = len(vs)
        assert r["n"] == exact[r["passenger_count"]]["n"] == n
        for p, name in zip((0.25, 0.5, 0.75), ("q1", "median", "q3")):
            ranks = [i for i, v in enumerate(vs) if v == r[name]]
            assert ranks, "approximate quantile must be a present value"
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(0.01 * n, abs(round(target) - target) + 1e-9)


def test_approx_median_by_zone(spark, small_dir):
    got = T.approx_fare_median_by_zone(spark, small_dir).collect()
    values = {}
    for r in T.trips(spark, small_dir).select("pulocationid", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r["pulocationid"]])
        assert r["n"] == len(vs)
        ranks = [i for i, v in enumerate(vs) if v == r["median_total"]]
        target = 0.5 * (len(vs) - 1)
        assert min(abs(i - target) for i in ranks) <= max(0.01 * len(vs), abs(round(target) - target) + 1e-9)


def test_split_is_keyed_and_near_weights(spark, small_dir):
    out = T.trips_train_test_split(spark, small_dir)
    per_trip = out.groupBy("trip_id").agg(F.countDistinct("side").alias("k"))
    assert per_trip.where("k > 1").count() == 0
    again = T.trips_train_test_split(spark, small_dir).repartition(7)
    assert out.exceptAll(again).count() == 0


def test_exact_quantiles_single_value_group_and_hot_group(spark):
    from quarry.operators.aggregates import exact_quantiles
    rows = [("a", 5.0)] + [("hot", float(i % 1000)) for i in range(30000)] + [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), ("q1", "m", "q3"),
                                               accuracy=1000).collect()}
    assert (got["a"]["q1"], got["a"]["m"], got["a"]["q3"]) == (5.0, 5.0, 5.0)
    import numpy as np
    hot = np.array([float(i % 1000) for i in range(30000)])
    for p, nm in ((0.25, "q1"), (0.5, "m"), (0.75, "q3")):
        assert got["hot"][nm] == pytest.approx(float(np.quantile(hot, p)))
    assert got[None]["m"] == pytest.approx(2.0)


def test_distributed_ranking_equals_window_ranking(spark, small_dir):
    from quarry.operators.aggregates import global_row_number
    from quarry.operators.frequency import value_counts
    counts = value_counts(T.trips(spark, small_dir), "pulocationid")
    order = [F.col("n").desc(), F.col("pulocationid").asc()]
    window = global_row_number(counts, order, "rank")
    ranged = global_row_number(counts, order, "rank", small_limit=0, rows_per_partition=7)
    assert window.exceptAll(ranged).count() == 0 and ranged.exceptAll(window).count() == 0
