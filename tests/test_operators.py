"""Generic operators on small inputs the tests build, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.rows import row_average, row_total, smaller_of, threshold_label
from quarry.functions.text import split_fields
from quarry.operators.aggregates import column_range, latest_per_key, population_stddev, sum_count_mean
from quarry.operators.frequency import frequency_where, preview, sort_counts, value_counts
from quarry.operators.profiling import detect_numeric, feature_index, profile
from quarry.operators.relational import (filter_at_least, filter_contains, filter_equal, filter_not_equal,
                                         rename_columns, select_positions, union_all)
from quarry.operators.sampling import train_test_split


def test_letter_frequencies(spark):
    letters = "k m p k z m k p x k m p".split()
    df = spark.createDataFrame([(x,) for x in letters], "letter string")
    got = {r["letter"]: r["n"] for r in value_counts(df, "letter").collect()}
    assert got["k"] == 4 and got["m"] == got["p"] == 3 and got["z"] == 1
    ranked = sort_counts(value_counts(df, "letter"), "letter").orderBy("rank").collect()
    assert [r["letter"] for r in ranked[:3]] == ["k", "m", "p"]


def test_enrolment_sum_count_mean(spark):
    df = spark.createDataFrame([("Algebra", 30.0), ("Biology", 12.0), ("Drawing", 18.0)], "course string, n double")
    r = sum_count_mean(df, "n").first()
    assert (r["n_sum"], r["n_count"], r["n_mean"]) == (60.0, 3, 20.0)


def test_population_stddev_and_range(spark):
    df = spark.createDataFrame([(float(x),) for x in (2, 4, 4, 4, 5, 5, 7, 9)], "v double")
    assert population_stddev(df, ["v"]).first()[0] == pytest.approx(2.0)
    assert tuple(column_range(df, ["v"]).first()) == (2.0, 9.0)


def test_numeric_detection_modes(spark):
    df = spark.createDataFrame([(1, "-1", "1"), (2, "2", "x")], "o int, a string, b string").select("a", "b", "o")
    all_rows = {r["feature"]: r["is_numeric"] for r in detect_numeric(df.select("a", "b")).collect()}
    first = {r["feature"]: r["is_numeric"] for r in detect_numeric(df, "first_row", "o").collect()}
    assert all_rows == {"a": True, "b": False}
    assert first["a"] is False and first["b"] is True


def test_profile_parses_numeric_text_columns(spark):
    df = spark.createDataFrame([("1.5", "x", 3), (" 2.5", "y", None)], "a string, b string, c int")
    rows = {r["feature"]: r for r in profile(df).collect()}
    assert rows["a"]["is_numeric"] and rows["a"]["mean"] == 2.0 and rows["a"]["stddev"] == 0.5
    assert not rows["b"]["is_numeric"] and rows["c"]["n"] == 1
    assert [tuple(r) for r in feature_index(df).collect()] == [(1, "a"), (2, "b"), (3, "c")]


def test_row_functions_and_labels(spark):
    df = spark.createDataFrame([([90.0, 0.0, 60.0], 10, 20), ([], None, 5)], "s array<double>, x int, y int")
    r = df.select(row_total("s").alias("t"), row_average("s").alias("a"),
                  threshold_label(row_average("s")).alias("l"), smaller_of("x", "y").alias("m")).collect()
    assert (r[0]["t"], r[0]["a"], r[0]["l"], r[0]["m"]) == (150.0, 50.0, "Fail", 10)
    assert (r[1]["t"], r[1]["a"], r[1]["l"], r[1]["m"]) == (0.0, None, None, 5)


def test_filters_projections_and_union(spark):
    df = spark.createDataFrame([(1, "2026-03-02 10:00", 12.0, 0.0), (2, "2026-03-03 09:00", 9.99, 1.0)],
                               "id int, ts string, total double, p double")
    assert filter_contains(df, ["ts"], "2026-03-02").count() == 1
    assert filter_at_least(df, "total", 10).count() == 1
    assert filter_not_equal(df, "p", 0).count() == 1 and filter_equal(df, "id", 2).count() == 1
    assert select_positions(df, [3, 1]).columns == ["total", "id"]
    assert rename_columns(df, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    assert union_all(df, df).count() == 4
    freq = frequency_where(df, "p", F.col("total") >= 10).collect()
    assert [(r["p"], r["n"]) for r in freq] == [(0.0, 1)]


def test_later_row_replaces_earlier_and_preview_order(spark):
    df = spark.createDataFrame([(1, 1, 300.0), (2, 2, 300.0), (1, 3, 100.0)], "id int, pos int, total double")
    got = {r["id"]: r["total"] for r in latest_per_key(df, "id", "pos").collect()}
    assert got == {1: 100.0, 2: 300.0}
    assert [r["pos"] for r in preview(df, 2, "pos").collect()] == [1, 2]


def test_keyed_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    train, test = train_test_split(df, key="k")
    assert train.count() + test.count() == 5000
    assert train.join(test, "k").count() == 0
    assert abs(test.count() / 5000 - 0.2) < 0.03


def test_top_k_for_selected_days_in_one_scan(spark, small_dir):
    from quarry.operators.frequency import top_k_per_day
    from quarry.plans.trips import trips
    t = trips(spark, small_dir)
    got = top_k_per_day(t, "pickup_at", "pulocationid", 3, days=["2026-03-02", "2026-03-10"])
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r["day"].isoformat() for r in got.collect()} == {"2026-03-02", "2026-03-10"}


def test_shuffle_join_fallbacks_give_the_same_answers(spark):
    import numpy as np

    from quarry.operators.aggregates import exact_quantiles
    from quarry.operators.joins import join_small
    rows = [(g, float(v)) for g in ("a", "b", None) for v in range(0, 300, 7)] + [("a", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    broadcast = {r["g"]: tuple(r) for r in exact_quantiles(df, ["g"], "v", (0.3, 0.5), ("x", "y"),
                                                           accuracy=10).collect()}
    shuffled = {r["g"]: tuple(r) for r in exact_quantiles(df, ["g"], "v", (0.3, 0.5), ("x", "y"),
                                                          accuracy=10, broadcast_limit=0).collect()}
    assert broadcast == shuffled
    for g in ("a", "b", None):
        vs = np.array(sorted(v for k, v in rows if k == g))
        assert shuffled[g][3] == pytest.approx(float(np.quantile(vs, 0.3)))
    small = spark.createDataFrame([("a", 1), (None, 2)], "g string, w int")
    for limit in (0, 100):
        got = sorted((r["g"] or "", r["w"]) for r in join_small(df, small, "g", limit=limit, null_safe=True)
                     .select("g", "w").distinct().collect())
        assert got == [("", 2), ("a", 1)]


def test_fields_are_split_at_the_separator_as_written(spark):
    for sep in (",", "|", ".", "\t", "\\", "||", "a", "\\E", "é"):
        df = spark.createDataFrame([(sep.join(["", "x", "1+", ""]),)], "line string")
        assert df.select(split_fields("line", sep)).first()[0] == ["", "x", "1+", ""]
