"""Comparisons, densities and model jobs, each against a plain calculation."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F
from quarry.operators.ml import fit_tree_regressor, fit_weighted_tree_regressor, load_model
from quarry.operators.sampling import hash_uniform
from quarry.plans import fares
from quarry.plans.gradebook import course_standing
from quarry.plans.trips import TRIP_ROUTE_OUTLIERS_SQL, trip_route_outliers, trips
from quarry.plans.wine_comparison import (WINE_FEATURE_CORRELATIONS_SQL, delivery_drift, feature_correlations,
                                          wine_feature_correlations)
from tests.oracle import assert_same


def wine(spark, files):
    """Member lines from (archive, day, member, text)."""
    rows = [(a, dt.datetime(2026, 3, day), m, i, line) for a, day, m, text in files for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "archive string, modified_at timestamp_ntz, member string, line_no int, line string")


def test_correlations_equal_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(wine_feature_correlations(spark, folder), WINE_FEATURE_CORRELATIONS_SQL, folder)


def test_correlations_with_offsets_and_gaps(spark):
    rng = random.Random(4)
    rows = [(1e9 + rng.random(), 5e8 - rng.random(), 7.0) for _ in range(300)]
    one = '"a";"b";"k"\n' + "\n".join(f"{a!r};{b!r};{k}" for a, b, k in rows[:150])
    two = '"k";"b";"a";"b"\n' + "\n".join(f"{k};{b!r};{a!r};99" for a, b, k in rows[150:]) + "\n\nNA;1;;3\n7;2"
    got = {r[1:3]: r[3:] for r in map(tuple, feature_correlations(wine(spark, [("x", 1, "m.csv", one), ("y", 1, "m.csv", two)])).collect())}
    a, b, _ = zip(*rows)
    assert set(got) == {("a", "b"), ("a", "k"), ("b", "k")}
    assert got["a", "b"][0] == 300 and math.isclose(got["a", "b"][1], statistics.correlation(a, b), abs_tol=1e-6)
    assert got["a", "k"] == (300, None) and got["b", "k"] == (301, None)


def test_drift_names_added_removed_and_moved_columns(spark):
    files = [("b", 1, "m.csv", '"x";"y";"z"\n1;5;5\n3;5;NA'), ("a", 2, "m.csv", '"y";"x";"w";"y"\n7;6;;1\n8;6;;1'),
             ("c", 2, "m.csv", "y"), ("d", 1, "n.csv", "q\n1"), ("e", 9, "m.names", "x\n1")]
    got = sorted(tuple(r) for r in delivery_drift(wine(spark, files)).collect())
    assert got == sorted([
        ("a", "m.csv", "x", "moved", 6.0, 2.0, 4.0), ("a", "m.csv", "y", "moved", 7.5, 5.0, None), ("a", "m.csv", "w", "added", None, None, None),
        ("a", "m.csv", "z", "removed", None, 5.0, None), ("c", "m.csv", "x", "removed", None, 6.0, None),
        ("c", "m.csv", "y", "same", None, 7.5, None), ("c", "m.csv", "w", "removed", None, None, None)])


@pytest.fixture(scope="module")
def rides(spark, small_dir):
    return trips(spark, small_dir).where(
        "passenger_count != 0 AND dolocationid IS NOT NULL").withColumns({"pu": F.col("pulocationid") % 5, "do": F.col("dolocationid") % 4})


def test_tree_from_means_equals_tree_from_rows(spark, rides):
    features = ["pu", "do", "passenger_count"]
    cells = rides.groupBy(features).agg(F.count("*").cast("double").alias("n"), F.avg("total_amount").alias("amount"))
    plain = fit_tree_regressor(rides, features, "total_amount")
    ours = fit_weighted_tree_regressor(cells, features, "amount", "n")
    both = ours.transform(plain.transform(cells).withColumnRenamed("prediction", "plain").drop("_features"))
    assert cells.count() > 30 and both.where("abs(prediction - plain) > 1e-6").count() == 0
    assert ours.stages[-1].numNodes == plain.stages[-1].numNodes > 5


def test_depth_search_scores_every_row_once_by_trees_of_other_folds(spark, rides, tmp_path):
    rows = rides.drop("pulocationid", "dolocationid").withColumnsRenamed({"pu": "pulocationid", "do": "dolocationid"})
    got = fares.search_tree_depth(rows, depths=(1, 3), model_path=f"{tmp_path}/model").collect()
    again = fares.search_tree_depth(rows.repartition(7), depths=(1, 3), model_path=f"{tmp_path}/other").collect()
    folds = rows.withColumn("fold", F.floor(hash_uniform(42, "trip_id") * 3))
    for row, other in zip(got, again):
        error = 0.0
        for k in range(3):
            model = fit_tree_regressor(folds.where(F.col("fold") != k), fares.FEATURES, "total_amount", 42, row.depth)
            error += model.transform(folds.where(F.col("fold") == k)).agg(F.sum(F.pow(F.col("prediction") - F.col("total_amount"), 2))).first()[0]
        assert row.n == rows.count() and math.isclose(row.rmse, math.sqrt(error / row.n), rel_tol=1e-6)
        assert math.isclose(row.rmse, other.rmse, rel_tol=1e-9)
    best = min(got, key=lambda r: (r.rmse, r.depth)).depth
    assert [r.depth for r in got if r.chosen] == [best] and load_model(f"{tmp_path}/model").stages[-1].depth <= best


def test_file_monitor_keeps_files_without_records(spark, small_dir, tmp_path):
    record = "1,2026-03-02 10:00:00,2026-03-02 10:10:00,{},1.0,1,N,{},50,1,5,0,0,0,0,0,{},0"
    # Files made up for the test.
    files = [("a.csv", "\n".join([record.format(1, 79, 20), record.format("1.0", 79, "30.0"), record.format(0, 79, 99), "junk"])),
             ("b.csv", record.format("", 79, 20)), ("c.csv", ""), ("d.csv", record.format(2, 10, ""))]
    delivered = spark.createDataFrame([(p, dt.datetime(2026, 3, 3), t) for p, t in files], "path string, modified_at timestamp_ntz, content string")
    train = trips(spark, small_dir)
    got = {r.path: r for r in fares.monitor_fare_model(train, delivered, f"{tmp_path}/model").collect()}
    assert {p: r.n for p, r in got.items()} == {"a.csv": 2, "b.csv": 0, "c.csv": 0, "d.csv": 0} and got["b.csv"].rmse is None
    scored = spark.createDataFrame([(1.0, 79, 50)], "passenger_count double, pulocationid int, dolocationid int")
    p = load_model(f"{tmp_path}/model").transform(scored).first().prediction
    mean = train.where("passenger_count != 0 AND dolocationid IS NOT NULL").agg(F.avg("total_amount")).first()[0]
    assert math.isclose(got["a.csv"].bias, p - 25) and math.isclose(got["a.csv"].rmse, math.sqrt(((p - 20) ** 2 + (p - 30) ** 2) / 2))
    assert math.isclose(got["a.csv"].baseline_rmse, math.sqrt(((mean - 20) ** 2 + (mean - 30) ** 2) / 2))


def test_route_outliers_equal_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(trip_route_outliers(spark, folder), TRIP_ROUTE_OUTLIERS_SQL, folder)


def test_course_standing_over_files(spark):
    # Students and courses made up for the test.
    files = {"a": ["ID,Name,X,Y,X", "1,Ann,50,90,7", "2,Bo,70,W,7", "3,Cy,60,80"], "b": ["ID,Name,Y,X", "4,Di, 90 ,70,99", "1,Ann B,10,70", "x,No,1,1", "", "5,Ed,,"]}
    df = spark.createDataFrame([(f, i, t) for f, lines in files.items() for i, t in enumerate(lines, 1)], "file string, line_no long, line string")
    assert {tuple(r) for r in course_standing(df).collect()} == {
        ("X", 1, "Ann B", 70.0, 1, 4, 0.25), ("X", 2, "Bo", 70.0, 1, 4, 0.25), ("X", 4, "Di", 70.0, 1, 4, 0.25), ("X", 3, "Cy", 60.0, 4, 4, 0.0),
        ("Y", 4, "Di", 90.0, 1, 3, 2 / 3), ("Y", 3, "Cy", 80.0, 2, 3, 1 / 3), ("Y", 1, "Ann B", 10.0, 3, 3, 0.0)}
