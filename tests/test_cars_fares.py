"""Car classification and fare regression: reference SQL for the exact parts, laws for the learned parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.ml import fit_tree_classifier, load_model, predict, save_model
from quarry.operators.sampling import oversample, rebalance_classes
from quarry.plans import fares as FR
from quarry.plans.trips import trips


def test_rebalance_keyed_and_near_majority(spark):
    rows = [(i, "big") for i in range(1000)] + [(10_000 + i, "small") for i in range(600)]
    df = spark.createDataFrame(rows, "rating_id long, class string")
    out = rebalance_classes(df, "class", 42, "rating_id")
    counts = {r["class"]: r["count"] for r in out.groupBy("class").count().collect()}
    assert counts["big"] == 1000 and abs(counts["small"] - 1000) <= 50
    again = rebalance_classes(df.repartition(5), "class", 42, "rating_id")
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0


def test_oversample_fraction(spark):
    df = spark.createDataFrame([(i, "good") for i in range(600)], "rating_id long, class string")
    n = oversample(df, 17.3, 42, "rating_id").count()
    assert abs(n - 17.3 * 600) <= 0.05 * 17.3 * 600


def test_tree_handles_many_categories_and_decodes_names(spark):
    rows = [(f"c{i % 40}", "yes" if i % 40 < 10 else "no") for i in range(800)]
    df = spark.createDataFrame(rows, "f string, class string")
    model = fit_tree_classifier(df, ["f"], "class")
    pred = predict(model, df)
    acc = pred.agg(F.avg((F.col("class") == F.col("predicted_class")).cast("double"))).first()[0]
    assert acc == 1.0


def test_fare_study_laws_and_reload(spark, small_dir, scratch):
    study = FR.fare_study(spark, small_dir, f"{scratch}/model")
    scored = study["scored"]
    kept = trips(spark, small_dir).where("passenger_count != 0 AND dolocationid IS NOT NULL").count()
    sides = study["rows"].groupBy("side").count().collect()
    sizes = {r["side"]: r["count"] for r in sides}
    assert sizes["train"] + sizes["test"] == kept
    assert scored.select("prediction").distinct().count() <= 32
    direct = predict(study["model"], study["rows"].where("side = 'test'"), keep=["trip_id", "received_at"])
    reloaded = scored.select("trip_id", "received_at", "prediction")
    assert direct.exceptAll(reloaded).count() == 0
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("total_amount"), 2))),
                     F.stddev_pop("total_amount")).first()
    assert err[0] < err[1]
    save_model(study["model"], f"{scratch}/model")
    again = predict(load_model(f"{scratch}/model"), study["rows"].where("side = 'test'"), keep=["trip_id", "received_at"])
    assert again.exceptAll(direct).count() == 0
