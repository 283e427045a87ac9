"""Fare regression: a decision tree predicting a trip's total amount from riders and zones.

Rows with no or zero passengers are dropped; the 80/20 split is keyed by
trip_id (seed 42), so every version of a trip lands on one side. The zones
are used as plain numbers. The fitted model is saved, reloaded, and the
reloaded model scores the test side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ml import fit_tree_regressor, fit_weighted_tree_regressor, load_model, predict, save_model
from quarry.operators.sampling import hash_uniform, keyed_split
from quarry.plans.trip_files import trip_records
from quarry.plans.trips import trips
from quarry.session import run_dir, small_table
from quarry.sources.files import content_lines
from quarry.sources.tables import table_path

FEATURES = ("passenger_count", "pulocationid", "dolocationid")
LABEL = "total_amount"
SEED = 42
DEPTHS, FOLDS = (2, 4, 6, 8, 10), 3


def model_rows(trips_df: DataFrame) -> DataFrame:
    """Trips with riders (not NULL, not 0) and all three features present, with the split side."""
    kept = trips_df.where((F.col("passenger_count") != 0)
                          & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    cols = ["trip_id", "received_at", *FEATURES, LABEL]
    typed = kept.select(*cols).withColumn("_x_pu", F.col("pulocationid").cast("double")) \
        .withColumn("_x_do", F.col("dolocationid").cast("double"))
    return keyed_split(typed, ["trip_id"], (0.8, 0.2), SEED, "side")


def fare_study(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> dict:
    """Fit on the training side, save and reload the model, and score the test side with it."""
    rows = model_rows(trips(spark, tables_dir)).cache()
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    features = ["passenger_count", "_x_pu", "_x_do"]
    model = fit_tree_regressor(train, features, LABEL, SEED)
    path = model_path or run_dir(spark, "fare_model")
    save_model(model, path)
    reloaded = load_model(path)
    scored = predict(reloaded, test, keep=["trip_id", "received_at", *FEATURES, LABEL])
    return {"rows": rows, "model": model, "reloaded": reloaded, "scored": scored, "model_path": path}


def fare_regression_study(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Split sizes and test RMSE of the fare tree: ``train_rows, test_rows, rmse``."""
    study = fare_study(spark, tables_dir, model_path)
    sizes = study["rows"].agg(F.count(F.when(F.col("side") == "train", 1)).alias("train_rows"),
                              F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"))
    err = study["scored"].agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"))
    return sizes.crossJoin(err)


def fare_model_test_predictions(spark: SparkSession, tables_dir: str,
                                model_path: str | None = None) -> DataFrame:
    """Every test-side trip row scored by the fitted fare tree."""
    return fare_study(spark, tables_dir, model_path)["scored"]


def _usable(rows: DataFrame) -> DataFrame:
    """Rows that the fare model can learn from or score: riders and both zones are known, and there are riders."""
    return rows.where((F.col("passenger_count") != 0) & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())


def fare_cells(rows: DataFrame, *groups: str) -> DataFrame:
    """``groups`` and one row per combination of features: number of trips ``n``, their mean label ``amount``,
    and ``spread``, the sum of their squared differences from it."""
    return _usable(rows).where(F.col(LABEL).isNotNull()).groupBy(*groups, *FEATURES).agg(
        F.count("*").cast("double").alias("n"), F.avg(LABEL).alias("amount"), (F.var_pop(LABEL) * F.count("*")).alias("spread"))


def _errors(scored: DataFrame) -> tuple[int, float]:
    """Rows and summed squared error of scored cells."""
    off = F.col("prediction") - F.col("amount")
    return tuple(scored.agg(F.sum("n").cast("long"), F.sum(F.col("n") * off * off + F.col("spread"))).first())


def search_tree_depth(rows: DataFrame, depths=DEPTHS, folds: int = FOLDS, seed: int = SEED,
                      model_path: str | None = None) -> DataFrame:
    """Cross-validated error of the fare tree for each depth: ``depth, n, rmse, chosen``.

    All rows of a trip lie in one fold, drawn from its id. Each fold is
    predicted by a tree that learned from the others. Trees learn from and are
    scored on counts and means per feature combination, so the trips are read
    once, whatever the number of fits. A tree of the chosen depth, fitted on
    all rows, is saved under ``model_path``.
    """
    spark = rows.sparkSession
    fold = F.floor(hash_uniform(seed, "trip_id") * folds).cast("int")
    cells = fare_cells(rows.withColumn("fold", fold), "fold").cache()
    try:
        found = []
        for depth in depths:
            parts = []
            for k in range(folds):
                learned, held_out = cells.where(F.col("fold") != k), cells.where(F.col("fold") == k)
                if not learned.isEmpty() and not held_out.isEmpty():
                    model = fit_weighted_tree_regressor(learned, FEATURES, "amount", "n", seed, depth)
                    parts.append(_errors(model.transform(held_out)))
            n = sum(part[0] for part in parts)
            found.append((depth, n, (sum(part[1] for part in parts) / n) ** 0.5 if n else None))
        chosen = min(found, key=lambda row: (row[2] is None, row[2] or 0.0, row[0]))[0]
        if not cells.isEmpty():
            save_model(fit_weighted_tree_regressor(cells, FEATURES, "amount", "n", seed, chosen),
                       model_path or run_dir(spark, "fare_model_of_chosen_depth"))
    finally:
        cells.unpersist()
    return small_table(spark, [(*row, row[0] == chosen) for row in found], "depth int, n long, rmse double, chosen boolean")


def fare_tree_depth_search(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Which depth of the fare tree predicts unseen trips best."""
    return search_tree_depth(trips(spark, tables_dir), model_path=model_path)


def monitor_fare_model(train: DataFrame, files: DataFrame, model_path: str) -> DataFrame:
    """Error of the fare model on every delivered trip file: ``path, modified_at, n, rmse, bias, baseline_rmse``.

    The model learns from ``train``, is saved under ``model_path``, and the
    reloaded model scores the records of ``files`` (path, modified_at, content). The
    baseline predicts the mean amount of ``train`` for every trip. Files
    without a record that can be scored keep their row, without errors.
    """
    cells = fare_cells(train).cache()
    try:
        save_model(fit_weighted_tree_regressor(cells, FEATURES, "amount", "n", SEED), model_path)
        mean = cells.agg(F.sum(F.col("n") * F.col("amount")) / F.sum("n")).first()[0]
    finally:
        cells.unpersist()
    records = trip_records(content_lines(files).withColumnRenamed("path", "file"))
    scored = load_model(model_path).transform(_usable(records).where(F.col(LABEL).isNotNull()))
    off, base = F.col("prediction") - F.col(LABEL), F.lit(mean) - F.col(LABEL)
    errors = scored.groupBy(F.col("file").alias("path")).agg(
        F.count("*").alias("n"), F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(off).alias("bias"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
    return files.select("path", "modified_at").join(errors, "path", "left").select(
        "path", "modified_at", F.coalesce("n", F.lit(0)).alias("n"), "rmse", "bias", "baseline_rmse")


def fare_model_file_monitor(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How well the fare model, learned from all trips, fits each delivered trip file."""
    files = spark.read.schema("path string, modified_at timestamp_ntz, content string").parquet(table_path(tables_dir, "trip_files"))
    return monitor_fare_model(trips(spark, tables_dir), files, model_path or run_dir(spark, "fare_model_for_files"))
