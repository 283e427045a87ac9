"""MLlib building blocks: category indexing, decision trees, scoring and metrics.

Fitting and scoring are distributed MLlib stages. Only bounded metadata
(category labels, tree parameters) reaches the driver. Every tree gets an
explicit seed, and the training side is cached while the tree is grown
level by level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, cols, output: str = "features") -> DataFrame:
    """Packs numeric columns into one vector, in order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error").transform(df)


def index_categories(df: DataFrame, cols, handle_invalid: str = "keep"):
    """Fits one multi-column string indexer: codes from 0 by falling frequency, ties by value.

    With ``handle_invalid='keep'`` NULLs and values unseen in fitting get the
    extra code ``len(labels)``. Returns ``(model, labels_per_column)``.
    """
    cols = list(cols)
    model = StringIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols],
                          stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)
    return model, dict(zip(cols, [list(x) for x in model.labelsArray]))


def decode_labels(df: DataFrame, col: str, labels, output: str) -> DataFrame:
    """Turns predicted codes back into class names."""
    return IndexToString(inputCol=col, outputCol=output, labels=list(labels)).transform(df)


def fit_tree_classifier(train: DataFrame, features, label: str, seed: int = 42, max_depth: int = 5,
                        predicted_col: str = "predicted_class") -> PipelineModel:
    """Trains a multiclass tree on categorical string features.

    A NULL or unseen category is a category of its own. The decoder uses the
    fitted label indexer's own label order, so predicted names always match
    the codes the tree learned.

    Because every feature is categorical, the indexed training rows are first
    reduced to one row per distinct (feature codes, class) with its row count
    as instance weight. A tree's split statistics are weighted class counts,
    so the fitted tree is the one the raw rows give, while the per-level
    passes run over a few combinations instead of every row.
    """
    features = list(features)
    data = train.where(F.col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feat_model, feat_labels = index_categories(data, features, "keep")
        label_model = StringIndexer(inputCol=label, outputCol="_label_idx",
                                    stringOrderType="frequencyDesc").fit(data)
        assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in features], outputCol="_features")
        bins = max([32] + [len(v) + 1 for v in feat_labels.values()])
        indexed = label_model.transform(feat_model.transform(data))
        cells = (indexed.groupBy(*[f"{c}_idx" for c in features], "_label_idx")
                 .agg(F.count(F.lit(1)).cast("double").alias("_weight")))
        # keep the indexers' nominal metadata on the grouped columns
        cells = cells.select(*[F.col(f"{c}_idx").alias(f"{c}_idx", metadata=indexed.schema[f"{c}_idx"].metadata)
                               for c in features],
                             F.col("_label_idx").alias("_label_idx", metadata=indexed.schema["_label_idx"].metadata),
                             "_weight").cache()
        cached = cells
        combos = cells.count()
        if combos < bins:
            # MLlib caps bins by the row count; splitting each row's weight over r rows keeps
            # every weighted class count, hence the tree, unchanged.
            r = -(-bins // max(combos, 1))
            cells = (cells.withColumn("_part", F.explode(F.sequence(F.lit(1), F.lit(r))))
                     .withColumn("_weight", F.col("_weight") / r).drop("_part"))
        tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label_idx", weightCol="_weight",
                                      predictionCol="_prediction", probabilityCol="_probability",
                                      rawPredictionCol="_raw", maxDepth=max_depth, maxBins=bins,
                                      seed=seed).fit(assembler.transform(cells))
        decoder = IndexToString(inputCol="_prediction", outputCol=predicted_col,
                                labels=list(label_model.labels))
        cached.unpersist()
        return PipelineModel(stages=[feat_model, assembler, tree, decoder])
    finally:
        data.unpersist()


def fit_tree_regressor(train: DataFrame, features, label: str, seed: int = 42,
                       max_depth: int = 5) -> PipelineModel:
    """Trains a regression tree on numeric features (variance impurity)."""
    features = list(features)
    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembler = VectorAssembler(inputCols=features, outputCol="_features")
        tree = DecisionTreeRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                                     maxDepth=max_depth, seed=seed).fit(assembler.transform(data))
        return PipelineModel(stages=[assembler, tree])
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, keep=None) -> DataFrame:
    """Scores a table; keeps the input columns (or ``keep``) plus the prediction columns."""
    out = model.transform(df)
    drop = [c for c in out.columns if c.startswith("_") or c.endswith("_idx")]
    out = out.drop(*drop)
    return out.select(*keep, *[c for c in out.columns if c not in df.columns]) if keep else out


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error as a one-row DataFrame."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label, as a one-row DataFrame."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def save_model(model: PipelineModel, path: str) -> str:
    """Saves a fitted pipeline as the new current version under ``path`` (earlier versions are
    superseded, not deleted); returns the version folder."""
    from quarry.sources.sinks import _log_version, new_version_id

    root = path.rstrip("/")
    version = new_version_id()
    model.write().save(f"{root}/v={version}")
    _log_version(SparkSession.getActiveSession(), root, version)
    return f"{root}/v={version}"


def load_model(path: str) -> PipelineModel:
    """The current version of a pipeline saved with ``save_model``."""
    from quarry.sources.sinks import current_version

    target = current_version(SparkSession.getActiveSession(), path)
    if target is None:
        raise FileNotFoundError(f"no model saved under {path}")
    return PipelineModel.load(target)


def fit_pipeline(train: DataFrame, stages) -> PipelineModel:
    """Fits feature stages and a learner as one unit, with the training side cached."""
    from pyspark.ml import Pipeline

    data = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=list(stages)).fit(data)
    finally:
        data.unpersist()


def fit_weighted_tree_regressor(cells: DataFrame, features, label: str, weight: str, seed: int = 42,
                                max_depth: int = 5) -> PipelineModel:
    """Trains a regression tree on one row per combination of features, with its mean label and number of rows.

    Rows with equal features can't be split, and how much their labels differ
    adds the same to every split. The best splits are therefore those of the
    single rows, while the training size stays bounded by the combinations.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    tree = DecisionTreeRegressor(featuresCol="_features", labelCol=label, weightCol=weight, predictionCol="prediction",
                                 maxDepth=max_depth, seed=seed).fit(assembler.transform(cells))
    return PipelineModel(stages=[assembler, tree])
