"""The churn model: split, fit, predict, report, save and load.

Training and scoring run on MLlib, so they are distributed like any other
Spark job; no rows are collected to the driver.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.churn import risk_level, round_probability
from shoplytics.schema import FEATURES

SEED = 42
TEST_PERCENT = 20
TREES = 100
# Tree depth and split candidates per feature. The churn boundary is a view
# threshold and a cart-add ratio, which a few levels follow; each extra level
# is another pass over the data.
MAX_DEPTH = 6
MAX_BINS = 32


class SingleClassError(ValueError):
    """Training data holds only one label class, so no classifier can be fitted."""


def split_bucket(key: Column, seed: int = SEED) -> Column:
    """A stable bucket 0..99 from a seed and a row key.

    Depends only on the key and the seed: not on row order, partitioning or
    the other rows, so a row keeps its side across runs and data growth.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def assign_split(df: DataFrame, key: Column, seed: int = SEED, test_percent: int = TEST_PERCENT,
                 column: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for about ``test_percent`` % of rows, else 'train'."""
    return df.withColumn(column, F.when(split_bucket(key, seed) < test_percent, F.lit("test"))
                         .otherwise(F.lit("train")))


def usable_rows(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows whose every feature is present."""
    cond = None
    for f in features:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def require_two_classes(df: DataFrame, label: str) -> None:
    """Raise :class:`SingleClassError` unless the label has both classes.

    One aggregate row comes back to the driver, whatever the data size.
    """
    row = df.agg(F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    if row is None or row["lo"] is None or row["lo"] == row["hi"]:
        raise SingleClassError(f"training data for '{label}' needs both classes")


def forest_pipeline(features: tuple[str, ...] = FEATURES, label: str = "label",
                    trees: int = TREES, seed: int = SEED, max_depth: int = MAX_DEPTH) -> Pipeline:
    """Assemble the ordered features and fit a random forest."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, seed=seed,
                                    maxDepth=max_depth, maxBins=MAX_BINS,
                                    featureSubsetStrategy="sqrt")
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, label: str, features: tuple[str, ...] = FEATURES,
               trees: int = TREES, seed: int = SEED, max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the churn forest on ``train``; refuses single-class data.

    The training input is persisted for the fit, since the forest reads it
    several times.
    """
    prepared = train.select(*[F.col(f).cast("double").alias(f) for f in features],
                            F.col(label).cast("double").alias("label"))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_two_classes(prepared, "label")
        return forest_pipeline(features, "label", trees, seed, max_depth).fit(prepared)
    finally:
        prepared.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1, a double) and ``prediction`` (an int).

    The assembler reads the numeric feature columns by name, so integer and
    double inputs both work; feature columns must not be null.
    """
    scored = model.transform(df)
    return (scored.withColumn("_p1", vector_to_array(F.col("probability")).getItem(1))
            .drop("features", "rawPrediction", "probability")
            .withColumn("prediction", F.col("prediction").cast("int"))
            .withColumnRenamed("_p1", "probability"))


def score_churn(model: PipelineModel, df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Score rows with complete features; others get null scores.

    Adds ``churn_probability`` (class-1 probability rounded to two places) and
    ``churn_risk_level`` (tiered on the unrounded probability).
    """
    complete = None
    for f in features:
        c = F.col(f).isNotNull()
        complete = c if complete is None else complete & c
    # Every row is scored, with zeros for what is missing; those scores are then dropped.
    held = {f: F.col(f) for f in features}
    filled = df.withColumn("_held", F.struct(*(c.alias(f) for f, c in held.items()))).withColumn("_complete", complete)
    scored = predict(model, filled.fillna(0, subset=list(features)))
    both = (scored.withColumns({f: F.col("_held")[f] for f in features})
            .withColumn("probability", F.when(F.col("_complete"), F.col("probability"))))
    return (both.withColumn("churn_probability", round_probability(F.col("probability")))
            .withColumn("churn_risk_level", risk_level(F.col("probability")))
            .drop("_held", "_complete", "probability", "prediction"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, their averages and accuracy.

    Rows '0', '1', 'macro avg', 'weighted avg', 'accuracy'. A ratio with a
    zero divisor is 0. The labelled rows are reduced to at most four
    (label, prediction) counts in one aggregate before any arithmetic.
    """
    l, p = F.col(label).cast("int"), F.col(prediction).cast("int")

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    totals = df.agg(
        n((l == 0) & (p == 0)).alias("tn"), n((l == 0) & (p == 1)).alias("fp"),
        n((l == 1) & (p == 0)).alias("fn"), n((l == 1) & (p == 1)).alias("tp"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    m = totals.select(
        "*",
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("fn") + F.col("tp")).alias("s1"),
    ).select(
        "*",
        div(F.col("tn"), F.col("tn") + F.col("fn")).alias("p0"), div(F.col("tn"), F.col("s0")).alias("r0"),
        div(F.col("tp"), F.col("tp") + F.col("fp")).alias("p1"), div(F.col("tp"), F.col("s1")).alias("r1"),
        (F.col("s0") + F.col("s1")).alias("total"),
    ).select(
        "*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"),
        div(F.col("tn") + F.col("tp"), F.col("s0") + F.col("s1")).alias("acc"),
    )

    def weighted(a: str, b: str) -> Column:
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    return m.select(F.inline(F.array(
        _report_row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        _report_row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        _report_row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        _report_row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"),
                    F.col("total")),
        _report_row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("total")),
    )))


def _report_row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
    return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                    recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                    support.cast("bigint").alias("support"))


RELEASED = "_RELEASED"


def save_candidate(model: PipelineModel, path: str) -> str:
    """Save a model beside those at ``path`` without putting it to use; returns where it lies."""
    candidate = f"{path.rstrip('/')}/model-{time.time_ns()}"
    model.write().save(candidate)
    return candidate


def release(spark: SparkSession, candidate: str) -> None:
    """Make a saved model the current one at its path.

    This creates one empty file, so a reader finds the old or the new model
    whole. The old one stays for readers that are still loading it.
    """
    marker = _hadoop_path(spark, f"{candidate}/{RELEASED}")
    _file_system(spark, marker).create(marker, True).close()


def save_model(model: PipelineModel, path: str) -> str:
    """Save a model and let it replace the current one at ``path``."""
    release(SparkSession.getActiveSession(), save_candidate(model, path))
    return path


def current_model(spark: SparkSession, path: str) -> str | None:
    """Where the model at ``path`` that was released last lies; None if there is none."""
    markers = _file_system(spark, _hadoop_path(spark, path)).globStatus(_hadoop_path(spark, f"{path}/model-*/{RELEASED}"))
    found = [(status.getModificationTime(), status.getPath().getParent().toString()) for status in markers or ()]
    return max(found)[1] if found else None


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


_LOADED: dict[tuple[str, str], PipelineModel] = {}


def load_model(path: str) -> PipelineModel:
    """Load the current model at ``path``; one already loaded in this application is reused.

    Loading a 100-tree forest reads every tree, so repeated scoring jobs share the loaded copy.
    """
    spark = SparkSession.getActiveSession()
    current = current_model(spark, path)
    if current is None:
        raise FileNotFoundError(f"no released model at {path}")
    key = (spark.sparkContext.applicationId, current)
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(current)
    return _LOADED[key]


def score_fallback(scored: DataFrame, default: float = 0.0, column: str = "churn_probability") -> DataFrame:
    """Fill unscored rows with ``default`` and flag which rows were really scored.

    Opt-in: a filled 0.0 reads as "no risk", so the ``scored`` flag must travel
    with it.
    """
    return (scored.withColumn("scored", F.col(column).isNotNull())
            .withColumn(column, F.coalesce(F.col(column), F.lit(default))))


def drop_unscored(scored: DataFrame, column: str = "churn_probability") -> DataFrame:
    """Keep only rows that received a score."""
    return scored.where(F.col(column).isNotNull())
