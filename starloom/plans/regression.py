"""Predict accident duration from the star: a Spark ML pipeline with a held-out check.

Rows are fact rows joined to all five dimensions.  The split is by a hash of
the accident id, so the copies the fact load makes of one accident never
sit on both sides.  The model is a gradient-boosted tree regressor; its
held-out error is reported next to the error of predicting the training
mean, which is the bar any useful model must clear.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import require_checkpoint_dir
from starloom.plans.accidents import POI_COUNTS

NUMERIC = ("Interval", *POI_COUNTS, "Temperature", "Humidity", "Visibility")
CATEGORICAL = ("Sunrise_Sunset", "Weather_condition", "State")


def training_rows(flat: DataFrame) -> DataFrame:
    """Rows with a known duration, features as doubles and a held-out flag (about 20%)."""
    rows = flat.where(F.col("Accident_duration").isNotNull())
    return rows.select(
        "Accidents_id",
        F.col("Accident_duration").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        (F.pmod(F.xxhash64("Accidents_id"), F.lit(10)) >= 8).alias("held_out"),
    )


def duration_model(max_bins: int, max_iter: int = 20, max_depth: int = 3, seed: int = 7) -> Pipeline:
    imputed = [f"{c}_f" for c in NUMERIC]
    indexed = [f"{c}_i" for c in CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + indexed, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                     maxBins=max_bins, seed=seed),
    ])


def duration_regression(flat: DataFrame) -> DataFrame:
    """Fit on the training side; report RMSE and MAE on both sides against the mean baseline."""
    require_checkpoint_dir(flat.sparkSession)
    rows = training_rows(flat).checkpoint()  # every fitting step reads them
    train = rows.where(~F.col("held_out"))
    # A tree's split must hold every category and one for values not seen in training.
    most = max(train.agg(*[F.countDistinct(c) for c in CATEGORICAL]).first())
    model = duration_model(max_bins=max(32, most + 2)).fit(train)
    mean = train.agg(F.avg("label")).scalar()
    scored = model.transform(rows)
    err = F.col("prediction") - F.col("label")
    base = F.col("label") - mean
    return scored.groupBy(F.when(F.col("held_out"), "held_out").otherwise("train").alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
    )
