"""Predictive models trained on early months and judged on later ones.

Both models are Spark ML pipelines: categorical columns are indexed and
one-hot encoded, numeric columns are imputed and assembled, and the fit is a
distributed aggregation (normal equations for the linear model, L-BFGS over
partition-wise gradients for the logistic one). Category vocabularies are
the bounded sets of carriers and airports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from skyway.session import shared_dir

SPLIT_DATE = dt.date(2023, 7, 1)
_CATEGORIES = ["airline", "origin", "dest"]


def _schedule_features(df: DataFrame) -> DataFrame:
    """Schedule facts known before departure, as doubles."""
    return df.withColumns({
        "_dep_hour": F.floor(F.col("crs_dep_time") / 100).cast("double"),
        "_arr_hour": F.floor(F.col("crs_arr_time") / 100).cast("double"),
        "_month": F.month("fl_date").cast("double"),
        "_weekday": F.dayofweek("fl_date").cast("double"),
        "_distance": F.col("distance").cast("double"),
        "_crs_elapsed": F.col("crs_elapsed_time").cast("double"),
    })


def _encoders(categories: list[str]) -> list:
    stages = []
    for c in categories:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", handleInvalid="keep"))
    return stages


def split_by_date(df: DataFrame, split: dt.date = SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    """Rows flown before `split` for training, the rest for testing."""
    return df.filter(F.col("fl_date") < F.lit(split)), df.filter(F.col("fl_date") >= F.lit(split))


def arrival_delay_model(silver: DataFrame) -> DataFrame:
    """Predicted arrival delay of every test flight from departure-time facts.

    The narrow feature table is checkpointed once, so the several passes of
    fitting do not recompute silver.
    """
    shared_dir(silver.sparkSession)
    df = _schedule_features(silver.filter(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()))
    df = df.withColumns({"_dep_delay": F.col("dep_delay").cast("double"),
                         "_taxi_out": F.col("taxi_out").cast("double"),
                         "_label": F.col("arr_delay").cast("double")})
    numeric = ["_dep_delay", "_taxi_out", "_distance", "_crs_elapsed", "_dep_hour", "_arr_hour", "_month"]
    imputed = [f"{c}_i" for c in numeric]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        *_encoders(_CATEGORIES),
        VectorAssembler(inputCols=imputed + [f"_{c}_vec" for c in _CATEGORIES], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="predicted_arr_delay",
                         regParam=0.01, solver="normal"),
    ])
    keep = ["fl_date", "airline", "fl_number", "origin", "dest", "arr_delay", "_label", *numeric]
    train, test = split_by_date(df.select(*keep).checkpoint())
    model = pipeline.fit(train)
    return model.transform(test).select(
        "fl_date", "airline", "fl_number", "origin", "dest", "arr_delay",
        F.col("predicted_arr_delay").cast("double"))


def cancellation_model(silver: DataFrame, categories: tuple[str, ...] = ("_carrier",), reg: float = 0.01) -> DataFrame:
    """Probability that each test flight is cancelled, from schedule facts only.

    The carrier is the schedule fact that separates cancellation rates; its
    name is trimmed and lower-cased so padded or upper-cased spellings pool
    with the carrier they belong to. Airport one-hots overfit on small
    training sets and are left out by default; pass `categories` to add them.
    """
    shared_dir(silver.sparkSession)
    df = _schedule_features(silver).withColumns({
        "_label": F.col("cancelled").cast("double"),
        "_carrier": F.lower(F.trim("airline")),
    })
    pipeline = Pipeline(stages=[
        *_encoders(list(categories)),
        VectorAssembler(inputCols=[f"_{c}_vec" for c in categories], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob",
                           regParam=reg, maxIter=100),
    ])
    keep = ["fl_date", "airline", "fl_number", "origin", "dest", "cancelled", "_label", *categories]
    train, test = split_by_date(df.select(*keep).checkpoint())
    model = pipeline.fit(train)
    return model.transform(test).select(
        "fl_date", "airline", "fl_number", "origin", "dest", "cancelled",
        vector_to_array("_prob")[1].cast("double").alias("p_cancelled"))
