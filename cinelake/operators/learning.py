"""Learning over gold rows: rating prediction and title clustering with Spark ML.

Features come only from title type, release year, runtime and genres. Both
models train distributed (tree ensembles and k-means run as Spark jobs over
partitions); only model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import genre_set


def title_features(gold: DataFrame) -> DataFrame:
    """Raw feature columns: type (NULL as its own value), year, runtime, genre list, missing flags."""
    return gold.select(
        "*",
        F.coalesce(F.col("titleType"), F.lit("(none)")).alias("f_type"),
        F.col("startYear").cast("double").alias("f_year"),
        F.col("runtimeMinutes").cast("double").alias("f_runtime"),
        F.col("startYear").isNull().cast("double").alias("f_year_missing"),
        F.col("runtimeMinutes").isNull().cast("double").alias("f_runtime_missing"),
        genre_set("genres").alias("f_genres"),
    )


def _feature_stages(scale: bool) -> list:
    stages = [
        StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_type_idx"], outputCols=["f_type_vec"], handleInvalid="keep"),
        Imputer(inputCols=["f_year", "f_runtime"], outputCols=["f_year_i", "f_runtime_i"], strategy="median"),
        CountVectorizer(inputCol="f_genres", outputCol="f_genre_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["f_type_vec", "f_year_i", "f_runtime_i", "f_year_missing",
                                   "f_runtime_missing", "f_genre_vec"], outputCol="features_raw"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features", withMean=False))
    return stages


def is_test_key(key: str = "tconst") -> F.Column:
    """Held-out rows: keys ``tt`` + digits whose number is divisible by 5 (last digit 0 or 5)."""
    return F.col(key).rlike(r"^tt[0-9]*[05]$")


def rating_prediction(gold: DataFrame, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted tree model on the training titles; predict the held-out ones.

    Returns (tconst, label, predicted) for every labelled held-out row.
    """
    labelled = title_features(gold.where(F.col("averageRating").isNotNull() & F.col("tconst").isNotNull()))
    train = labelled.where(~is_test_key())
    test = labelled.where(is_test_key())
    model = Pipeline(stages=_feature_stages(scale=False) + [
        GBTRegressor(featuresCol="features_raw", labelCol="averageRating", predictionCol="predicted",
                     maxDepth=5, maxIter=30, stepSize=0.15, subsamplingRate=0.8, seed=seed),
    ]).fit(train)
    return model.transform(test).select("tconst", F.col("averageRating").alias("label"),
                                        F.col("predicted").cast("double").alias("predicted"))


def title_clusters(gold: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster titles by type, era, runtime and genres with k-means on scaled features.

    Returns one row per gold row with a key: tconst, its feature values and
    the cluster id.
    """
    rows = title_features(gold.where(F.col("tconst").isNotNull()))
    model = Pipeline(stages=_feature_stages(scale=True) + [
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ]).fit(rows)
    return model.transform(rows).select("tconst", "titleType", "startYear", "runtimeMinutes", "genres",
                                        F.col("cluster").cast("int").alias("cluster"))
