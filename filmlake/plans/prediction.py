"""Predicting a title's rating from its catalogue attributes with a Spark ML pipeline.

Features come only from the typed title row, its genres and its number of credits: the type
one-hot encoded, genres as a multi-hot vector, start and end year, runtime, the adult flag and
the log of the credit count, each numeric value paired with a flag for "missing". A gradient-
boosted tree model is fitted on rated titles outside the held-out set, with training distributed
over the executors like any other job, and then scores every title.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.plans.catalog import Catalog

MIN_RATING, MAX_RATING = 1.0, 10.0


def held_out(tconst: Column) -> Column:
    """Titles kept away from fitting, to measure the model on: ids ending in '0'."""
    return tconst.endswith("0")


def title_features(c: Catalog) -> DataFrame:
    """One row per title: tconst, label (rating as double, may be NULL) and raw feature columns."""
    genres = (c.title_genres.where(F.col("genre").isNotNull()).groupBy("tconst")
              .agg(F.array_sort(F.collect_set("genre")).alias("genre_list")))
    credits = c.principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("credit_count"))
    titles = c.rated_titles
    rows = titles.join(genres, "tconst", "left").join(credits, "tconst", "left")

    def numeric(col: str) -> list[Column]:
        return [F.coalesce(F.col(col).cast("double"), F.lit(0.0)).alias(f"{col}_value"),
                F.col(col).isNull().cast("double").alias(f"{col}_missing")]

    return rows.select(
        "tconst", F.col("rating").cast("double").alias("label"),
        F.coalesce(F.col("title_type"), F.lit("unknown")).alias("type_name"),
        F.coalesce(F.col("genre_list"), F.array().cast("array<string>")).alias("genre_list"),
        F.coalesce(F.col("is_adult").cast("double"), F.lit(-1.0)).alias("adult"),
        F.log1p(F.coalesce(F.col("credit_count"), F.lit(0))).alias("log_credits"),
        *numeric("start_year"), *numeric("end_year"), *numeric("runtime"))


def rating_model(max_iter: int = 40, max_depth: int = 4, min_leaf_rows: int = 20, seed: int = 7) -> Pipeline:
    """The feature stages and a shallow boosted-tree model; leaves need ``min_leaf_rows`` titles,
    which keeps small catalogues from being memorised."""
    numeric = ["adult", "log_credits", "start_year_value", "start_year_missing", "end_year_value",
               "end_year_missing", "runtime_value", "runtime_missing"]
    return Pipeline(stages=[
        StringIndexer(inputCol="type_name", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vector", binary=True, minDF=1.0,
                        vocabSize=2**31 - 1),
        VectorAssembler(inputCols=["type_vector", "genre_vector", *numeric], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                     minInstancesPerNode=min_leaf_rows, stepSize=0.1, subsamplingRate=1.0, seed=seed),
    ])


def predict_ratings(c: Catalog) -> DataFrame:
    """tconst and predicted_rating (between 1 and 10) for every title."""
    features = title_features(c)
    training = features.where(F.col("label").isNotNull() & ~held_out(F.col("tconst"))).persist()
    try:
        model = rating_model().fit(training)
    finally:
        training.unpersist()
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return model.transform(features).select("tconst", clipped.cast("double").alias("predicted_rating"))
