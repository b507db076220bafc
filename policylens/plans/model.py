"""The study's linear model trained with Spark MLlib, saved and reloaded.

Least squares in MLlib aggregates the normal equations across the cluster and
solves the small system on the driver.  With exactly collinear features the
Cholesky solve fails and MLlib falls back to its quasi-Newton solver, which
splits the effect between the collinear features; the fitted values are still
the least-squares ones.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import table_path
from policylens.plans.study_stats import regression_features
from policylens.sources.sinks import materialize


def fit_linear_model(features: DataFrame, model_path: str) -> tuple[LinearRegressionModel, DataFrame]:
    """Train an unpenalised linear model with intercept on ``features`` (array
    column) and ``label``, save it to ``model_path`` (replacing any earlier one)
    and return the reloaded model with its training metrics as a table."""
    train = features.withColumn("feature_vector", array_to_vector("features"))
    lr = LinearRegression(featuresCol="feature_vector", labelCol="label", predictionCol="prediction",
                          fitIntercept=True, regParam=0.0, elasticNetParam=0.0, standardization=False,
                          solver="normal", maxIter=1000, tol=1e-12)
    model = lr.fit(train)
    model.write().overwrite().save(model_path)
    metrics = features.sparkSession.createDataFrame(
        [(float(model.summary.r2), float(model.summary.rootMeanSquaredError), int(model.summary.numInstances))],
        "r_squared double, rmse double, n bigint")
    return LinearRegressionModel.load(model_path), metrics


def score(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("feature_vector", array_to_vector("features")))
    return scored.select("obs_date", "label", F.col("prediction").cast("double").alias("prediction"))


def regression_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload and score the study regression; the training R² and
    RMSE are written beside the model."""
    features = regression_features(spark, data_dir)
    model, metrics = fit_linear_model(features, table_path(spark, "study_model/linear_regression"))
    materialize(metrics, table_path(spark, "study_model/training_metrics"))
    return score(model, features)
