"""Ridge regression with MLlib, shared by the models in this package."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentyield.functions.expressions import aliased_columns, number, text
from rentyield.sources.store import publish, read_published

PRIOR_WEIGHT = 1e-6


def fit_ridge(
    examples: DataFrame, width: int, penalty: float, prior: float
) -> LinearRegressionModel:
    """Regress ``target`` on ``features`` vectors of length ``width``, weighted by ``weight``, in one pass.

    A synthetic row with target ``prior`` and negligible weight keeps the fit defined on empty input.
    """
    prior_row = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.expr(f"array_repeat(0D, {width})")).alias("features"),
        *aliased_columns(target=number(prior), weight=number(PRIOR_WEIGHT)),
    )
    regression = LinearRegression(
        labelCol="target", weightCol="weight", regParam=penalty, solver="normal"
    )
    return regression.fit(examples.select(*prior_row.columns).union(prior_row))


def save_model(spark: SparkSession, model: LinearRegressionModel, folder: str) -> None:
    """Save a new model version in ``folder``, then publish it as the current one."""
    model.save(f"{folder}/{model.uid}")
    publish(spark.sql(f"SELECT {text(model.uid)} AS name"), f"{folder}/current")


def load_model(spark: SparkSession, folder: str) -> LinearRegressionModel:
    """Load the latest successfully saved model from ``folder``."""
    return LinearRegressionModel.load(
        f"{folder}/{read_published(spark, f'{folder}/current').first().name}"
    )
