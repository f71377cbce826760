"""Regression models that predict one listing attribute from the others."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentyield.functions.expressions import (
    array_expr,
    clamp,
    column_map,
    aliased_columns,
)
from rentyield.functions.parsing import (
    money,
    positive_or_null,
    without_nan,
    zip_join_key,
)
from rentyield.learning.ridge import fit_ridge, load_model, save_model
from rentyield.operators.lookup import join_lookup, pin
from rentyield.session import run_concurrently
from rentyield.sources.filesystem import find
from rentyield.sources.store import publish, read_published
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder, materialize

NUM_FOLDS = 5
# Pseudo-count of zero-residual listings that shrinks each location effect towards zero.
PLACE_PRIOR_LISTINGS = 3


class AttributeModel(NamedTuple):
    """A regression model plus one lookup table of additive effects per location level."""

    regression: LinearRegressionModel
    place_effects: list[DataFrame]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the current version in ``model_dir``."""
        for i, effects_df in enumerate(self.place_effects):
            publish(effects_df, f"{model_dir}/place_effects/{self.regression.uid}/{i}")
        save_model(spark, self.regression, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest fully saved model from ``model_dir``."""
        regression = load_model(spark, model_dir)
        table_paths = find(spark, f"{model_dir}/place_effects/{regression.uid}/*")
        return cls(regression, [read_published(spark, path) for path in table_paths])


@dataclass(frozen=True)
class AttributeSpec:
    """Feature and training configuration for predicting one attribute from raw listings.

    Attributes:
        name, prediction: output column names for the actual and predicted values.
        label: expression for the actual value; null for unlabelled rows.
        numbers: bounded numeric features. Each gets a null indicator, so any listing can be scored.
        categories: categorical features with few common values, hashed into ``slots`` buckets.
        places: location features of any cardinality, coarsest first. Each value's effect is its shrunken
            mean residual after applying the regression and the coarser location effects.
        typical: fallback prediction when there is no training data.
        limits: bounds that predictions are clamped to.
        logarithmic: log-transform the target, for attributes with multiplicative errors.
    """

    name: str
    prediction: str
    label: str
    numbers: Sequence[str]
    categories: Sequence[str]
    slots: int
    typical: float
    limits: tuple[float, float]
    logarithmic: bool = True
    penalty: float = 0.005
    places: Sequence[str] = ()

    def with_features(self, listings_df: DataFrame) -> DataFrame:
        """Add ``label``, the ``features`` vector and the ``places`` array."""
        categories = {
            f"category_{i}": f"coalesce(string({expr}), '')"
            for i, expr in enumerate(self.categories)
        }
        numeric_array = array_expr(
            f"coalesce(double({expr}), 0), double({expr} IS NULL)"
            for expr in self.numbers
        )
        # Set the vector size in metadata so VectorAssembler does not read a row to infer it.
        size_metadata = {"ml_attr": {"num_attrs": 2 * len(self.numbers)}}
        vector = array_to_vector(F.expr(numeric_array)).alias(
            "numbers", metadata=size_metadata
        )
        places = f"CAST({array_expr(f'string({place})' for place in self.places)} AS ARRAY<STRING>)"
        input_df = listings_df.withColumns(
            column_map(label=self.label, places=places, **categories)
        ).select("*", vector)
        hasher = FeatureHasher(
            inputCols=list(categories), outputCol="hashed", numFeatures=self.slots
        )
        assembler = VectorAssembler(
            inputCols=["numbers", "hashed"], outputCol="features"
        )
        return assembler.transform(hasher.transform(input_df)).drop(
            "numbers", "hashed", *categories
        )

    def fit(self, features_df: DataFrame) -> AttributeModel:
        """Fit the regression and location effects on the labelled rows."""
        target = "ln(label)" if self.logarithmic else "double(label)"
        train_df = features_df.where("label < double('inf')").selectExpr(
            "*", f"{target} AS target", "1D AS weight"
        )
        prior = math.log(self.typical) if self.logarithmic else self.typical
        model = AttributeModel(
            fit_ridge(
                train_df, 2 * len(self.numbers) + self.slots, self.penalty, prior
            ),
            [],
        )
        effect_agg = aliased_columns(
            effect=f"sum(target - prediction) / (count(*) + {PLACE_PRIOR_LISTINGS})"
        )
        for i in range(len(self.places)):
            by_place = _predict(model, train_df).groupBy(
                *aliased_columns(place=f"places[{i}]")
            )
            model.place_effects.append(pin(materialize(by_place.agg(*effect_agg))))
        return model

    def predict(self, model: AttributeModel, features_df: DataFrame) -> DataFrame:
        """Add the prediction column and drop ``features`` and ``places``."""
        prediction_expr = clamp(
            "exp(prediction)" if self.logarithmic else "prediction", *self.limits
        )
        passthrough_cols = "* EXCEPT (features, places, prediction)"
        return _predict(model, features_df).selectExpr(
            passthrough_cols, f"{prediction_expr} AS {self.prediction}"
        )


def _predict(model: AttributeModel, features_df: DataFrame) -> DataFrame:
    scored_df = model.regression.transform(features_df)
    for i, effects_df in enumerate(model.place_effects):
        joined_df = join_lookup(
            scored_df.withColumns(column_map(place=f"places[{i}]")),
            effects_df,
            ["place"],
        )
        scored_df = joined_df.withColumns(
            column_map(prediction="prediction + nvl(effect, 0)")
        ).drop("place", "effect")
    return scored_df


def _in_range_or_null(value: str, lower: float, upper: float) -> str:
    return f"if({value} BETWEEN {lower} AND {upper}, {value}, NULL)"


def _availability_rate(*horizons: int) -> str:
    """Compute the fraction of available days for the first horizon with an in-range day count."""
    rates = (
        _in_range_or_null(f"availability_{days}", 0, days) + f" / {days}"
        for days in horizons
    )
    return f"coalesce({', '.join(rates)})"


_SIZE_FEATURES = (
    f"ln({_in_range_or_null('accommodates', 1, 50)})",
    f"ln(1 + {_in_range_or_null('bedrooms', 0, 20)})",
    _in_range_or_null("bedrooms", 0, 8),
    _in_range_or_null("bathrooms", 0, 10),
)
_CATEGORICAL_FEATURES = tuple(
    f"lower(trim({column}))"
    for column in ("room_type", "property_type", "neighbourhood_group_cleansed")
)

SQUARE_FEET = AttributeSpec(
    name="square_feet",
    prediction="predicted_square_feet",
    label=positive_or_null(without_nan("square_feet")),
    numbers=(*_SIZE_FEATURES, f"ln({_in_range_or_null(money('price'), 5, 50_000)})"),
    categories=_CATEGORICAL_FEATURES,
    slots=128,
    typical=750,
    limits=(20, 50_000),
)

NIGHTLY_PRICE = AttributeSpec(
    name="price",
    prediction="predicted_price",
    label=positive_or_null(money("price")),
    numbers=(
        *_SIZE_FEATURES,
        f"ln({_in_range_or_null('square_feet', 100, 10_000)})",
        _in_range_or_null("review_scores_rating", 0, 100),
    ),
    categories=_CATEGORICAL_FEATURES,
    slots=128,
    places=("lower(trim(neighbourhood_cleansed))", zip_join_key("zipcode")),
    typical=120,
    limits=(1, 100_000),
)

AVAILABILITY = AttributeSpec(
    name="availability_365",
    prediction="predicted_days",
    label=_in_range_or_null("availability_365", 1, 365),
    numbers=(
        _availability_rate(90, 60, 30),
        f"pow({_availability_rate(90, 60, 30)}, 2)",
        _availability_rate(60, 90, 30),
        _availability_rate(30, 60, 90),
    ),
    categories=("availability_90 BETWEEN 1 AND 90",),
    slots=16,
    typical=150,
    limits=(0, 365),
    logarithmic=False,
)


def learn_square_feet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict floor area from listing size, type and rent, instead of dividing rent by a borough rate."""
    job_dir = job_folder(spark, output_dir, "learn_square_feet")
    return fit_predict_attribute(
        SQUARE_FEET, read_table(spark, data_dir, "listings"), job_dir
    )


def learn_nightly_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a fair nightly price from location and size, to impute missing prices and detect outliers."""
    job_dir = job_folder(spark, output_dir, "learn_nightly_price")
    return fit_predict_attribute(
        NIGHTLY_PRICE, read_table(spark, data_dir, "listings"), job_dir
    )


def learn_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict annual availability from all shorter horizons, instead of extrapolating from one."""
    job_dir = job_folder(spark, output_dir, "learn_availability")
    return fit_predict_attribute(
        AVAILABILITY, read_table(spark, data_dir, "listings"), job_dir
    )


def fit_predict_attribute(
    spec: AttributeSpec, listings_df: DataFrame, output_dir: str
) -> DataFrame:
    """Predict an attribute for every listing without leaking the listing's own label.

    Labelled listings get out-of-fold predictions. Unlabelled listings are scored by the model trained
    on all labels, which is saved to ``<name>_model``. Also writes ``<name>_predictions`` and the
    cross-validation metrics ``<name>_error``, which are on the natural log scale for log-transformed targets.
    """
    spark = listings_df.sparkSession
    prefix = f"{output_dir}/{spec.name}"
    fold_expr = f"if(label IS NULL, NULL, int(pmod(xxhash64(id), {NUM_FOLDS}))) AS fold"
    features_df = materialize(
        spec.with_features(listings_df).selectExpr(
            "id", "label", fold_expr, "features", "places"
        )
    )
    training_sets = [
        features_df,
        *(features_df.where(f"fold != {fold}") for fold in range(NUM_FOLDS)),
    ]
    final_model, *fold_models = run_concurrently(
        spark, *(partial(spec.fit, train_df) for train_df in training_sets)
    )
    final_model.save(spark, f"{prefix}_model")

    scored_df = spec.predict(
        AttributeModel.load(spark, f"{prefix}_model"), features_df.where("fold IS NULL")
    )
    for fold, model in enumerate(fold_models):
        scored_df = scored_df.union(
            spec.predict(model, features_df.where(f"fold = {fold}"))
        )
    predictions_df = publish(
        scored_df.withColumnRenamed("label", spec.name), f"{prefix}_predictions"
    )

    prediction_col = spec.prediction
    label_col = spec.name
    error = (
        f"ln({prediction_col} / {label_col})"
        if spec.logarithmic
        else f"({prediction_col} - {label_col})"
    )
    metrics = aliased_columns(
        labels=f"count({label_col})",
        mean_abs_error=f"avg(abs({error}))",
        rmse=f"sqrt(avg(pow({error}, 2)))",
    )
    publish(predictions_df.agg(*metrics), f"{prefix}_error")
    return predictions_df
