"""Additive models: an intercept, a slope on one covariate, and an effect for each factor level.

Trips with the same factor levels and covariate bin are aggregated into one weighted cell before
the shuffle. MLlib then trains on the cells, whose count grows very slowly with the data. Levels
are encoded as sparse one-hot features, so high-cardinality factors are supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, floor, lit

from tripstrata.runtime.workspace import checkpoint

# Rows in a cell have correlated errors, so each additional row adds less information. A cell's
# weight saturates at this value, which also stops mass duplicates from skewing every effect.
FULL_CELL_WEIGHT = 50
CELLS_PER_COVARIATE_UNIT = 8


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted pipeline, or a `constant` if the training labels are absent or all equal."""

    factors: Sequence[str] = ()
    pipeline: PipelineModel | None = None
    constant: float = 0.0

    def with_predictor(self, df: DataFrame) -> DataFrame:
        """Add a `predictor` column: the predicted mean, or the log-odds for a binomial model."""
        if self.pipeline is None:
            return df.withColumn("predictor", lit(float(self.constant)))
        scored_df = self.pipeline.transform(
            df.withColumns(_encode_factor_levels(self.factors))
        )
        is_binomial = "rawPrediction" in scored_df.columns
        predictor = (
            vector_to_array(col("rawPrediction"))[1]
            if is_binomial
            else col("prediction")
        )
        return scored_df.select(*df.columns, predictor.alias("predictor"))


def fit_additive(
    df: DataFrame,
    target: Column,
    covariate: str,
    factors: Sequence[str],
    *,
    family: str = "gaussian",
    fallback: float,
) -> AdditiveModel:
    """Fit an additive model to `target`, which must be 0 or 1 for the `binomial` family.

    The target and covariate must be finite. Every level gets an effect. A ridge penalty shrinks
    the effects of rare levels and centres each factor on zero, the effect used for unseen levels.
    If `df` is empty, the model predicts the constant `fallback`.
    """
    levels = _encode_factor_levels(factors)
    n_rows = count("*")
    cells_df = checkpoint(
        df.withColumns(levels)
        .groupBy(
            *levels, floor(col(covariate) * CELLS_PER_COVARIATE_UNIT).alias("band")
        )
        .agg(
            avg(covariate).alias(covariate),
            avg(target).alias("label"),
            (n_rows / (1 + (n_rows - 1) / FULL_CELL_WEIGHT)).alias("weight"),
        )
    )
    total_weight, min_label, max_label = cells_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not total_weight:
        return AdditiveModel(constant=fallback)
    if min_label == max_label and family == "binomial":
        # Add a pseudocount of 0.5 per class so the log-odds stay finite with single-class data.
        odds = (min_label * total_weight + 0.5) / ((1 - min_label) * total_weight + 0.5)
        return AdditiveModel(constant=math.log(odds))
    if min_label == max_label:
        return AdditiveModel(constant=min_label)

    ridge_params = {
        "weightCol": "weight",
        "regParam": 1 / total_weight,
        "standardization": False,
    }
    if family == "binomial":
        regression = LogisticRegression(**ridge_params, tol=1e-4)
        outcomes_expr = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        cells_df = cells_df.selectExpr(*levels, covariate, outcomes_expr)
    else:
        regression = LinearRegression(**ridge_params)
    index_cols, one_hot_cols = (
        [f"{level}_{suffix}" for level in levels] for suffix in ("index", "one_hot")
    )
    stages = [
        StringIndexer(
            inputCols=list(levels), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[covariate, *one_hot_cols], outputCol="features"),
        regression,
    ]
    return AdditiveModel(factors, Pipeline(stages=stages).fit(cells_df))


def _encode_factor_levels(factors: Sequence[str]) -> dict[str, Column]:
    """Encode each factor as a non-null, non-empty string, as MLlib requires for levels."""
    return {
        f"{factor}_level": concat_ws("=", lit(factor), col(factor).cast("string"))
        for factor in factors
    }
