"""Predict the risk of heavy crop loss, including for plots where the answer is missing."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import trim_whitespace
from furrow.models.features import (
    choices,
    held_out,
    valid_soil_ph,
    trait,
    target_encode,
    with_features,
)
from furrow.operators.dedup import get_latest_rows
from furrow.session import checkpoint

_SINGLE_CHOICES = ("general_crop", "general_irrigated", "sowing_method", "soil_texture")
_CATEGORICAL_FEATURES = (*_SINGLE_CHOICES, "harvest_pests")


def predict_losses(plots: DataFrame) -> DataFrame:
    """Return ``reported_loss`` and the predicted ``loss_risk`` for each current plot.

    The model is a logistic regression on pests, soil, irrigation and crop. It is fitted by
    Newton's method, which needs only a few passes over the data.
    """
    loss_answer = trim_whitespace("harvest_loss")
    df = checkpoint(
        get_latest_rows(
            plots,
            F.when(loss_answer == "1", 1)
            .when(loss_answer == "0", 0)
            .alias("reported_loss"),
            valid_soil_ph(),
            *map(trait, _SINGLE_CHOICES),
            choices("harvest_pests"),
        ).select("*", held_out(), F.expr("ph * ph AS ph_squared"))
    )
    output_cols = ["row_key", "held_out", "reported_loss"]
    train_filter = "NOT held_out AND reported_loss IS NOT NULL"
    base_rate = df.filter(train_filter).agg(F.avg("reported_loss")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return df.select(
            *output_cols, F.lit(base_rate).cast("double").alias("loss_risk")
        )

    df = target_encode(
        df,
        train_filter,
        dict.fromkeys(_CATEGORICAL_FEATURES, "reported_loss"),
        smoothing=20,
    )
    df = with_features(df, train_filter, [*_CATEGORICAL_FEATURES, "ph", "ph_squared"])
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="reported_loss",
        predictionCol="loss_risk",
        regParam=1e-2,
        maxIter=8,
        tol=1e-2,
    )
    return (
        regression.fit(df.filter(train_filter))
        .transform(df)
        .select(*output_cols, "loss_risk")
    )
