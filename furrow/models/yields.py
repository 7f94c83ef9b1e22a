"""Yield prediction for imputing missing harvests and checking reported ones."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import finite_or_null
from furrow.models.features import (
    choices,
    held_out,
    valid_soil_ph,
    trait,
    target_encode,
    with_features,
)
from furrow.operators.dedup import get_latest_rows
from furrow.reports.production import (
    area_m2,
    compute_fertilizer_totals,
    harvest_kg,
    per_hectare,
    sown_kg,
)
from furrow.rules import RuleBook
from furrow.session import checkpoint

_SINGLE_CHOICES = (
    "general_crop",
    "general_irrigated",
    "sowing_method",
    "soil_texture",
    "harvest_loss",
)
_CATEGORICAL_FEATURES = (*_SINGLE_CHOICES, "harvest_pests")
_NUMERIC_FEATURES = (
    "ph",
    "ph_stress",
    "log_area",
    "log_sowing_rate",
    "log_fertilizer_rate",
)
_OPTIMAL_PH = 6.5
_REFITS = 2
# A row with this residual, on the natural log scale, gets half weight in the next fit.
_HALF_WEIGHT_RESIDUAL = 0.5


def predict_yields(
    plots: DataFrame, applications: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return ``actual_kg_ha`` and ``predicted_kg_ha`` for the latest version of each plot.

    Fits a linear regression of log yield on crop, soil, pest and management features.
    Iterative reweighting downweights large residuals, limiting the effect of data entry errors.
    """
    latest_plots = get_latest_rows(
        plots,
        area_m2(plots, rules),
        harvest_kg(plots, rules),
        sown_kg(plots, rules),
        valid_soil_ph(),
        *map(trait, _SINGLE_CHOICES),
        choices("harvest_pests"),
    )
    features = checkpoint(
        latest_plots.join(
            compute_fertilizer_totals(applications, rules), "row_key", "left"
        ).select(
            "row_key",
            held_out(),
            per_hectare("harvest_kg").alias("actual_kg_ha"),
            finite_or_null(F.ln(per_hectare("harvest_kg"))).alias("label"),
            *_CATEGORICAL_FEATURES,
            "ph",
            F.pow(F.col("ph") - _OPTIMAL_PH, 2).alias("ph_stress"),
            F.ln("area_m2").alias("log_area"),
            (F.ln("sown_kg") - F.ln("area_m2")).alias("log_sowing_rate"),
            finite_or_null(F.ln("fertilizer_kg") - F.ln("area_m2")).alias(
                "log_fertilizer_rate"
            ),
        )
    )
    output_columns = ["row_key", "held_out", "actual_kg_ha"]
    train_filter = "NOT held_out AND label IS NOT NULL"
    if features.filter(train_filter).isEmpty():
        return features.selectExpr(*output_columns, "double(NULL) AS predicted_kg_ha")

    features = target_encode(
        features, train_filter, dict.fromkeys(_CATEGORICAL_FEATURES, "label")
    )
    features = with_features(
        features, train_filter, [*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES]
    )
    train_df = features.filter(train_filter)
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
    for _ in range(_REFITS):
        weight = F.expr(
            f"1 / (1 + pow((label - prediction) / {_HALF_WEIGHT_RESIDUAL}, 2))"
        )
        weighted = (
            model.transform(train_df).withColumn("weight", weight).drop("prediction")
        )
        model = regression.fit(weighted)
    return model.transform(features).selectExpr(
        *output_columns,
        "exp(least(greatest(prediction, -700), 700)) AS predicted_kg_ha",
    )
