"""Infer the unit of reported plot areas."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import group_label, number
from furrow.models.features import held_out, trait, target_encode, with_features
from furrow.operators.dedup import get_latest_rows
from furrow.session import checkpoint

UNITS = ["ha", "m2", "acre"]
_HECTARES_PER_UNIT = [1.0, 0.0001, 0.4047]
# Maps each weight's unit column to its rate column (log of weight per unit area).
_RATES = {"sowing_quantity_unit": "sowing_rate", "harvest_amount_unit": "harvest_rate"}


def predict_area_units(plots: DataFrame) -> DataFrame:
    """Return ``stated_unit`` and ``inferred_unit`` for each current plot with a positive area.

    Trains a decision tree on the area's magnitude, which identifies square metres, and on the
    deviation of the sowing and harvest rates from the crop's average, since both rates are lower
    per acre than per hectare.
    """

    def log_transform(col_name: str) -> Column:
        return F.ln(number(col_name)).alias(col_name)

    latest_plots = get_latest_rows(
        plots,
        *map(log_transform, ["general_area", "sowing_quantity", "harvest_amount"]),
        group_label("general_area_unit").alias("unit"),
        *(trait("general_crop", unit_col) for unit_col in _RATES),
    )
    df = checkpoint(
        latest_plots.filter("general_area IS NOT NULL").select(
            "row_key",
            held_out(),
            F.when(F.col("unit").isin(UNITS), F.col("unit")).alias("stated_unit"),
            *_RATES,
            "general_area",
            F.expr("sowing_quantity - general_area AS sowing_rate"),
            F.expr("harvest_amount - general_area AS harvest_rate"),
        )
    )
    output_cols = ["row_key", "held_out", "stated_unit"]
    train_filter = "NOT held_out AND stated_unit IS NOT NULL"
    if df.filter(train_filter).isEmpty():
        return df.selectExpr(*output_cols, "string(NULL) AS inferred_unit")

    unit_index = F.array_position(F.lit(UNITS), F.col("stated_unit")).cast("int") - 1
    rates_per_ha = {
        f"{rate}_ha": F.col(rate) - F.ln(F.get(F.lit(_HECTARES_PER_UNIT), unit_index))
        for rate in _RATES.values()
    }
    df = target_encode(
        df.withColumns(rates_per_ha),
        train_filter,
        dict(zip(_RATES, rates_per_ha)),
        smoothing=0.1,
    )
    residuals = {
        rate: F.col(rate) - F.col(unit_col) for unit_col, rate in _RATES.items()
    }
    df = with_features(
        df.withColumns(residuals), train_filter, ["general_area", *residuals]
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(UNITS)}}
    df = df.select(
        "*", unit_index.cast("double").alias("label", metadata=label_metadata)
    )
    tree = DecisionTreeClassifier(maxDepth=5, maxBins=64, minInstancesPerNode=5, seed=1)
    inferred_unit = F.lit(UNITS)[F.col("prediction").cast("int")].alias("inferred_unit")
    return (
        tree.fit(df.filter(train_filter))
        .transform(df)
        .select(*output_cols, inferred_unit)
    )
