"""Holdout split and feature engineering shared by the models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import group_label, trim_to_null, number
from furrow.operators.joins import lookup_join
from furrow.session import checkpoint

# Target values are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 4


def held_out() -> Column:
    """Flag a deterministic 25% holdout by row key hash. No model is trained on these rows."""
    return (F.sha2("row_key", 256) < "4").alias("held_out")


def trait(*cells: str) -> Column:
    """Combine the ``cells`` columns into one category, as a one-element array named after the last column."""
    return F.array(F.concat_ws("|", *map(group_label, cells))).alias(cells[-1])


def choices(col_name: str) -> Column:
    """Split a multi-select answer into an array of distinct categories."""
    return F.coalesce(
        F.array_distinct(F.split(F.lower(trim_to_null(col_name)), " +")), F.array()
    ).alias(col_name)


def target_encode(
    df: DataFrame, train_filter: str, targets: Mapping[str, str], smoothing: float = 1
) -> DataFrame:
    """Target-encode each feature in ``targets`` as the sum of its categories' offsets from the target mean.

    Means are computed on rows matching ``train_filter``. Each category gets ``smoothing``
    pseudo-observations at the global mean, which shrinks rare categories; unseen ones contribute
    zero. Encodings are joined back as a table, so there is no limit on cardinality.
    """
    target_stats = (
        df.filter(train_filter)
        .agg(*(F.struct(F.avg(t), F.stddev_pop(t)) for t in targets.values()))
        .first()
    )
    array_exprs = []
    for (name, target), (mean, stddev) in zip(targets.items(), target_stats):
        limit = _MAX_Z_SCORE * (stddev or 0.0)
        lift = f"least(greatest({target} - {mean or 0.0}D, {-limit}D), {limit}D)"
        train_lift = f"if(({train_filter}) AND {target} IS NOT NULL, {lift}, NULL)"
        array_exprs.append(
            f"transform({name}, c -> named_struct('trait', '{name}', 'category', c, 'lift', {train_lift}))"
        )
    exploded = df.selectExpr("row_key", f"inline(concat({', '.join(array_exprs)}))")
    effect = (F.sum("lift") / (F.count("lift") + smoothing)).alias("effect")
    encodings = exploded.groupBy("trait", "category").agg(effect)
    # Round so that feature scaling does not amplify floating-point summation noise.
    encoded = (
        lookup_join(exploded.drop("lift"), encodings, ["trait", "category"])
        .groupBy("row_key")
        .agg(
            *(
                F.expr(
                    f"rint(sum(if(trait = '{name}', effect, NULL)) * 1e9) / 1e9 AS {name}"
                )
                for name in targets
            )
        )
    )
    return checkpoint(
        df.drop(*targets).join(encoded, "row_key", "left").fillna(0.0, list(targets))
    )


def valid_soil_ph() -> Column:
    """Return the soil pH, or null if it is outside the plausible range."""
    ph = number("soil_ph")
    return F.when(ph.between(2, 11), ph).alias("ph")


def with_features(
    df: DataFrame, train_filter: str, numeric_cols: Sequence[str]
) -> DataFrame:
    """Replace ``numeric_cols`` with a scaled ``features`` vector whose values are always finite.

    Scaling is fitted only on rows matching ``train_filter``. Each column contributes a missing-value
    indicator and its value clipped to the 1st and 99th percentiles, since mistyped digits cause
    outliers. The result is checkpointed because training reads it many times.
    """
    train_df = df.filter(train_filter)
    feature_exprs = []
    percentiles = (
        F.percentile_approx(name, [0.01, 0.5, 0.99], 1000) for name in numeric_cols
    )
    for name, bounds in zip(numeric_cols, train_df.agg(*percentiles).first()):
        low, median, high = bounds or (0.0, 0.0, 0.0)
        clipped = f"least(greatest(coalesce({name}, {median}D), {low}D), {high}D)"
        feature_exprs += [
            f"({clipped} - {median}D) / {high - low or 1.0}D",
            f"double({name} IS NULL)",
        ]
    feature_cols = [f"scaled_{i}" for i in range(len(feature_exprs))]
    scaled = df.withColumns(dict(zip(feature_cols, map(F.expr, feature_exprs))))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        scaled
    )
    return checkpoint(assembled.drop(*numeric_cols, *feature_cols))
