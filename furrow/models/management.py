"""Cluster plots into farming styles by size, sowing rate and fertilizer rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.dedup import get_latest_rows
from furrow.reports.production import (
    M2_PER_HECTARE,
    area_m2,
    compute_fertilizer_totals,
    per_hectare,
    sown_kg,
)
from furrow.rules import RuleBook
from furrow.session import checkpoint, run_concurrently

_NUMERIC_FEATURES = ("hectares", "sowing_kg_ha", "fertilizer_kg_ha")
# A log feature with a standard deviation below this is constant apart from rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def cluster_by_management(
    plots: DataFrame,
    applications: DataFrame,
    rules: RuleBook,
    n_clusters: int = 4,
    n_init: int = 3,
) -> DataFrame:
    """Return the three features and the cluster (``group_no``) for each current plot with all three.

    Runs k-means on the standardised log features. Since k-means can converge to a poor local
    optimum, the lowest-cost model from ``n_init`` runs is used.
    """
    latest_plots = get_latest_rows(plots, area_m2(plots, rules), sown_kg(plots, rules))
    df = checkpoint(
        latest_plots.join(compute_fertilizer_totals(applications, rules), "row_key")
        .select(
            "row_key",
            (F.col("area_m2") / M2_PER_HECTARE).alias("hectares"),
            per_hectare("sown_kg").alias("sowing_kg_ha"),
            per_hectare("fertilizer_kg").alias("fertilizer_kg_ha"),
        )
        .dropna()
    )
    log_cols = [
        F.expr(f"ln(least(greatest({name}, 1e-300), 1e300))")
        for name in _NUMERIC_FEATURES
    ]
    stddevs = df.agg(*map(F.stddev_pop, log_cols)).first()
    scaled = [
        col / stddev
        for col, stddev in zip(log_cols, stddevs)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    ]
    n_clusters = df.select(F.array(*scaled)).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return df.withColumn("group_no", F.lit(1))
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.02).fit(features_df)

    models = run_concurrently(df.sparkSession, fit_kmeans, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        *df.columns, "prediction + 1 AS group_no"
    )
