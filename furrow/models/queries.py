"""Entry points that train each model and apply it to a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.dataset import Dataset
from furrow.models.area_units import predict_area_units
from furrow.models.losses import predict_losses
from furrow.models.management import cluster_by_management
from furrow.models.suspects import score_interviews
from furrow.models.yields import predict_yields


def yield_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plot's reported yield and the yield predicted from crop, soil and management."""
    dataset = Dataset(spark, folder)
    return predict_yields(dataset.plots, dataset.applications, dataset.rules)


def crop_loss_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each plot's risk of heavy loss from its pests, soil and irrigation."""
    return predict_losses(Dataset(spark, folder).plots)


def infer_area_units(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the unit of each area so that areas with a missing unit can be converted."""
    return predict_area_units(Dataset(spark, folder).plots)


def management_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster production events into four groups by management practice."""
    dataset = Dataset(spark, folder)
    return cluster_by_management(dataset.plots, dataset.applications, dataset.rules)


def suspect_interview_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and score each visit for anomalies that suggest a careless or fabricated interview."""
    dataset = Dataset(spark, folder)
    return score_interviews(dataset.visits, dataset.plots, dataset.applications)
