"""Entry points that run each report against a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.dataset import Dataset
from furrow.reports.choices import tabulate_options
from furrow.reports.contacts import build_contact_history
from furrow.reports.coverage import (
    build_farmer_sketches,
    estimate_distinct_farmers,
    compute_farm_coverage,
)
from furrow.reports.fieldwork import sample_back_checks, build_scorecard
from furrow.reports.production import build_event_table, compute_regional_yields
from furrow.schema import PLOTS
from furrow.session import scratch_folder
from furrow.sources.tables import save_and_reload


def event_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write one analysis row per production event, in standard units."""
    dataset = Dataset(spark, folder)
    events = build_event_table(
        dataset.visits, dataset.plots, dataset.applications, dataset.rules
    )
    return save_and_reload(events, scratch_folder(spark, "event-analysis"))


def yield_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return harvested area, production and yield per crop by state and country, with subtotals."""
    dataset = Dataset(spark, folder)
    return compute_regional_yields(dataset.visits, dataset.plots, dataset.rules)


def option_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers and production events in which each option was selected."""
    dataset = Dataset(spark, folder)
    return tabulate_options(
        dataset.sheets, dataset.questions(), dataset.table("frm_options")
    )


def technician_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each technician's monthly workload and the completeness of their plot answers."""
    dataset = Dataset(spark, folder)
    return build_scorecard(dataset.visits, dataset.plots, dataset.questions((PLOTS,)))


def back_check_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% sample of each technician's visits for back-check interviews."""
    return sample_back_checks(Dataset(spark, folder).visits)


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the registered farms that have been surveyed in each municipality."""
    dataset = Dataset(spark, folder)
    return compute_farm_coverage(dataset.visits, dataset.database())


def approx_farmer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Write a farmer sketch per country and month, then estimate distinct counts from the sketches."""
    sketches = build_farmer_sketches(Dataset(spark, folder).visits)
    return estimate_distinct_farmers(
        save_and_reload(sketches, scratch_folder(spark, "farmer-summaries"))
    )


def farmer_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each farmer's phone and town."""
    return build_contact_history(Dataset(spark, folder).visits)
