"""Entry points for running the audits on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.audits import answers, ranges, references
from furrow.audits.rule_impact import rule_impact
from furrow.audits.updates import diff_staged_people
from furrow.dataset import Dataset
from furrow.operators.answers import get_standard_values


def rule_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entity rows changed by each transformation or failing each validation."""
    dataset = Dataset(spark, folder)
    return rule_impact(spark, dataset.sheets, dataset.rules)


def unit_rule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the units used in answers and whether each has a conversion rule."""
    dataset = Dataset(spark, folder)
    return answers.unit_usage(dataset.sheets, dataset.questions(), dataset.rules)


def choice_miss_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest option for each misspelt single-choice answer."""
    dataset = Dataset(spark, folder)
    return answers.suggest_closest_options(
        dataset.sheets, dataset.questions(), dataset.table("frm_options")
    )


def approx_frequent_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each question's most frequent values to detect placeholders and value heaping."""
    dataset = Dataset(spark, folder)
    return answers.frequent_values(dataset.sheets, dataset.questions())


def numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in each question's current answers, such as misplaced decimal points."""
    return ranges.find_iqr_outliers(_standard_values(spark, folder, current=True))


def clipped_answer_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a plausible range for each numeric question by sigma-clipping its current answers."""
    return ranges.sigma_clipped_ranges(_standard_values(spark, folder, current=True))


def approx_answer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for each numeric question in standard units."""
    return ranges.approx_quantiles(_standard_values(spark, folder, current=False))


def duplicate_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate parent keys that would fan out child rows on load."""
    dataset = Dataset(spark, folder)
    return references.find_duplicate_parent_keys(
        dataset.staging, dataset.rules, dataset.database()
    )


def stored_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows with null or dangling foreign keys."""
    dataset = Dataset(spark, folder)
    return references.find_broken_references(dataset.rules, dataset.database())


def people_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the field-level changes that staged updates would make to stored person records."""
    dataset = Dataset(spark, folder)
    return diff_staged_people(dataset.staging, dataset.database())


def _standard_values(spark: SparkSession, folder: str, current: bool) -> DataFrame:
    dataset = Dataset(spark, folder)
    return get_standard_values(
        dataset.sheets, dataset.questions(), dataset.rules, current
    )
