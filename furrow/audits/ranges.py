"""Quantiles, value ranges and outlier detection for numeric questions.

All functions expect the ``question`` and ``standard_value`` columns returned by
:func:`~furrow.operators.answers.get_standard_values`. A form has few questions, each with a very
large number of answers, so a question's values are never shuffled into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.answers import broadcast_question_stats
from furrow.operators.ordering import add_chunk_column, with_running_total
from furrow.session import checkpoint, collect_metadata, create_local_df

_RANGES_SCHEMA = (
    "question bigint, n_values bigint, n_kept bigint, low_value double, high_value double,"
    " geometric_mean double, n_rounds int"
)
# Prevents floating-point error from clipping values that are all equal.
_TOLERANCE = 1e-9


def exact_quantiles(values: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Return one row per question, with a linearly interpolated quantile per named fraction."""
    counts = values.groupBy("question", "standard_value").agg(
        F.count("*").alias("copies")
    )
    counts = add_chunk_column(counts, ["question"], ["standard_value"])
    ranked = with_running_total(
        counts, "below", F.col("copies"), ["question"], ["standard_value"]
    )
    totals = counts.groupBy("question").agg(F.sum("copies").alias("n"))

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("below"), F.col("below") + F.col("copies") - 1
        )
        return F.max(F.when(contains_rank, F.col("standard_value")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("n") - 1) * fraction
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    return (
        ranked.join(broadcast_question_stats(totals), "question")
        .groupBy("question", "n")
        .agg(
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
        .drop("n")
    )


def find_iqr_outliers(values: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside their question's quartiles."""
    values = checkpoint(values)
    quartiles = exact_quantiles(values, {"lower": 0.25, "upper": 0.75})
    margin = iqr_multiplier * (F.col("upper") - F.col("lower"))
    fences = quartiles.select(
        "question",
        (F.col("lower") - margin).alias("low_fence"),
        (F.col("upper") + margin).alias("high_fence"),
    )
    values_with_fences = values.join(broadcast_question_stats(fences), "question")
    outliers = values_with_fences.filter(
        "standard_value NOT BETWEEN low_fence AND high_fence"
    )
    return outliers.select(*values.columns, "low_fence", "high_fence")


def approx_quantiles(
    values: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return an ``estimate`` per question and percentile, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = values.groupBy("question").agg(
        F.count("*").alias("n_values"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("standard_value", fractions, accuracy=1000).alias(
            "estimate"
        ),
    )
    estimates = summaries.select(
        "question", "n_values", F.inline(F.arrays_zip("pct", "estimate"))
    )
    return estimates.select("question", "pct", "n_values", "estimate")


def sigma_clipped_ranges(values: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return each question's value range after iterative sigma clipping.

    Each pass drops the positive values whose logarithm is more than ``n_sigma`` standard
    deviations from the mean. The retained values always form an interval, so a pass is a single
    aggregation over the distinct values, and only that interval is carried between passes.
    """
    counts = checkpoint(
        values.filter("standard_value > 0")
        .groupBy("question", "standard_value")
        .agg(F.count("*").alias("copies"), F.ln("standard_value").alias("log"))
    )
    inliers = counts.withColumn("centre", F.lit(0.0))
    n_values, converged_rows, n_passes = {}, [], 0
    while True:
        intervals = {}
        for (
            question,
            n,
            low,
            high,
            low_log,
            high_log,
            mean,
            variance,
        ) in _compute_moments(inliers):
            n_values.setdefault(question, n)
            margin = n_sigma * math.sqrt(max(variance, 0.0)) + _TOLERANCE
            if mean - low_log <= margin and high_log - mean <= margin:
                row = (
                    question,
                    n_values[question],
                    n,
                    low,
                    high,
                    math.exp(mean),
                    n_passes,
                )
                converged_rows.append(row)
            else:
                limits = max(low_log, mean - margin), min(high_log, mean + margin)
                intervals[question] = [*limits, mean]
        if not intervals:
            return create_local_df(values.sparkSession, converged_rows, _RANGES_SCHEMA)
        n_passes += 1
        entries = (
            x
            for q, bounds in intervals.items()
            for x in (F.expr(f"{q}L"), F.lit(bounds))
        )
        interval = F.create_map(*entries)[F.col("question")]
        inliers = counts.filter(F.col("log").between(interval[0], interval[1]))
        inliers = inliers.withColumn("centre", interval[2])


def _compute_moments(inliers: DataFrame) -> list[tuple]:
    """Collect per-question statistics, centring on the previous mean for a numerically stable variance."""
    offset = "sum(copies * (log - centre)) / sum(copies)"
    moments = inliers.groupBy("question").agg(
        F.sum("copies"),
        F.min("standard_value"),
        F.max("standard_value"),
        F.min("log"),
        F.max("log"),
        F.expr(f"max(centre) + {offset}"),
        F.expr(f"sum(copies * pow(log - centre, 2)) / sum(copies) - pow({offset}, 2)"),
    )
    return collect_metadata(moments, "questions")
