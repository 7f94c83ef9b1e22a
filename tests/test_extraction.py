"""Tests for extracting the rows of every role from the sheets, partitioned by file."""

import re

from furrow.dataset import Dataset
from furrow.plans import extraction
from furrow.session import measured
from tests.support.plans import get_query_plan


def test_sheets_are_shuffled_only_by_file_name(
    spark, sample, many_partitions, monkeypatch
):
    data, plans = Dataset(spark, sample.folder), []

    def capture_plan(df, **options):
        plans.append(get_query_plan(df))
        return measured(df, **options)

    monkeypatch.setattr(extraction, "measured", capture_plan)
    extraction.Extraction(data.sheets, data.rules, data.rules.entity_tables).rows(
        *data.rules.roles("far_plots")
    )
    assert (
        re.findall(r"hashpartitioning\((.*)#\d+L?, \d+\)", *plans) == ["file_name"] * 3
    )
