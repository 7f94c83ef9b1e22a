"""Streaming translation of sheet rows into survey responses."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.plans.survey import Survey, combine_responses
from furrow.schema import RESPONSE_TABLES
from furrow.session import checkpoint, run_concurrently, create_empty_df
from furrow.sources.tables import CompactingTable
from furrow.streaming.job import StreamingJob


class SurveyResponses(StreamingJob):
    """Appends to the five response tables and ``rejects``, using the same rules as the batch translation.

    ``survey`` must contain exactly one sheet, as a streaming DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        survey: Survey,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._survey = survey
        [(self._sheet, self._stream)] = survey.sheets.items()
        self.rejects = CompactingTable(spark, f"{folder}/rejects")
        self.responses = {
            f: CompactingTable(spark, f"{folder}/{t}")
            for f, t in RESPONSE_TABLES.items()
        }

    def start(self) -> StreamingQuery:
        return self._start(self._stream)

    def process(self, batch_df: DataFrame, label: str) -> None:
        survey = self._of(checkpoint(batch_df))
        df_builders = {
            table: partial(survey.responses, family)
            for family, table in self.responses.items()
        }
        df_builders[self.rejects] = survey.rejects
        run_concurrently(
            self.spark,
            lambda table: table.append(df_builders[table](), label),
            df_builders,
        )

    def read(self) -> DataFrame:
        """Combine the response tables into a single DataFrame."""
        empty_survey = self._of(create_empty_df(self.spark, self._stream.schema))
        return combine_responses(
            {
                family: (
                    table.read() if table.parts() else empty_survey.responses(family)
                )
                for family, table in self.responses.items()
            }
        )

    def _of(self, sheet_df: DataFrame) -> Survey:
        return replace(self._survey, sheets={self._sheet: sheet_df})
