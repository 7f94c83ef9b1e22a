"""An answer table in which a re-exported row replaces its earlier answers.

The response tables have no key, so loading a corrected export duplicates its answers. This table
is keyed by sheet row instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.form import Question
from furrow.functions.cells import trim_to_null_array, trim_whitespace
from furrow.operators.answers import group_questions_by_sheet
from furrow.operators.joins import union_all
from furrow.schema import EXPORT_ORDER
from furrow.sources.tables import LatestRecordTable, Table

_KEYS = ["sheet", "row_key"]
# A repeat row's key is a path prefixed with its submission's key. Any other key forms its own cluster.
_CLUSTER_KEY = "key_root"
# A row's answers are stored together, so that one upsert inserts, updates and deletes them. A row
# without answers is kept as a tombstone: its export position stops older versions from being reinserted.
_SCHEMA = (
    "sheet string, row_key string, file_name string, row_no bigint, event string,"
    " answers map<bigint, string>"
)


class AnswerTable:
    """Stores the non-blank answers from the latest export of each sheet row."""

    def __init__(self, spark: SparkSession, path: str):
        existing_schema = Table(spark, path).schema
        if existing_schema and _CLUSTER_KEY not in existing_schema.names:
            # Existing tables that are clustered by the full key keep that layout.
            schema, keys, cluster_by = _SCHEMA, _KEYS, _KEYS
        else:
            schema = f"{_CLUSTER_KEY} string, {_SCHEMA}"
            keys = [_CLUSTER_KEY, *_KEYS]
            cluster_by = [_CLUSTER_KEY]
        self._rows = LatestRecordTable(
            spark, path, schema, keys, cluster_by, EXPORT_ORDER
        )

    def merge(
        self,
        sheets: Mapping[str, DataFrame],
        questions: Sequence[Question],
        delivery: str,
    ) -> None:
        """Upsert the delivery's rows that are later in export order than the stored ones.

        The merge is idempotent, and deliveries may arrive out of order.
        """
        if not questions:
            return
        incoming_df = union_all(
            _extract_answers(sheets[name], sheet_questions)
            for name, sheet_questions in group_questions_by_sheet(questions).items()
        )
        self._rows.advance(incoming_df, delivery)

    def read(self) -> DataFrame:
        """Return the non-blank answers, one row per ``row_key`` and ``question``."""
        answers_df = self._rows.read().select(
            "*", F.explode("answers").alias("question", "raw_value")
        )
        return answers_df.filter("raw_value IS NOT NULL").select(
            "row_key", "question", "event", "raw_value", "file_name"
        )


def _extract_answers(sheet_df: DataFrame, questions: Sequence[Question]) -> DataFrame:
    question_ids = F.lit([question.id for question in questions]).cast("array<bigint>")
    answer_values = trim_to_null_array([question.column for question in questions])
    return sheet_df.select(
        "row_key",
        F.substring_index("row_key", "/", 1).alias(_CLUSTER_KEY),
        *EXPORT_ORDER,
        trim_whitespace(questions[0].event_column).alias("event"),
        F.map_from_arrays(question_ids, answer_values).alias("answers"),
    ).withColumn("sheet", F.lit(questions[0].sheet))
