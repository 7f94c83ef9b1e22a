"""Upsert staged records, including the updates that the append-only load skips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import functions as F

from furrow.functions.casts import timestamp_ntz_literal
from furrow.functions.cells import column
from furrow.operators.conforming import MALFORMED
from furrow.operators.dedup import dedup_keep_last
from furrow.operators.joins import lookup_join
from furrow.operators.ordering import add_row_numbers
from furrow.session import checkpoint
from furrow.sources.database import ParquetDatabase
from furrow.sources.staging import NEW, STAGED_ORDER, UPDATES, Staging
from furrow.sources.tables import Table


def upsert_staged(
    staging: Staging,
    database: ParquetDatabase,
    table: str,
    key: str,
    fields: Sequence[str],
    run_time: datetime,
    reject_log_path: str,
) -> None:
    """Upsert the string ``fields`` of the records in both staging folders into ``table``.

    Records are deduplicated by ``key``, keeping the last. Non-null staged values overwrite those of
    matching rows, and ``updated`` is set only when a value changes, so the upsert is idempotent. New
    keys are inserted in key order. Records that are malformed or have no key go to ``reject_log_path``.
    """
    new_df, updates_df = (
        staging.records(folder, table, [key, *fields]) for folder in (NEW, UPDATES)
    )
    staged_df = new_df.unionByName(updates_df)
    error_text = F.when(F.col("malformed"), MALFORMED).otherwise(f"Missing {key}")
    Table(database.spark, reject_log_path).replace(
        staged_df.filter(column(key).isNull()).select(
            *STAGED_ORDER, error_text.alias("error_text"), "record_line"
        )
    )

    valid_df = staged_df.filter(column(key).isNotNull()).select(
        key, *STAGED_ORDER, F.struct(*fields).alias("_staged")
    )
    latest_df = checkpoint(
        dedup_keep_last(valid_df, [key], STAGED_ORDER).drop(*STAGED_ORDER)
    )
    target_df = database.read(table)
    now = F.expr(timestamp_ntz_literal(run_time))

    merged_columns = {
        name: F.coalesce(F.col("_staged")[name], column(name)) for name in fields
    }
    is_unchanged = F.array(*merged_columns.values()) == F.array(*map(column, fields))
    merged_df = lookup_join(target_df, latest_df, [key]).withColumns(
        {
            **merged_columns,
            "updated": F.when(is_unchanged, F.col("updated")).otherwise(now),
        }
    )
    unmatched_df = latest_df.join(target_df.select(key).distinct(), key, "left_anti")
    inserts_df = add_row_numbers(
        unmatched_df, "id", [key], after=database.highest_id(table)
    ).select(
        "id",
        key,
        "_staged.*",
        F.lit(1).alias("enable"),
        now.alias("created"),
        now.alias("updated"),
    )
    database.replace(
        table,
        merged_df.unionByName(inserts_df, allowMissingColumns=True).select(
            target_df.columns
        ),
    )
