"""Union helpers and joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on ``keys``, allowing Spark to split skewed keys in ``df``.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution
    splits a skewed partition across tasks, but only if both sides come directly from a shuffle.
    A ``lookup_df`` just aggregated by ``keys`` would skip its shuffle and disable that optimization,
    so its keys are wrapped in an expression that hides its partitioning from the planner.
    """
    keys = [quoted(key) for key in keys]
    value_columns = [
        name for name in map(quoted, lookup_df.columns) if name not in keys
    ]
    aliases = [f"_lookup_{position}" for position in range(len(keys))]
    opaque_keys = f"inline(array(struct({', '.join(keys)}))) AS ({', '.join(aliases)})"
    operator = "<=>" if nulls_equal else "="
    condition = " AND ".join(
        f"{key} {operator} {alias}" for key, alias in zip(keys, aliases)
    )
    return df.join(
        lookup_df.selectExpr(opaque_keys, *value_columns), F.expr(condition), how
    ).drop(*aliases)


def join_repeat_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten nested sheets, ordered parent first, to the grain of the deepest sheet.

    Each row joins to every parent in the same file whose ``row_key`` matches its ``parent_key``.
    Orphan rows are kept with null parent columns. Reference columns as ``<sheet>.<column>``.

    Parent sheets are joined first, so the deepest and largest sheet is shuffled at most once.
    Skewed parent keys are split across tasks as in :func:`lookup_join`.
    """
    flattened, parent = None, None
    for name, sheet in sheets.items():
        child = quoted(name)
        if flattened is None:
            flattened = sheet.alias(name)
        else:
            same_file = f"{child}.file_name = {parent}.file_name"
            keys_match = f"{child}.parent_key = {parent}.row_key"
            flattened = sheet.alias(name).join(
                flattened, F.expr(f"{keys_match} AND {same_file}"), "left"
            )
        parent = child
    return flattened
