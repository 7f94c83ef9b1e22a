"""Validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import literal, quoted
from furrow.rules import Rule


def validate_required(value: str) -> str:
    """Return the SQL failure condition for the ``required`` rule: ``value`` is null or empty."""
    return f"coalesce({value}, '') = ''"


def validate_regex(value: str, pattern: str) -> str:
    """Return the SQL failure condition for the ``reg_exp`` rule: ``value`` is null or has no match."""
    return f"({value} RLIKE {literal(pattern)}) IS NOT TRUE"


def failure_condition(rule: Rule, value: str) -> str:
    """Return a SQL condition that is true when ``value`` fails ``rule``. It never evaluates to null."""
    if rule.rule_type == "required":
        return validate_required(value)
    return validate_regex(value, rule.pattern)


def accumulate_errors(
    df: DataFrame, rules: Iterable[Rule], field_names: Sequence[str]
) -> DataFrame:
    """Add an ``error_text`` column that concatenates the messages of all failed rules.

    Each message is followed by ``", "``, and valid rows get ``''``. Rules on fields outside
    ``field_names`` are skipped with a warning.
    """
    message_exprs = []
    for rule in rules:
        if rule.field_name in field_names:
            failed = failure_condition(rule, f"string({quoted(rule.field_name)})")
            message_exprs.append(f"if({failed}, {literal(rule.message + ', ')}, '')")
        else:
            rule.warn_skipped(
                f"rows with the fields {list(field_names)} have no {rule.field_name!r}"
            )
    return df.selectExpr("*", f"concat({', '.join(message_exprs)}) AS error_text")


def quarantine_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows based on its ``error_text`` column."""
    # The explode blocks predicate pushdown, which would re-evaluate every cleaning rule in the filters.
    df = df.withColumn("error_text", F.explode(F.array("error_text")))
    return df.filter("error_text = ''").drop("error_text"), df.filter(
        "error_text != ''"
    )
