"""Referential integrity checks to run before and after a load."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import column, literal
from furrow.operators.conforming import missing_parent
from furrow.operators.dedup import dedup_keep_first
from furrow.operators.joins import lookup_join, union_all
from furrow.operators.references import check_dependency, read_parent_keys
from furrow.plans.load import Load
from furrow.rules import Rule, RuleBook
from furrow.session import checkpoint, run_concurrently
from furrow.sources.csv_files import split_records
from furrow.sources.database import Database
from furrow.sources.staging import NEW, STAGED_ORDER, StagedLines


def find_duplicate_parent_keys(
    staging: StagedLines, rules: RuleBook, database: Database
) -> DataFrame:
    """Find each dependency's duplicate keys across stored and staged parents, with child counts.

    A load emits one child row per matching parent. Staged records are scanned once for all
    dependencies, and parents are matched to children with an aggregation rather than a join.
    """

    def build_usage_struct(rule: Rule, kind: str, field: str) -> str:
        literals = map(literal, [rule.table_name, rule.ref_table, kind, field])
        return f"({rule.rule_no}L, {', '.join(literals)})"

    def read_stored_keys(rule: Rule) -> DataFrame:
        check_dependency(database, rule)
        return read_parent_keys(database, rule).selectExpr(
            f"inline(array({build_usage_struct(rule, 'stored', rule.ref_field)})) AS {columns}",
            "natural_key AS key_value",
        )

    columns = "(rule_no, child_table, parent_table, kind, field)"
    key_usages = defaultdict(list)
    for rule in rules.dependencies():
        key_usages[rule.ref_table].append(
            build_usage_struct(rule, "staged", rule.ref_field)
        )
        key_usages[rule.table_name].append(
            build_usage_struct(rule, "children", rule.field_name)
        )
    map_entries = ", ".join(
        f"{literal(table)}, array({', '.join(key_usages[table])})"
        for table in key_usages
    )
    staged_keys = (
        split_records(staging.lines.filter(F.col("folder") == NEW))
        .selectExpr(
            "header",
            "field_values",
            f"inline(map({map_entries})[table_name]) AS {columns}",
        )
        .withColumn(
            "key_value", F.expr("get(field_values, array_position(header, field) - 1)")
        )
        .drop("header", "field_values")
    )
    kinds = ("stored", "staged", "children")
    return (
        union_all(
            [
                staged_keys,
                *run_concurrently(
                    database.spark, read_stored_keys, rules.dependencies()
                ),
            ]
        )
        .groupBy("rule_no", "key_value", "child_table", "parent_table")
        .agg(*(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds))
        .filter("key_value IS NOT NULL AND n_stored + n_staged > 1")
    )


def find_broken_references(rules: RuleBook, database: Database) -> DataFrame:
    """Return stored rows whose foreign key is ``null`` or ``dangling`` (no parent has that id)."""

    def find_orphans(rule: Rule) -> DataFrame:
        check_dependency(database, rule)
        children = database.read(rule.table_name).select(
            F.lit(rule.rule_no).cast("bigint").alias("rule_no"),
            "id",
            F.lit(rule.table_name).alias("table_name"),
            F.lit(rule.field_name).alias("field_name"),
            column(rule.field_name).alias("parent_id"),
        )
        parents = database.read(rule.ref_table).selectExpr("id AS parent_id")
        return lookup_join(children, parents, ["parent_id"], "left_anti")

    return union_all(
        run_concurrently(database.spark, find_orphans, rules.dependencies())
    ).withColumn("problem", F.expr("if(parent_id IS NULL, 'null', 'dangling')"))


def trace_reject_root_causes(load: Load) -> DataFrame:
    """Trace each record rejected by a completed load to the rejected ancestor that caused it.

    An orphan is attributed to the first rejected record that matches its missing parent key.
    Ancestor chains are resolved within this small set of rejected parents, so the much larger set
    of rejected responses is joined only once, at the end.
    """
    dependencies = [
        rule for table in load.order for rule in load.rules.dependencies(table)
    ]
    missing_parent_key = F.lit(None).cast("array<string>")
    natural_keys = {}
    for rule in dependencies:
        is_orphan = (F.col("error_text") == missing_parent(rule)) & (
            F.col("field_name") == rule.field_name
        )
        missing_parent_key = F.when(
            is_orphan, _reference_key(rule, F.col("field_value"))
        ).otherwise(missing_parent_key)
        natural_keys[rule.ref_table, rule.ref_field] = F.when(
            F.col("table_name") == rule.ref_table,
            _reference_key(rule, F.col("fields")[rule.ref_field]),
        )
    rejects = checkpoint(
        load.rejects().select(
            F.struct(*STAGED_ORDER, "table_name", "error_text").alias("root"),
            F.lit(0).alias("hops"),
            missing_parent_key.alias("wanted"),
            F.array_compact(F.array(*natural_keys.values())).alias("offered"),
        )
    )
    candidate_parents = rejects.withColumn("offered", F.explode("offered"))
    rejected_parents = checkpoint(
        dedup_keep_first(candidate_parents, ["offered"], ["root"])
    )

    depth_by_table = {}
    for rule in dependencies:
        child_depth = depth_by_table.get(rule.ref_table, 0) + 1
        depth_by_table[rule.table_name] = max(
            depth_by_table.get(rule.table_name, 0), child_depth
        )
    resolved_parents = rejected_parents
    for _ in range(max(depth_by_table.values(), default=0) - 1):
        resolved_parents = _propagate_roots(resolved_parents, rejected_parents)
    return _propagate_roots(
        rejects.withColumn("record", F.col("root")), resolved_parents
    ).selectExpr(
        "record.file_name",
        "record.line_no",
        "record.table_name",
        "root.file_name AS root_file",
        "root.line_no AS root_line",
        "root.table_name AS root_table",
        "root.error_text AS root_error",
        "hops",
    )


def _reference_key(rule: Rule, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.array(F.lit(rule.ref_table), F.lit(rule.ref_field), value)
    )


def _propagate_roots(records: DataFrame, rejected_parents: DataFrame) -> DataFrame:
    """Replace each record's ``root`` with that of the rejected parent matching its unresolved key."""
    parent_lookup = rejected_parents.selectExpr(
        "offered AS wanted", "struct(root, hops, wanted AS next) AS cause"
    )
    return (
        lookup_join(records, parent_lookup, ["wanted"])
        .withColumns(
            {
                "root": F.coalesce("cause.root", "root"),
                "hops": F.expr("hops + coalesce(cause.hops + 1, 0)"),
                "wanted": F.col("cause.next"),
            }
        )
        .drop("cause")
    )
