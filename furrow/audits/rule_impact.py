"""Impact metrics for entity rules, used to detect dead or overly strict rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.cells import quoted
from furrow.operators.cleaning import apply_rule_chain, running_rules
from furrow.operators.joins import union_all
from furrow.operators.validation import failure_condition
from furrow.plans.entities import field_names
from furrow.plans.extraction import Extraction
from furrow.rules import SURVEY, Role, RuleBook
from furrow.session import run_concurrently, create_local_df


def rule_impact(
    spark: SparkSession, sheets: Mapping[str, DataFrame], rules: RuleBook
) -> DataFrame:
    """Count the rows that each transformation or validation evaluated, and changed or rejected.

    Counts are based on the translation's rows, after deduplication within each file and role.
    """

    def count_rule_hits(role: Role) -> DataFrame:
        df = extraction.rows(role)
        fields = field_names(df)
        transformations = list(running_rules(rules.transformations(role.table), fields))
        df = apply_rule_chain(df, transformations, fields, trace="_hits")
        validations = [
            rule
            for rule in rules.validations(role.table)
            if rule.field_name in field_names(df)
        ]
        failure_exprs = ", ".join(
            f"if({failure_condition(rule, quoted(rule.field_name))}, {rule.rule_no}L, NULL)"
            for rule in validations
        )
        # Each row also emits a null sentinel, which counts it as evaluated by every rule.
        hits = df.selectExpr(
            f"explode(_hits || array_compact(array({failure_exprs})) || array(NULL)) AS hit"
        )
        evaluated_rules = F.lit(
            [rule.rule_no for rule in [*transformations, *validations]]
        ).cast("array<bigint>")
        counts = hits.groupBy("hit").count()
        return counts.select(
            F.explode(
                F.when(F.isnull("hit"), evaluated_rules).otherwise(F.array("hit"))
            ).alias("rule_no"),
            F.expr("if(hit IS NULL, count, 0) AS n_tested"),
            F.expr("if(hit IS NULL, 0, count) AS n_hit"),
        )

    extraction = Extraction(sheets, rules, rules.entity_tables)
    zero_count_rows = [
        (rule.rule_no, rule.table_name, rule.rule_type, 0, 0)
        for rule in [*rules.select("transformations"), *rules.select("validations")]
        if rule.table_name != SURVEY
    ]
    schema = "rule_no bigint, table_name string, rule_type string, n_tested bigint, n_hit bigint"
    roles = [role for table in rules.entity_tables for role in rules.roles(table)]
    return (
        union_all(
            [
                create_local_df(spark, zero_count_rows, schema),
                *run_concurrently(spark, count_rule_hits, roles),
            ]
        )
        .groupBy("rule_no")
        .agg(
            *(F.max(name).alias(name) for name in ("table_name", "rule_type")),
            *(F.sum(name).alias(name) for name in ("n_tested", "n_hit")),
        )
    )
