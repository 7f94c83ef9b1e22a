"""Rules for converting numeric answers to standard units."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import finite_or_null, literal, number, trim_sql
from furrow.rules import SURVEY, RuleBook


@dataclass(frozen=True)
class UnitConversions:
    """A question's unit column, and the conversion factor and standard unit for each source unit."""

    column: str | None = None
    conversions: Mapping[str, tuple[float, str]] = field(default_factory=dict)

    @classmethod
    def from_rules(
        cls,
        rules: RuleBook,
        question: str,
        block_columns: Sequence[str],
        column_override: str | None = None,
    ) -> UnitConversions:
        """Build conversions from the ``unit`` and ``multiply`` rules for the given question name.

        A ``unit`` rule selects its column from ``block_columns`` unless ``column_override`` is set.
        """
        unit_column, conversions = None, {}
        for rule in rules.transformations(SURVEY):
            if rule.field_name != question:
                continue
            if rule.rule_type == "multiply":
                conversions[rule.match_text] = (float(rule.argument), rule.units)
                continue
            unit_column = column_override or next(
                (c for c in block_columns if re.search(rule.argument, c)), None
            )
            if unit_column is None:
                raise rule.error(
                    f"none of the columns {list(block_columns)} holds the unit"
                )
        return cls(unit_column, conversions)

    def factors_sql(self) -> str:
        """Return a SQL map literal from each unit to its ``factor`` and standard ``units``."""
        entries = ", ".join(
            f"{literal(source_unit)}, (double('{factor}'), {literal(standard_unit)})"
            for source_unit, (factor, standard_unit) in self.conversions.items()
        )
        return f"CAST(map({entries}) AS map<string, struct<factor: double, units: string>>)"

    def standard_value(self, value_column: str) -> Column:
        """Convert ``value_column`` to standard units; null if non-numeric or its unit has no factor."""
        if self.column is None:
            return number(value_column)
        factor = F.expr(f"{self.factors_sql()}[{trim_sql(self.column)}].factor")
        return finite_or_null(number(value_column) * factor)


def standard_value(
    rules: RuleBook, sheet: DataFrame, block: str, question: str
) -> Column:
    """Convert the sheet's ``<block>_<question>`` column to standard units."""
    block_columns = [name for name in sheet.columns if name.startswith(f"{block}_")]
    return UnitConversions.from_rules(rules, question, block_columns).standard_value(
        f"{block}_{question}"
    )
