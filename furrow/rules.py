"""The rules that drive translation and loading.

The rule set is small, so it is read once and compiled into column expressions. An invalid rule
raises :class:`RuleError` before a job writes any output.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from furrow.functions.patterns import to_java_pattern, to_java_replacement
from furrow.schema import SHEET_PARENTS
from furrow.session import collect_metadata

logger = logging.getLogger(__name__)

# Table name used by rules that apply to survey answers.
SURVEY = "survey"

_ENTITY_TRANSFORMATIONS = ("replace", "split", "add")
_ANSWER_TRANSFORMATIONS = ("unit", "multiply")
_VALIDATIONS = ("required", "reg_exp")


class RuleError(ValueError):
    """Raised when a rule cannot be applied."""


@dataclass(frozen=True)
class Rule:
    """One row of the rule table. ``sheet`` determines which of the other fields apply.

    ``form``: role ``role_no`` of a table populates ``field_name`` from column ``ref_field`` of sheet
    ``ref_table``; type ``key`` makes the field part of the natural key.
    ``transformations``: ``replace``, ``split`` and ``add`` for entities, ``unit`` and
    ``multiply`` for answers.
    ``validations``: ``required`` and ``reg_exp``, each with an error ``message``.
    ``dependencies``: ``field_name`` is a foreign key that references ``ref_field`` of ``ref_table``.
    ``additional``: ``register_date`` and ``has_enable``.
    """

    rule_no: int
    sheet: str
    table_name: str
    field_name: str = ""
    rule_type: str = ""
    role_no: int = 0
    match_text: str = ""
    argument: str = ""
    only_if: str = ""
    units: str = ""
    message: str = ""
    ref_table: str = ""
    ref_field: str = ""

    @property
    def pattern(self) -> str:
        """The Java regex for a ``replace``, ``split`` or ``reg_exp`` rule."""
        if self.rule_type == "replace":
            return to_java_pattern(f"^{self.match_text}$")
        if self.rule_type == "split" and len(self.match_text) == 1:
            return to_java_pattern(re.escape(self.match_text))
        return to_java_pattern(self.match_text)

    @property
    def replacement(self) -> str:
        """The replacement string for a ``replace`` rule, in Java regex syntax."""
        return to_java_replacement(self.argument, f"^{self.match_text}$")

    def warn_skipped(self, reason: str) -> None:
        logger.warning(
            "rule %s (%s, %s) is skipped: %s",
            self.rule_no,
            self.sheet,
            self.table_name,
            reason,
        )

    def error(self, reason: str) -> RuleError:
        return RuleError(
            f"rule {self.rule_no} ({self.sheet}, {self.table_name}): {reason}"
        )


@dataclass(frozen=True)
class Role:
    """One mapping from a sheet row to a target table row, such as farmer or technician."""

    table: str
    number: int
    mappings: tuple[Rule, ...]

    @property
    def keys(self) -> list[str]:
        return _distinct(
            rule.field_name for rule in self.mappings if rule.rule_type == "key"
        )


class RuleBook:
    """All rules, sorted by rule number, and the hierarchy of source sheets they can map."""

    def __init__(
        self,
        rules: Iterable[Rule],
        sheet_parents: Mapping[str, str | None] = SHEET_PARENTS,
    ):
        self.rules = sorted(rules, key=lambda rule: rule.rule_no)
        self.sheet_parents = sheet_parents
        for rule in self.rules:
            _validate_rule(rule)

    @classmethod
    def from_table(cls, df: DataFrame) -> RuleBook:
        """Load rules from a DataFrame with one column per field of :class:`Rule`."""
        rows = collect_metadata(
            df.select(*(field.name for field in fields(Rule))), "rules"
        )
        return cls(Rule(*row) for row in rows)

    def select(self, sheet: str, table: str | None = None) -> list[Rule]:
        """Return the rules in a rule sheet, optionally filtered by table."""
        return [
            rule
            for rule in self.rules
            if rule.sheet == sheet and table in (None, rule.table_name)
        ]

    @property
    def entity_tables(self) -> list[str]:
        """The tables that have at least one role."""
        return _distinct(rule.table_name for rule in self.select("form"))

    def roles(self, table: str) -> list[Role]:
        mappings = self.select("form", table)
        roles = [
            Role(
                table,
                role_no,
                tuple(rule for rule in mappings if rule.role_no == role_no),
            )
            for role_no in sorted({rule.role_no for rule in mappings})
        ]
        for role in roles:
            if not role.keys:
                raise role.mappings[0].error(f"role {role.number} has no key")
        return roles

    def keys(self, table: str) -> list[str]:
        """Return the table's natural key columns."""
        mappings = self.select("form", table)
        return _distinct(
            rule.field_name for rule in mappings if rule.rule_type == "key"
        )

    def sheet_chain(self, role: Role) -> list[str]:
        """Return the parent-to-child path from the role's topmost mapped sheet to its deepest."""
        for rule in role.mappings:
            if rule.ref_table not in self.sheet_parents:
                raise rule.error(f"unknown sheet {rule.ref_table!r}")
        mapped_sheets = {rule.ref_table for rule in role.mappings}
        for leaf_sheet in mapped_sheets:
            chain = [leaf_sheet]
            while not mapped_sheets.issubset(chain) and self.sheet_parents[
                chain[0]
            ] not in (None, *chain):
                chain.insert(0, self.sheet_parents[chain[0]])
            if mapped_sheets.issubset(chain):
                return chain
        raise role.mappings[0].error(
            f"sheets {sorted(mapped_sheets)} are not nested in each other"
        )

    def transformations(self, table: str) -> list[Rule]:
        """Return the table's transformations in execution order: by field, then by rule number."""
        rules = self.select("transformations", table)
        field_order = _distinct(rule.field_name for rule in rules)
        return sorted(
            filter(_is_supported, rules),
            key=lambda rule: field_order.index(rule.field_name),
        )

    def validations(self, table: str) -> list[Rule]:
        """Return the table's validations in error reporting order, with ``required`` rules first."""
        rules = filter(_is_supported, self.select("validations", table))
        return sorted(rules, key=lambda rule: _VALIDATIONS.index(rule.rule_type))

    def dependencies(self, table: str | None = None) -> list[Rule]:
        return self.select("dependencies", table)

    def has_additional(self, table: str, rule_type: str) -> bool:
        return any(
            rule.rule_type == rule_type for rule in self.select("additional", table)
        )


def _distinct(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))


def _is_supported(rule: Rule) -> bool:
    """Return False for an unknown type, a conditional validation, or a multiplier with no unit condition."""
    if rule.sheet == "validations":
        return rule.rule_type in _VALIDATIONS and not rule.only_if
    if rule.sheet != "transformations":
        return True
    if rule.table_name != SURVEY:
        return rule.rule_type in _ENTITY_TRANSFORMATIONS
    if rule.rule_type == "multiply":
        return rule.only_if == "unit"
    return rule.rule_type in _ANSWER_TRANSFORMATIONS


def _validate_rule(rule: Rule) -> None:
    """Raise :class:`RuleError` for errors that can be detected without the data or the database."""
    if not _is_supported(rule):
        rule.warn_skipped(
            f"type {rule.rule_type!r} with condition {rule.only_if!r} is not supported"
        )
        return
    try:
        match rule.sheet, rule.rule_type:
            case "transformations", "replace":
                to_java_pattern(rule.match_text)
                to_java_replacement(rule.argument, f"^{rule.match_text}$")
            case "transformations", "split" if len(rule.match_text) != 1:
                to_java_pattern(rule.match_text)
                if not rule.match_text:
                    raise ValueError("a split needs a separator")
            case "transformations", "unit":
                re.compile(rule.argument)
            case "transformations", "multiply":
                float(rule.argument)
            case "validations", "reg_exp":
                to_java_pattern(rule.match_text)
    except (re.error, ValueError) as error:
        raise rule.error(str(error)) from error
