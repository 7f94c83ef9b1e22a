"""Factory helpers for test rows, rules and tables."""

from furrow.rules import Rule, RuleBook
from furrow.session import create_local_df
from furrow.sources.staging import LINES_SCHEMA, StagedLines


def sheet(spark, columns, *rows):
    """Create an export sheet DataFrame. Each row starts with its file name; ``row_no`` starts at 2."""
    schema = ", ".join(f"`{name}` string" for name in ["file_name", *columns.split()])
    numbered_rows = [(*row, row_no) for row_no, row in enumerate(rows, start=2)]
    return create_local_df(spark, numbered_rows, f"{schema}, row_no bigint")


def staged(spark, files):
    """Create ``StagedLines`` from ``{"new/<table>/<file>": [header, record, ...]}``."""
    lines = [
        (file_name, line_no, *file_name.split("/")[:2], header, record)
        for file_name, (header, *records) in files.items()
        for line_no, record in enumerate(records, start=2)
    ]
    return StagedLines(create_local_df(spark, lines, LINES_SCHEMA))


def make_rule_book(*rules):
    return RuleBook(
        Rule(rule_no, **fields) for rule_no, fields in enumerate(rules, start=1)
    )


def _rule(sheet_name, table, field, rule_type, **kwargs):
    return dict(
        sheet=sheet_name,
        table_name=table,
        field_name=field,
        rule_type=rule_type,
        **kwargs,
    )


def mapping_rule(
    table, field, source_field, rule_type="plain", role=1, source_sheet="visit_sheet"
):
    return _rule(
        "form",
        table,
        field,
        rule_type,
        role_no=role,
        ref_table=source_sheet,
        ref_field=source_field,
    )


def transformation_rule(table, field, rule_type, match="", argument="", **kwargs):
    return _rule(
        "transformations",
        table,
        field,
        rule_type,
        match_text=match,
        argument=argument,
        **kwargs,
    )


def validation_rule(table, field, message, pattern=None, **kwargs):
    rule_type = "required" if pattern is None else "reg_exp"
    return _rule(
        "validations",
        table,
        field,
        rule_type,
        match_text=pattern or "",
        message=message,
        **kwargs,
    )


def dependency_rule(table, field, parent_table, parent_field):
    return _rule(
        "dependencies",
        table,
        field,
        "parent",
        ref_table=parent_table,
        ref_field=parent_field,
    )


def additional_rule(table, rule_type):
    return _rule("additional", table, "", rule_type)
