"""Expressions for parsing CSV records stored in a string column.

Spark's CSV parser requires one schema for all rows and silently repairs malformed quoting. Staged
files each have their own header, and malformed records must be reported, so these expressions
parse strictly: commas separate fields, and double quotes enclose commas, line breaks and escaped
(doubled) quotes. Possessive quantifiers prevent stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.cells import literal, quoted

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Only a leading quote opens a quoted field; a stray quote elsewhere invalidates just that record.
_ENDS_IN_OPEN_QUOTE = rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_OPEN_RECORD = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_CONTINUATION = rf'^{_QUOTED_TEXT}(?:",|"?\z)'


def parse_csv_record(name: str, keep_empty_strings: bool = False) -> Column:
    """Parse the record in column ``name`` into an array, or null if its quoting is malformed.

    Empty fields become null. With ``keep_empty_strings``, a quoted ``""`` becomes ``''`` instead.
    """
    record = quoted(name)
    return F.expr(f"""
        transform(
            CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
                 WHEN {record} RLIKE {literal(_RECORD)}
                 THEN regexp_extract_all(',' || {record}, {literal(f",({_FIELD})")}) END,
            field -> CASE
                WHEN field = '' OR field = '""' AND NOT {keep_empty_strings} THEN NULL
                WHEN startswith(field, '"')
                THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                ELSE field END)
        """)


def ends_inside_quotes(name: str, starts_inside: bool) -> Column:
    """Check whether the physical line in column ``name`` ends inside a quoted field."""
    line = quoted(name)
    text = f"""('"' || {line})""" if starts_inside else line
    has_open_quote = f"{text} RLIKE {literal(_ENDS_IN_OPEN_QUOTE)}"
    return F.expr(f"""if(contains({line}, '"'), {has_open_quote}, {starts_inside})""")


def indicates_stray_quote(name: str) -> Column:
    """Check whether the physical line can start a valid record but cannot continue a quoted field."""
    line = f"trim(TRAILING chr(13) FROM {quoted(name)})"
    is_record_start = (
        f"{line} RLIKE {literal(_RECORD)} OR {line} RLIKE {literal(_OPEN_RECORD)}"
    )
    return F.expr(f"NOT {line} RLIKE {literal(_CONTINUATION)} AND ({is_record_start})")
