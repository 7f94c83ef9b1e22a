"""Expressions for cleaning and parsing spreadsheet cells read as strings.

Functions that take a column *name* read the raw value and trim it themselves. Spark inlines an
expression wherever it is referenced, so each function minimizes references to its input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace characters, matching those removed by Python's str.strip().
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "(unknown)"

# Capture groups: sign, integer part, fraction, exponent.
_DECIMAL = r"([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?"
_NUMBER = rf"^{_DECIMAL}\z"
_MAX_KEY_DIGITS = 18
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, since headers may contain hyphens, dots and keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format ``text`` as a SQL literal unaffected by escape settings or ``${var}`` substitution."""
    is_safe = re.fullmatch(r"[\w ,.:+-]*", text)
    return f"'{text}'" if is_safe else f"string(X'{text.encode().hex()}')"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.expr(quoted(name))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def trim_sql(name: str) -> str:
    """Return :func:`trim_whitespace` as SQL, for expressions generated per rule or question."""
    return f"btrim({quoted(name)}, {literal(WHITESPACE)})"


def fast_trim_sql(name: str) -> str:
    """Like :func:`trim_sql`, with a fast path for values that start and end in visible ASCII.

    Most values do, so this runs several times faster, but it generates more code. Use it after an
    unpivot: applying it to many columns would make a generated method too large for the JVM to
    compile.
    """
    cell = quoted(name)
    last_byte = f"substr(binary({cell}), -1)"
    is_trimmed = f"{cell} >= '!' AND {cell} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {cell}, {trim_sql(name)})"


def trim_whitespace(name: str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.expr(trim_sql(name))


def trim_to_null(name: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.expr(f"nullif({trim_sql(name)}, '')")


def trim_to_null_array(names: Sequence[str]) -> Column:
    """Apply :func:`trim_to_null` to any number of columns and return the results as an array."""
    array_sql = f"CAST(array({', '.join(map(quoted, names))}) AS array<string>)"
    trimmed_sql = f"transform({array_sql}, cell -> {fast_trim_sql('cell')})"
    return F.expr(f"transform({trimmed_sql}, text -> if(text = '', NULL, text))")


def is_blank(name: str) -> Column:
    """Check whether the value is null, empty or only whitespace. Never returns null."""
    return F.expr(f"coalesce({trim_sql(name)}, '') = ''")


def group_label(name: str) -> Column:
    """Return a trimmed, lowercase grouping label, or ``(unknown)`` if the value is blank."""
    return F.coalesce(F.lower(trim_to_null(name)), F.lit(UNKNOWN))


def normalize_text(name: str) -> Column:
    """Normalize to lowercase, unaccented words joined by single spaces, or null if there are none."""
    unaccented = F.translate(F.lower(column(name)), _ACCENTED, _UNACCENTED)
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.nullif(F.trim(words), F.lit(""))


def month_start(name: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(column(name).cast("date"), "month")


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null. Only these yield NaN modulo infinity."""
    return F.nanvl(value % float("inf"), F.lit(None))


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    return F.when(value > 0, value)


def parse_number(text: Column) -> Column:
    """Parse trimmed decimal or scientific notation as a finite double; ``1,5`` returns null."""
    return finite_or_null(F.when(text.rlike(_NUMBER), text).try_cast("double"))


def number(name: str) -> Column:
    """Parse a raw value as a double, returning null if it is not a finite number."""
    padded_pattern = rf"^[{WHITESPACE}]*+{_DECIMAL}[{WHITESPACE}]*+\z"
    return finite_or_null(
        F.when(column(name).rlike(padded_pattern), trim_whitespace(name)).try_cast(
            "double"
        )
    )


def clean_document(name: str) -> Column:
    """Strip dots and a trailing ``.0`` from an ID number; return null unless it is 6 to 10 digits."""
    digits = F.regexp_replace(trim_whitespace(name), r"\.0\z|\.", "")
    return F.regexp_substr(digits, F.lit(r"^[0-9]{6,10}\z"))


def clean_phone(name: str) -> Column:
    """Extract a phone number's digits; return null unless there are exactly ten, not all zero."""
    digits = F.regexp_replace(column(name), "[^0-9]", "")
    return F.regexp_substr(digits, F.lit(r"^(?!0{10})[0-9]{10}\z"))


def normalize_key(name: str) -> Column:
    """Trim a key and convert integers in floating-point notation back to plain digits.

    Spreadsheets turn the key ``3001234567`` into ``3001234567.0`` or ``3.001234567E9``. The
    conversion uses string operations, because a double would lose precision above 2^53. ``007``
    and ``1.5`` are left unchanged.
    """
    text = trim_whitespace(name)
    sign, int_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER, i) for i in range(1, 5)
    )
    digits = F.ltrim(F.concat(int_part, fraction), F.lit("0"))
    significant_digits = F.rtrim(digits, F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    width = F.length(digits) - F.length(fraction) + shift
    integer_text = F.when(digits == "", "0").when(
        width.between(F.length(significant_digits), _MAX_KEY_DIGITS),
        F.concat(
            F.btrim(sign, F.lit("+")),
            F.rpad(significant_digits, width.cast("int"), "0"),
        ),
    )
    return F.coalesce(F.when(text.rlike(rf"^(?=.*[.eE]){_NUMBER}"), integer_text), text)
