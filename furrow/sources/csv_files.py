"""Lossless reading and writing of CSV files with headers.

Spark reads a multiline CSV file in a single task and applies one header to all files.
:func:`read_records` instead reads plain text lines, which keeps large files splittable, and
then reconstructs the record boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.casts import stringify_columns
from furrow.functions.cells import literal, quoted
from furrow.functions.csv_text import (
    ends_inside_quotes,
    indicates_stray_quote,
    parse_csv_record,
)
from furrow.operators.joins import union_all
from furrow.operators.ordering import CHUNK_COLUMN, with_next
from furrow.session import checkpoint, measured
from furrow.sources.files import WITHOUT_CHECKSUMS

_BLOCK_KEYS = ["path", CHUNK_COLUMN]
_FILE_WINDOW = f"PARTITION BY path ORDER BY {CHUNK_COLUMN}"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, with a header. Null becomes an empty field and ``''`` becomes ``""``."""
    string_df = stringify_columns(df)
    if len(string_df.columns) == 1:
        # A null in the only column would produce an empty line, which the writer skips.
        string_df = string_df.fillna("")
    string_df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_records(
    records: DataFrame, fields: Sequence[str], keep_empty_text: bool = False
) -> DataFrame:
    """Parse each record against its own header, adding one string column per name in ``fields``.

    ``records`` must have ``header_line`` and ``record_line``. Fields missing from the header are null,
    as are all fields of a malformed record. See :func:`split_records` for the other output columns.
    """
    return split_records(records, keep_empty_text).selectExpr(
        "* EXCEPT (field_values)", *map(field_sql, fields)
    )


def field_sql(name: str) -> str:
    """Return a SQL expression that extracts the named field from the output of :func:`split_records`."""
    return f"get(field_values, array_position(header, {literal(name)}) - 1) AS {quoted(name)}"


def split_records(records: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Replace ``header_line`` with ``header`` (the column names), ``field_values`` and ``malformed``.

    A record is malformed if its quoting is invalid or its field count differs from its
    header's. Its ``field_values`` are then null.
    """
    # The generator blocks predicate pushdown, so downstream filters don't repeat the parsing.
    parsed = F.struct(
        parse_csv_record("header_line"),
        parse_csv_record("record_line", keep_empty_text),
    )
    field_count_matches = "array_size(parsed) = array_size(header)"
    return records.select(
        "*", F.inline(F.array(parsed)).alias("header", "parsed")
    ).selectExpr(
        "* EXCEPT (header_line, parsed)",
        f"if({field_count_matches}, parsed, NULL) AS field_values",
        f"({field_count_matches}) IS NOT TRUE AS malformed",
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    max_lines: int = 10_000,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Read CSV records as ``path``, ``line_no`` (the starting line), ``header_line`` and ``record_line``.

    A file's first line is its header. A quote is treated as stray if it is never closed, if the next quote
    clearly opens a new field, or if the record would exceed ``max_lines`` or ``max_bytes``. Its line then
    becomes a single malformed record, and subsequent lines are read normally. No lines are dropped.
    """
    lines = checkpoint(
        spark.read.options(**WITHOUT_CHECKSUMS)
        .text(list(paths), lineSep="\n", pathGlobFilter="*.csv")
        .selectExpr(
            "_metadata.file_path AS path",
            f"_metadata.file_block_start AS {CHUNK_COLUMN}",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    blocks = measured(_blocks(lines))
    records = (
        lines.join(blocks.drop("opens"), _BLOCK_KEYS)
        .withColumn("line_no", F.expr("place + shift"))
        .filter("line_no > 1")
        .drop("place", "shift")
    )
    if not blocks.filter("opens").isEmpty():
        records = _merge_multiline_records(
            records, measured(_find_multiline_spans(records, max_lines)), max_bytes
        )
    return records.selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path",
        "line_no",
        "trim(TRAILING chr(13) FROM header) AS header_line",
        "if(endswith(header, chr(13)) AND endswith(line, chr(13)), left(line, length(line) - 1), line) AS record_line",
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Return the file header and line number offset (``shift``) for each block (input split)."""
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        F.expr("min_by(line, place) AS first_line"),
        F.min("place").alias("first_place"),
        F.count("*").alias("n_lines"),
        F.bool_or(ends_inside_quotes("line", starts_inside=False)).alias("opens"),
    )
    return blocks.selectExpr(
        *_BLOCK_KEYS,
        "opens",
        f"first(first_line) OVER ({_FILE_WINDOW} {_CUMULATIVE_FRAME}) AS header",
        f"sum(n_lines) OVER ({_FILE_WINDOW} {_CUMULATIVE_FRAME}) - n_lines - first_place + 1 AS shift",
    )


def _find_multiline_spans(lines: DataFrame, max_lines: int) -> DataFrame:
    """Map each line (``path``, ``line_no``) of a multiline record to the record's starting line, ``first_no``."""
    quote_events = _with_quote_state(lines).selectExpr(
        *_BLOCK_KEYS,
        "line_no",
        "inside AND (NOT continues OR restarts) AS opens",
        "continues AND NOT inside AND NOT restarts AS closes",
    )
    end_line = F.expr("if(closes, line_no, NULL)")
    spans = with_next(
        checkpoint(quote_events.filter("opens OR closes")),
        "last_no",
        end_line,
        ["path"],
        ["line_no"],
    )
    return spans.filter(f"opens AND last_no - line_no < {max_lines}").selectExpr(
        "path", "line_no AS first_no", "explode(sequence(line_no, last_no)) AS line_no"
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line with a quote ``continues`` a quoted field and whether it ends ``inside`` one.

    Only these lines can change the quote state, and only their flags are shuffled. A block's initial
    state depends on the preceding blocks, so both possible states are evaluated.
    """
    from_outside = ends_inside_quotes("line", starts_inside=False)
    from_inside = F.when(F.col("restarts"), from_outside).otherwise(
        ends_inside_quotes("line", starts_inside=True)
    )
    transitions = (
        lines.filter(F.col("line").contains('"'))
        .withColumn("restarts", indicates_stray_quote("line"))
        .withColumns(
            {"inside_if_outside": from_outside, "inside_if_inside": from_inside}
        )
        .drop("line", "header")
    )
    block_window = f"PARTITION BY path, {CHUNK_COLUMN} ORDER BY line_no"
    transitions = _compose_quote_states(transitions, block_window).selectExpr(
        "*",
        f"lag(inside_if_outside, 1, false) OVER ({block_window}) AS continues_if_outside",
        f"lag(inside_if_inside, 1, true) OVER ({block_window}) AS continues_if_inside",
    )
    end_states = (
        F.max_by(name, "line_no").alias(name)
        for name in ("inside_if_outside", "inside_if_inside")
    )
    start_states = _compose_quote_states(
        transitions.groupBy(*_BLOCK_KEYS).agg(*end_states), _FILE_WINDOW
    ).selectExpr(
        *_BLOCK_KEYS,
        f"lag(inside_if_outside, 1, false) OVER ({_FILE_WINDOW}) AS starts_inside",
    )
    state_exprs = (
        f"if(starts_inside, {s}_if_inside, {s}_if_outside) AS {s}"
        for s in ("inside", "continues")
    )
    return transitions.join(start_states, _BLOCK_KEYS).selectExpr(
        *_BLOCK_KEYS, "line_no", "restarts", *state_exprs
    )


def _merge_multiline_records(
    lines: DataFrame, spans: DataFrame, max_bytes: int
) -> DataFrame:
    """Concatenate the lines in ``spans`` into records. Blocks with no multiline records are unchanged."""
    join_keys = ["path", "line_no"]
    size = F.sum(F.octet_length("line")).over(Window.partitionBy("path", "first_no"))
    span_lines = measured(
        lines.join(spans, join_keys)
        .withColumn("size", size)
        .filter(f"size <= {max_bytes}")
    )
    merged = span_lines.groupBy(
        "path", F.col("first_no").alias("line_no"), "header"
    ).agg(
        F.expr(
            "array_join(array_sort(collect_list((line_no, line))).line, chr(10)) AS line"
        )
    )
    span_blocks = measured(span_lines.select(*_BLOCK_KEYS).distinct())
    unmerged = lines.join(span_blocks, _BLOCK_KEYS, "left_semi").join(
        span_lines.select(*join_keys), join_keys, "left_anti"
    )
    return union_all(
        [lines.join(span_blocks, _BLOCK_KEYS, "left_anti"), unmerged, merged]
    )


def _compose_quote_states(transitions: DataFrame, window: str) -> DataFrame:
    """Compose transitions so that ``inside_if_*`` is relative to the window's initial state, not each row's.

    A transition preserves, toggles or sets the state. The state after a transition is therefore the last
    value set, or the initial state if there is none, inverted once for each subsequent toggle.
    """
    is_toggle = "inside_if_outside AND NOT inside_if_inside"
    set_state = (
        "if(inside_if_outside = inside_if_inside, inside_if_outside != flipped, NULL)"
    )
    return (
        transitions.selectExpr(
            "*",
            f"count_if({is_toggle}) OVER ({window} {_CUMULATIVE_FRAME}) % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"last({set_state}, true) OVER ({window} {_CUMULATIVE_FRAME}) AS last_set",
        )
        .selectExpr(
            "* EXCEPT (inside_if_outside, inside_if_inside, flipped, last_set)",
            "coalesce(last_set, false) != flipped AS inside_if_outside",
            "coalesce(last_set, true) != flipped AS inside_if_inside",
        )
    )
