"""Line-level deduplication: use winnowing to remove runs of lines that occur earlier in the corpus.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window as a
fingerprint. Here a window is the shortest run starting at a given line that meets the minimum length,
so two copies of a run are guaranteed to select the same line. Only fingerprints that occur more than
once become candidates. Each occurrence is extended in both directions, and occurrences with equal
extensions are joined to the earliest one. Overlapping matches combine to cover runs of any length.

Occurrences are never compared pairwise, so a passage that appears in a third of all documents adds
only a few rows per document, and no single task has to collect them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.documents import document_key
from furrow.operators.joins import lookup_join
from furrow.session import measured

_LINE_WHITESPACE = " \t\r\v\f"
_CONTENT_KEY_COLUMNS = ("extension", "fingerprint")


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position in the corpus.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. Occurrences are
    ordered by ``doc_id``, then by position in the document, so a line's first occurrence is always
    kept. Lines are trimmed before comparison. Blank lines are ignored, and are removed only inside a
    removed run. Adds ``removed_lines``, the zero-based numbers of the removed lines.

    All rows and their other columns are preserved, even if no lines remain. Null and empty texts are
    unchanged. Null ids sort last, and ties on id are broken by a hash of the text. Duplicate rows are
    treated as one document and get the same result. Empty input produces empty output.
    """
    runs = _LineRunExpressions(min_lines, min_chars)
    hashed_df = measured(
        docs.select(document_key().alias("key"), _hashed_lines().alias("lines"))
    )
    fingerprints_df = hashed_df.select("key", F.inline(runs.fingerprints()))
    duplicate_hashes_df = (
        fingerprints_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    anchors_df = (
        lookup_join(fingerprints_df, duplicate_hashes_df, ["hash"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("position").alias("anchors"))
    )
    runs_df = measured(
        hashed_df.join(anchors_df, "key").select(
            "key", F.inline(runs.around(F.col("anchors")))
        )
    )
    sort_key = F.expr(
        "struct(key.doc_id IS NULL AS no_id, key.doc_id, key.content, first_line)"
    )
    earliest_df = runs_df.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("n")
    )
    duplicates_df = lookup_join(
        runs_df, earliest_df.filter("n > 1"), _CONTENT_KEY_COLUMNS, "inner"
    ).filter(sort_key > F.col("earliest"))
    line_numbers = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    removals_df = duplicates_df.groupBy("key").agg(
        F.sort_array(F.array_distinct(line_numbers)).alias("removed")
    )
    return _remove_lines(docs, measured(removals_df))


@dataclass(frozen=True)
class _LineRunExpressions:
    """Column expressions over ``lines``, the array of a document's non-blank lines."""

    min_lines: int
    min_chars: int

    def fingerprints(self) -> Column:
        """Return the ``hash`` and ``position`` of each window's minimum line hash, taking the leftmost on ties."""

        def select_fingerprint(start: Column) -> Column:
            width = F.get(
                F.filter(self._widths(), lambda width: self._counts(start, width)), 0
            )
            window = F.sequence(start, start + width - 1)
            entries = F.transform(
                window,
                lambda i: F.struct(_line_at(i).hash.alias("hash"), i.alias("position")),
            )
            return F.array_min(entries)

        return F.array_compact(
            F.transform("lines", lambda _, start: select_fingerprint(start))
        )

    def around(self, anchors: Column) -> Column:
        """Return the qualifying runs that start at an anchor or up to ``min_lines - 1`` lines before one."""

        def build_run_struct(start: Column, width: Column) -> Column:
            run = _line_run(start, width)
            return F.struct(
                F.xxhash64(run.hash, run.chars).alias("extension"),
                F.array_min(run.hash).alias("fingerprint"),
                _line_at(start).number.alias("first_line"),
                _line_at(start + width - 1).number.alias("last_line"),
            )

        def build_runs(start: Column) -> Column:
            widths = F.filter(self._widths(), lambda width: self._counts(start, width))
            return F.transform(widths, lambda width: build_run_struct(start, width))

        starts = F.transform(
            anchors,
            lambda pos: F.sequence(F.greatest(pos - self.min_lines + 1, F.lit(0)), pos),
        )
        return F.flatten(F.transform(F.array_distinct(F.flatten(starts)), build_runs))

    def _widths(self) -> Column:
        """Return the run widths to check. Longer runs are covered by overlapping shorter ones.

        Width 2 is always included so that blank lines between two duplicate lines are covered.
        """
        return F.lit(list(range(1, max(self.min_lines, 2) + 1)))

    def _counts(self, start: Column, width: Column) -> Column:
        n_chars = F.aggregate(
            _line_run(start, width), F.lit(0), lambda acc, line: acc + line.chars
        )
        return (start + width <= F.size("lines")) & (
            (width >= self.min_lines) | (n_chars >= self.min_chars)
        )


def _line_at(position: Column) -> Column:
    return F.get("lines", position)


def _line_run(start: Column, width: Column) -> Column:
    return F.transform(F.sequence(start, start + width - 1), _line_at)


def _hashed_lines() -> Column:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            line_number.alias("number"),
        )

    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_LINE_WHITESPACE))
    )
    return F.filter(
        F.transform(trimmed_lines, build_line_struct), lambda line: line.chars > 0
    )


def _remove_lines(docs: DataFrame, removals_df: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    lines = F.when(F.col("removed").isNotNull(), F.split("document.text", "\n"))
    remaining_lines_sql = (
        "transform(array_except(sequence(0, size(parts) - 1), removed), i -> parts[i])"
    )
    cleaned_doc = (
        F.col("document")
        .withField(
            "text",
            F.coalesce(
                F.array_join(F.expr(remaining_lines_sql), "\n"), "document.text"
            ),
        )
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    # Removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    joined_df = keyed_df.join(
        removals_df.hint("shuffle_hash"), "key", "left"
    ).withColumn("parts", lines)
    return joined_df.select(cleaned_doc.alias("document")).select("document.*")
