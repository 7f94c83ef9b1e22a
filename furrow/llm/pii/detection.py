"""Train a PII tagger on a corpus, then detect and mask PII spans.

Regex matches always take precedence. The tagger also scans the full text and adds what they miss:
national phone numbers, obfuscated addresses, other card formats, access tokens, and any other kinds
present in its training data. Detection and masking require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.documents import annotate_documents, sample_distinct_texts
from furrow.llm.pii.augmentation import generate_augmented_examples
from furrow.llm.pii.patterns import (
    PATTERN_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from furrow.llm.pii.tagger import Tagger

_SPAN_FIELDS = "kind: string, start: int, end: int"
_EXCERPT_CHARS = 120
_CHARS_BEFORE_SPAN = 40


def train_tagger(
    labelled_docs: DataFrame, max_excerpts: int = 4000, n_augmented: int = 12_000
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Uses at most ``max_excerpts`` short excerpts, taken around the spans and at one random offset per
    text, plus ``n_augmented`` augmented examples. Null ``spans`` are treated as empty, and null texts
    are skipped. If there is no training text, the tagger predicts no spans.
    """
    offsets_expr = f"""array_append(
        transform(spans, s -> greatest(s.start - {_CHARS_BEFORE_SPAN}, 0)),
        int(pmod(xxhash64(text), greatest(length(text) - {_EXCERPT_CHARS // 2}, 1))))"""
    excerpt_expr = f"""named_struct(
        'excerpt', substring(text, at + 1, {_EXCERPT_CHARS}),
        'marks', transform(
            filter(spans, s -> s.kind IS NOT NULL AND s.end > at AND s.start < at + {_EXCERPT_CHARS}),
            s -> struct(s.kind, greatest(s.start - at, 0), least(s.end - at, {_EXCERPT_CHARS}))))"""
    spans = F.coalesce(F.col("spans").cast(f"array<struct<{_SPAN_FIELDS}>>"), F.array())
    excerpts = (
        labelled_docs.filter("text != ''")
        .select("text", spans.alias("spans"))
        .selectExpr(f"inline(transform({offsets_expr}, at -> {excerpt_expr}))")
        .distinct()
    )
    sampled_rows = (
        excerpts.orderBy(F.xxhash64("excerpt", "marks")).limit(max_excerpts).collect()
    )
    examples = [
        (text, [Span(*span_row) for span_row in span_rows])
        for text, span_rows in sampled_rows
    ]
    return Tagger.train(examples + generate_augmented_examples(examples, n_augmented))


def bootstrap_tagger(docs: DataFrame, sample_size: int = 3000) -> Tagger:
    """Train a tagger on about ``sample_size`` unlabelled texts, using regex matches as weak labels.

    Cards are labelled by format only, because the tagger can't learn a checksum. It is validated later.
    """

    def label_texts(texts: list[str]) -> list[list]:
        return [[find_pattern_spans(text, checksum=False) for text in texts]]

    return train_tagger(
        annotate_documents(
            sample_distinct_texts(docs, sample_size),
            label_texts,
            f"spans array<struct<{_SPAN_FIELDS}>>",
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: (``kind``, ``start``, ``end``, ``tagged``) structs ordered by kind, then start.

    Offsets are zero-based code point indices, and ``end`` is exclusive. ``tagged`` flags spans detected
    only by the tagger; these never overlap another span. Each text is scanned independently and in
    full, regardless of its length or other columns. Null and empty texts have no spans, and empty input
    produces empty output.
    """

    def detect_spans(texts: list[str]) -> list[list]:
        return [list(map(_combine_spans, texts, tagger.tag(texts)))]

    return annotate_documents(
        docs, detect_spans, f"spans array<struct<{_SPAN_FIELDS}, tagged: boolean>>"
    )


def mask_spans(annotated_docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null texts stay null, and null ``spans`` are
    treated as empty. Each text is copied once, regardless of its length or number of spans.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(text.as_py(), text_spans.as_py())
                for text, text_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    # Only texts with spans to mask are sent from the JVM to Python.
    text_to_mask = F.when(F.size("spans") > 0, F.make_valid_utf8("text"))
    sorted_spans = F.expr(
        "array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    )
    return annotated_docs.withColumn(
        "text", F.coalesce(mask_texts(text_to_mask, sorted_spans), "text")
    )


def _mask_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _combine_spans(text: str, tagged: Iterable[Span]) -> list[tuple]:
    spans, covered = [], bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, False))
        covered[start:end] = b"\x01" * (end - start)
    for kind, start, end in tagged:
        if 1 not in covered[start:end] and is_plausible(kind, text[start:end]):
            spans.append((kind, start, end, True))
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )
