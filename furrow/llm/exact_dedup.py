"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries. Each distinct chunk gets an identifier, and a
text is then represented by its *recipe*, the list of its chunk identifiers. Identifiers are
verified against the chunk bytes, so equal recipes imply equal texts even when digests collide.

Full texts are never shuffled for comparison. Chunks, which are bounded in size, are shuffled once
for verification, after map-side deduplication. All other shuffles operate on recipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.documents import document_key, join_documents
from furrow.operators.joins import lookup_join
from furrow.session import measured

# A piece ends after a period, a newline or 256 characters. The last piece is always empty.
_PIECE_PATTERN = r"(?s)[^.\n]{0,255}.?"
# Maximum chunk size, as a multiple of the mean number of pieces.
_MAX_CHUNK_FACTOR = 4


def find_exact_duplicates(
    docs: DataFrame, mean_pieces: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``, ``n_chunks`` and the document's ``key``. ``mean_pieces`` (sentences per chunk)
    and ``digest_bits`` affect performance but not the grouping.

    Null text is treated as empty, and null ids sort first. Exactly one row per group is kept, even
    among duplicate rows. Other columns are ignored, and empty input produces empty output.
    """
    chunks_df = split_chunks(docs, mean_pieces).withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
    )
    chunk_ids_df = lookup_join(
        chunks_df, _find_digest_collisions(chunks_df), ["digest", "chunk"]
    )
    recipes_df = measured(
        chunk_ids_df.groupBy("key").agg(
            F.sort_array(
                F.collect_set(F.struct("position", "digest", "variant"))
            ).alias("recipe"),
            F.count_if(F.col("position") == 0).alias("copies"),
            F.max("text_sha256").alias("text_sha256"),
        )
    )
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max("key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    rows_df = lookup_join(recipes_df, groups_df, ["recipe"]).withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    )
    return rows_df.selectExpr(
        "key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "key = keeper AND copy = 1 AS kept",
        "text_sha256",
        "size(recipe) AS n_chunks",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, unchanged."""
    retained_keys_df = find_exact_duplicates(docs).filter("kept").select("key")
    return join_documents(retained_keys_df, docs, document_key()).select("document.*")


def split_chunks(docs: DataFrame, mean_pieces: int = 16) -> DataFrame:
    """Split each document into ``key``, ``position`` and ``chunk`` rows, with ``text_sha256`` on the first.

    A chunk starts at every piece whose hash is divisible by ``mean_pieces``, so an edit changes
    only the chunks around it. Every document has at least one chunk.
    """
    text = F.coalesce("text", F.lit(""))
    pieces_df = docs.select(
        document_key().alias("key"),
        F.sha2(text, 256).alias("text_sha256"),
        F.regexp_extract_all(text, F.lit(_PIECE_PATTERN), 0).alias("pieces"),
    )
    cut_points_sql = f"""filter(
        sequence(0, size(pieces)),
        i -> i IN (0, size(pieces)) OR xxhash64(get(pieces, i)) % {mean_pieces} = 0)"""
    boundaries_sql = f"""flatten(transform(
        cuts,
        (cut, i) -> sequence(cut, coalesce(get(cuts, i + 1) - 1, cut), {_MAX_CHUNK_FACTOR * mean_pieces})))"""
    chunks_sql = """transform(
        sequence(1, size(bounds) - 1),
        n -> array_join(transform(sequence(bounds[n - 1], bounds[n] - 1), i -> pieces[i]), ''))"""
    return (
        pieces_df.withColumn("cuts", F.expr(cut_points_sql))
        .withColumn("bounds", F.expr(boundaries_sql))
        .selectExpr(
            "key", "text_sha256", f"posexplode({chunks_sql}) AS (position, chunk)"
        )
        .withColumn("text_sha256", F.expr("if(position = 0, text_sha256, NULL)"))
    )


def _find_digest_collisions(chunks_df: DataFrame) -> DataFrame:
    """Return distinct chunks that share a ``digest``, each with a ``variant`` number to disambiguate it."""
    contents_df = chunks_df.select("digest", "chunk")
    collisions_df = measured(
        contents_df.distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .select("digest")
    )
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    return measured(
        contents_df.join(collisions_df, "digest", "left_semi")
        .distinct()
        .withColumn("variant", variant)
    )
