"""Run each operator on a dataset folder with production settings, returning one row per input row.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.dataset import Dataset
from furrow.llm.bpe import Vocabulary, encode_texts
from furrow.llm.embedding_dedup import find_embedding_duplicates
from furrow.llm.exact_dedup import find_exact_duplicates
from furrow.llm.language import identify_languages, train_language_model
from furrow.llm.line_dedup import drop_repeated_runs
from furrow.llm.minhash import MinHash
from furrow.llm.mixing import Weights, mix_sources
from furrow.llm.near_dedup import near_duplicates
from furrow.llm.pii.detection import bootstrap_tagger, find_personal_data
from furrow.llm.pii.patterns import PATTERN_KINDS
from furrow.llm.quality import (
    score_quality,
    train_quality_model,
    sample_trusted_documents,
)
from furrow.llm.sharding import shuffle_into_shards

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_CUTOFF = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = _read_documents(spark, folder).withColumn("held_out", _assign_fold(4) == 2)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count; return their positions, sizes and checksums."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(_read_documents(spark, folder), N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(_read_documents(spark, folder)).drop("key", "n_chunks")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its connected component."""
    return find_embedding_duplicates(
        Dataset(spark, folder).table("embeddings"), threshold=0.95
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, using those labelled good as positives and holding out a fifth from training."""
    held_out = _assign_fold(5) == 0
    docs = _read_documents(spark, folder).withColumn("held_out", held_out)
    train_df = docs.filter("NOT held_out").select("doc_id", "text")
    positive_labels = (
        Dataset(spark, folder)
        .table("labels")
        .filter((F.col("quality") == 1) & ~held_out)
    )
    model = train_quality_model(
        sample_trusted_documents(train_df, positive_labels), train_df
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_texts(
        _read_documents(spark, folder), load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at 80% word-bigram similarity and mark each group's smallest id as kept."""
    return near_duplicates(
        _read_documents(spark, folder), MinHash(shingle_words=2, threshold=0.8)
    ).drop("key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix with rotating weights."""
    return mix_sources(
        _read_documents(spark, folder), rotating_weights, budget=1.0, max_epochs=3
    ).taken()


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the pattern-based matches."""
    docs = _read_documents(spark, folder)
    pii_df = find_personal_data(docs, bootstrap_tagger(docs)).select("doc_id", "spans")
    pattern_spans = F.filter("spans", lambda span: ~span.tagged)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def texts_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return drop_repeated_runs(_read_documents(spark, folder)).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def rotating_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 1, 2, 3, 1, 2, 3, ... to ``sources`` in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("documents")


def _assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing the id. Null ids get -1, so they are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))
