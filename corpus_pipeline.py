"""Build a deduplicated, source-mixed and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the dataset folder. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.dataset import Dataset
from furrow.llm.bpe import encode_texts
from furrow.llm.exact_dedup import drop_exact_duplicates
from furrow.llm.language import filter_by_language_score, train_language_model
from furrow.llm.minhash import MinHash
from furrow.llm.mixing import mix_sources
from furrow.llm.near_dedup import drop_near_duplicates
from furrow.llm.queries import load_multilingual_vocabulary, rotating_weights
from furrow.session import measured


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language score fails the 0.5 threshold."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, emitting one row per use of a document (up to three epochs)."""
    return mix_sources(docs, rotating_weights, budget=1.0, max_epochs=3).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    return encode_texts(docs, load_multilingual_vocabulary()).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = measured(stage(spark, docs, sf_dir))
    return docs
