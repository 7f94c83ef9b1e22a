"""Hierarchical language identification: predict the family, then the language within that family.

Each step uses one-vs-one linear support vector machines (SVMs) over hashed character n-grams. The SVM
for two similar languages is trained on only those two, so its weights focus on the features that
distinguish them. Each SVM is trained in its own task, and prediction requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from sys import maxunicode
from unicodedata import category
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.documents import annotate_documents, code_points, sample_distinct_texts
from furrow.llm.svm import SparseVector, train_svm
from furrow.session import collect_metadata, create_local_df, measured

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each training text is augmented with excerpts of these word counts, so the SVMs handle short texts.
_EXCERPT_WORDS = (1, 2, 3, 6, 12)


class NgramVectorizer:
    """Encodes a text as the square roots of the relative frequencies of its hashed character n-grams."""

    def __call__(self, text: str) -> SparseVector | None:
        """Vectorize ``text``, or return None if it has no letters. Runs of non-word characters become one space."""
        if not any(map(str.isalpha, text)):
            return None
        char_codes = code_points(f" {text.lower()} ")
        in_word = self._in_word.take(char_codes)
        symbols = np.where(in_word, char_codes, ord(" "))[
            np.append(True, in_word[1:] | in_word[:-1])
        ]
        ngram_hashes = [symbols * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + symbols[offset:]) * _HASH_MULTIPLIER
            )
        buckets = np.concatenate(ngram_hashes) >> (32 - _HASH_BITS)
        counts = np.bincount(buckets)
        indexes = np.flatnonzero(counts > 0)
        return indexes, np.sqrt(counts[indexes] / len(buckets), dtype=np.float32)

    @cached_property
    def _in_word(self) -> np.ndarray:
        """Lookup table indicating whether each code point is a letter or a combining mark."""
        return np.fromiter(
            (cat[0] in "LM" for cat in map(category, map(chr, range(maxunicode + 1)))),
            bool,
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``classes``, stored as the columns of ``weights`` in lexicographic order."""

    classes: Sequence[str]
    weights: np.ndarray

    def winner(self, vector: SparseVector) -> tuple[str, float]:
        """Return the most likely class and its probability, using pairwise coupling (Price et al., 1995)."""
        indexes, values = vector
        log_odds = np.zeros((len(self.classes),) * 2)
        log_odds[self._pairs] = values @ self.weights.take(indexes, axis=0)
        scores = 1 / np.exp(log_odds.T - log_odds).sum(axis=1)
        return self.classes[scores.argmax()], scores.max() / scores.sum()

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.classes), 1)


@dataclass(frozen=True)
class LanguageModel:
    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    def predict(self, vector: SparseVector | None) -> tuple[str, float, str | None]:
        if vector is None or not self.within_family:
            return UNDETERMINED, 0.0, None
        family, family_prob = self.between_families.winner(vector)
        language, language_prob = self.within_family[family].winner(vector)
        return language, family_prob * language_prob, family


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using at most ``per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts
    ``und`` for every text.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked_df = sample_distinct_texts(valid_df, per_language, by=["lang"]).withColumn(
        "rank", rank
    )
    sample_df = measured(
        ranked_df.filter(F.col("rank") <= per_language).select("lang", "text")
    )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    family_members = defaultdict(list)
    for (language,) in sorted(
        collect_metadata(sample_df.select("lang").distinct(), "languages")
    ):
        family_members[family_by_language.get(language, language)].append(language)
    class_maps = [
        family_members,
        *(
            {language: [language] for language in family}
            for family in family_members.values()
        ),
    ]
    family_classifier, *language_classifiers = _train_one_vs_one_classifiers(
        sample_df, class_maps
    )
    return LanguageModel(
        family_classifier, dict(zip(family_members, language_classifiers))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and its ``family``, based only on the full text.

    A text that is null, empty or has no letters gets ``und``, score 0 and a null family. Ties go to the
    language that sorts first. Rows are classified independently, and empty input produces empty output.
    """
    vectorizer = NgramVectorizer()

    def predict_batch(texts: list[str]) -> list[Sequence]:
        return list(zip(*(model.predict(vectorizer(text)) for text in texts)))

    return annotate_documents(
        docs, predict_batch, "lang_pred string, score double, family string"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least ``min_score``, unchanged."""
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(
        F.col("family").isNotNull() & (F.col("score") >= min_score)
    ).select("document.*")


def _train_one_vs_one_classifiers(
    sample_df: DataFrame, class_maps: Sequence[Mapping[str, Sequence[str]]]
) -> list[OneVsOneClassifier]:
    """Train a one-vs-one classifier for each class-to-languages mapping in ``class_maps``."""
    labels = [
        (classifier_id, svm_id, language, label)
        for classifier_id, classes in enumerate(class_maps)
        for svm_id, pair in enumerate(combinations(classes.values(), 2))
        for languages, label in zip(pair, (1.0, -1.0))
        for language in languages
    ]
    labels = create_local_df(
        sample_df.sparkSession,
        labels,
        "tournament long, machine long, lang string, sign double",
    )
    weights_df = (
        sample_df.join(F.broadcast(labels), "lang")
        .groupBy("tournament", "machine")
        .applyInArrow(
            _train_binary_svm, "tournament long, machine long, weights binary"
        )
    )
    shapes = [
        (1 << _HASH_BITS, len(classes) * (len(classes) - 1) // 2)
        for classes in class_maps
    ]
    weights = [np.zeros(shape, np.float32) for shape in shapes]
    for classifier_id, svm_id, weight_bytes in weights_df.collect():
        weights[classifier_id][:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    return [
        OneVsOneClassifier(list(classes), matrix)
        for classes, matrix in zip(class_maps, weights)
    ]


def _train_binary_svm(rows: pa.Table) -> pa.Table:
    vectorizer = NgramVectorizer()
    vectors = []
    labels = []
    for text, label in sorted(zip(rows["text"].to_pylist(), rows["sign"].to_pylist())):
        text_vectors = list(
            filter(None, map(vectorizer, [text, *_extract_excerpts(text)]))
        )
        vectors += text_vectors
        labels += [label] * len(text_vectors)
    weights = train_svm(vectors, np.array(labels), 1 << _HASH_BITS).astype(np.float32)
    return rows.select(["tournament", "machine"])[:1].append_column(
        "weights", [[weights.tobytes()]]
    )


def _extract_excerpts(text: str) -> list[str]:
    words, seed = text.split(), crc32(text.encode())
    starts = (crc32(bytes([length]), seed) % len(words) for length in _EXCERPT_WORDS)
    return [
        " ".join(words[start : start + length])
        for start, length in zip(starts, _EXCERPT_WORDS)
    ]
