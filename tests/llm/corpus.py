"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from furrow.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with operators' output or internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "document",
    "size",
    "slot",
    "Score",
    "family",
    "kept",
    "chunk",
    "lines",
    "a.b",
    "c d",
]

SYLLABLES = {
    "en": "the ing th er ou wh ly sh",
    "de": "sch ung ein keit ü ver tz ß",
    "nl": "ij aa sch ver oe zijn het uu",
    "fr": "eau é ment oi aux è ç que",
    "es": "ción ñ os ado ll í ue rr",
}


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(word + rng.choice(separators) for word in words).rstrip(" ,.\n") + "."
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_texts_df(spark, texts):
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "12 34 !!", "de", None),
    (5, LONG_TEXT, "en", "b"),
    (6, generate_text(6, 80), "en", "a"),
    (6, generate_text(6, 80), "en", "a"),
    (7, generate_text(7, 80, "fr"), "fr", "b"),
    (7, generate_text(8, 80, "de"), "de", "b"),
    (None, generate_text(6, 80), None, "a"),
    (None, generate_text(9, 80, "es"), "es", None),
    (8, "x" * 100_000, None, "b"),
    (9, "日本語 🙂 \x00 İǅ é", None, "b"),
]


def create_edge_case_df(spark, rows=EDGE_CASE_ROWS):
    """Create a DataFrame with nulls, blank and very long texts, duplicate rows and IDs, and conflicting columns."""
    schema = SCHEMA + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )
