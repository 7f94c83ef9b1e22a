"""Training data augmentation with synthetic PII in uncommon formats and non-PII hard negatives.

Labelled data rarely has enough of either. Without them, the tagger learns to treat every digit as PII.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, digits

from furrow.llm.pii.patterns import Span
from furrow.llm.pii.tagger import Example

# Template placeholder -> (alphabet, minimum length, maximum length).
_PLACEHOLDERS = {
    "#": (digits, 1, 1),
    "N": (digits, 1, 3),
    "W": (ascii_lowercase, 2, 9),
    "X": (digits + "abcdef", 32, 48),
    "Z": (digits * 2 + ascii_letters, 24, 40),
}
# Templates by PII kind. The None key holds non-PII hard negatives.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.N@W#.W.W",
        "W_W@W-W.W",
        "W[at]W[dot]W",
        "W.W(at)W.W",
        "W [at] W.W",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "secret": ("X", "Z"),
    None: (
        "N",
        "####",
        "N.##",
        "N,###,###",
        "N%",
        "$N.##",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-##-## ##:##:##",
        "####-####",
        "(####)",
        "vN.N.N",
        "WN",
        "@W",
        "W.W",
        "https://W.W/W",
        "N + N = N",
        "N N N N",
        "[N]",
    ),
}
_CONTEXT_TEMPLATES = (
    "{} ",
    "{} ",
    "{} ",
    "{}, ",
    "{}. ",
    "{}.\n",
    "{}\n",
    '= "{}" ',
    "({}) ",
)
_CONTEXT_CHARS = 40


def generate_augmented_examples(
    examples: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, each a PII-free excerpt with a synthetic value at a word boundary."""
    rng = Random(seed)
    negative_texts = [text for text, spans in examples if not spans]
    kinds = [*_VALUE_TEMPLATES, None, None]
    return [
        _insert_synthetic_value(rng.choice(negative_texts), rng.choice(kinds), rng)
        for _ in range(count if negative_texts else 0)
    ]


def _insert_synthetic_value(text: str, kind: str | None, rng: Random) -> Example:
    offset = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
    before = text[max(offset - _CONTEXT_CHARS, 0) : offset] + prefix
    after = (
        suffix + text[offset : offset + _CONTEXT_CHARS] if rng.random() < 0.95 else ""
    )
    value = "".join(
        _fill_placeholder(character, rng)
        for character in rng.choice(_VALUE_TEMPLATES[kind])
    )
    return before + value + after, (
        [Span(kind, len(before), len(before + value))] if kind else []
    )


def _fill_placeholder(character: str, rng: Random) -> str:
    alphabet, min_length, max_length = _PLACEHOLDERS.get(character, (character, 1, 1))
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
