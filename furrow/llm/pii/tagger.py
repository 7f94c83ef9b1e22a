"""Train the network on labelled spans and tag texts of any length using overlapping windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from furrow.llm.documents import code_points
from furrow.llm.optimiser import Adam
from furrow.llm.pii.network import BiLstmNetwork
from furrow.llm.pii.patterns import Span

Example = tuple[str, list[Span]]

# Characters in a group share a symbol id, so the network learns formats and can't memorise values.
_SYMBOL_GROUPS = (
    "0123456789",
    "a",
    "bcdef",
    "t",
    "ABCDEF",
    "\n",
    *"@.,:-_+/=()[]",
    "\"'",
)
_PADDING, _LETTER, _CAPITAL, _SPACE, _OTHER = range(5)
_N_SYMBOLS = _OTHER + 1 + len(_SYMBOL_GROUPS)

_TRAINING_WINDOW = 80
_TRAINING_BATCH = 48
_INFERENCE_BATCH = 1024
_GRADIENT_CLIP = 5.0


class SpanPrediction(NamedTuple):
    """A span predicted in one window. ``score`` is its tag's total margin over the "outside" tag."""

    start: int
    end: int
    kind: str
    score: float


@dataclass(frozen=True)
class Tagger:
    """A sequence tagger that processes ``window`` characters at a time. Tag ``n`` maps to ``kinds[n - 1]``."""

    kinds: Sequence[str]
    network: BiLstmNetwork
    symbol_table: np.ndarray
    window: int = 256
    overlap: int = 40

    @classmethod
    def train(
        cls, examples: Sequence[Example], steps: int = 500, seed: int = 0
    ) -> Tagger:
        """Maximise the likelihood of the labelled spans over ``steps`` batches of random windows."""
        rng = np.random.default_rng(seed)
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        symbol_table = np.array(
            [_symbol_id(chr(code_point)) for code_point in range(0x10000)], np.uint8
        )
        tagger = cls(
            kinds, BiLstmNetwork.initial(_N_SYMBOLS, len(kinds) + 1, rng), symbol_table
        )
        if kinds:
            tagger._fit(
                [tagger._symbols_and_tags(*example) for example in examples], steps, rng
            )
        return tagger

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict sorted, non-overlapping spans for each text."""
        predictions = [[] for _ in texts]
        for batch in batched(
            self._windows(texts) if self.kinds else (), _INFERENCE_BATCH
        ):
            symbols = np.array([window for _, _, window in batch]).T
            emissions = self.network.emissions(symbols)
            tags = self.network.best_tags(emissions)
            for window_idx in np.flatnonzero(tags.any(axis=0)).tolist():
                text_idx, offset, _ = batch[window_idx]
                window_predictions = self._sightings(
                    tags[:, window_idx],
                    emissions[:, :, window_idx],
                    offset,
                    len(texts[text_idx]),
                )
                predictions[text_idx] += window_predictions
        return [
            merge_span_predictions(text_predictions) for text_predictions in predictions
        ]

    def _windows(self, texts: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, offset, symbols) for each window, padding the last window of each text."""
        padding = np.full(self.window, _PADDING, np.uint8)
        for text_idx, text in enumerate(texts):
            symbols = np.concatenate([self._symbols(text), padding])
            for offset in range(
                0, max(len(text) - self.overlap, 1), self.window - self.overlap
            ):
                yield text_idx, offset, symbols[offset : offset + self.window]

    def _sightings(
        self, tags: np.ndarray, emissions: np.ndarray, offset: int, text_length: int
    ) -> Iterator[SpanPrediction]:
        """Yield a window's predicted spans, clipped to the range where no other window has more context."""
        clip_start = self.overlap // 2 if offset else 0
        is_last = offset + self.window >= text_length
        clip_end = (
            text_length - offset
            if is_last
            else self.window - self.overlap + self.overlap // 2
        )
        boundaries = (
            np.flatnonzero(np.diff(tags[clip_start:clip_end], prepend=-1, append=-1))
            + clip_start
        )
        for start, end in pairwise(boundaries.tolist()):
            if tag := tags[start]:
                score = float(
                    (emissions[start:end, tag] - emissions[start:end, 0]).sum()
                )
                yield SpanPrediction(
                    offset + start, offset + end, self.kinds[tag - 1], score
                )

    def _symbols(self, text: str) -> np.ndarray:
        return self.symbol_table.take(code_points(text), mode="clip")

    def _symbols_and_tags(self, text: str, spans: Iterable[Span]) -> np.ndarray:
        """Encode an example as symbol and tag rows, right-padded so the network learns end-of-text context."""
        encoded = np.zeros(
            (2, max(len(text) + _TRAINING_WINDOW // 8, _TRAINING_WINDOW)), np.uint8
        )
        encoded[0, : len(text)] = self._symbols(text)
        for kind, start, end in spans:
            encoded[1, start:end] = self.kinds.index(kind) + 1
        return encoded

    def _fit(
        self, examples: list[np.ndarray], steps: int, rng: np.random.Generator
    ) -> None:
        optimiser = Adam(self.network.parameters, rate=0.03, n_steps=steps)
        n_offsets = np.array(
            [example.shape[1] - _TRAINING_WINDOW + 1 for example in examples]
        )
        for _ in range(steps):
            batch_indices = rng.integers(len(examples), size=_TRAINING_BATCH)
            offsets = rng.integers(n_offsets[batch_indices])
            windows = [
                examples[i][:, offset : offset + _TRAINING_WINDOW]
                for i, offset in zip(batch_indices, offsets)
            ]
            _, gradients = self.network.gradients(*np.stack(windows, axis=2))
            norm = float(sum((gradient**2).sum() for gradient in gradients)) ** 0.5
            scale = max(norm / _GRADIENT_CLIP, _TRAINING_BATCH)
            optimiser.step([gradient / scale for gradient in gradients])


def merge_span_predictions(predictions: Iterable[SpanPrediction]) -> list[Span]:
    """Merge the span predictions from all windows of a text.

    Contiguous predictions become one span, which may cross any number of windows. The span takes the
    kind with the highest total score, so a window that covers only its tail is outweighed.
    """
    groups: list[list[SpanPrediction]] = []
    for prediction in sorted(predictions):
        if groups and prediction.start <= groups[-1][-1].end:
            groups[-1].append(prediction)
        else:
            groups.append([prediction])
    spans = []
    for group in groups:
        scores_by_kind = dict.fromkeys((prediction.kind for prediction in group), 0.0)
        for prediction in group:
            scores_by_kind[prediction.kind] += prediction.score
        spans.append(
            Span(
                max(scores_by_kind, key=scores_by_kind.get),
                group[0].start,
                group[-1].end,
            )
        )
    return spans


def _symbol_id(character: str) -> int:
    for symbol, group in enumerate(_SYMBOL_GROUPS, start=_OTHER + 1):
        if character in group:
            return symbol
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    return _SPACE if character.isspace() else _OTHER
