"""Lexicon-based toxicity scoring, with each match weighted by its edit distance and surrounding context."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskline.llm import ragged
from deskline.llm.batches import with_text_metrics
from deskline.llm.lexicon import NO_MATCH, Lexicon
from deskline.llm.logistic import sigmoid
from deskline.llm.texts import (
    CharacterClassifier,
    TextBuffer,
    WordSpans,
    is_utf8_continuation,
    is_word_character,
)

# Common insults in English, Spanish, French and German. Training adds corpus-specific terms.
SEED_TERMS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "scum",
        "stupid",
    ),
    *("estúpido", "gilipollas", "idiota", "imbécil"),
    *("abruti", "connard", "crétin", "salaud"),
    *("arschloch", "dummkopf", "trottel"),
)
# Common benign words that are one edit away from a seed term.
SEED_FALSE_POSITIVES = frozenset(
    "batch birch boron botch bustard butch closer ditch hitch idiom idioma itch laser leser loner looser loses lover "
    "lower mormon morn pitch poser salad salud witch".split()
)
# Cue words for reported or mentioned speech and for second-person address, in the same languages.
_REPORTING_WORDS = (
    *("called", "quote", "quoted", "said", "slur", "term", "word", "words", "wrote"),
    *("dijo", "llamó", "palabra", "dit", "mot", "traité", "nannte", "sagte", "wort"),
)
_SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "eres",
    "tú",
    "toi",
    "vous",
    "bist",
    "dich",
)
# Double quotation marks, and symbols that replace letters in obfuscated words.
_QUOTATION_MARKS = '"“”„«»'
_MASK_CHARACTERS = "*@$"

_WORD, _QUOTATION_MARK = 1, 2


@dataclass(frozen=True)
class ContextRules:
    """Multipliers applied to a match's base weight of 1, and context window sizes in words."""

    per_edit: float = 0.8
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 2.0
    cue_words: int = 5
    longest_quotation: int = 60
    burst_words: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of fuzzy-match false positives (``harmless``), and logistic regression weights."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon(SEED_TERMS))
    harmless: frozenset[str] = SEED_FALSE_POSITIVES
    context: ContextRules = ContextRules()
    weights: tuple[float, ...] = (-5.0, 0.0, 3.0, 3.2)

    def features(self, texts: TextBuffer) -> np.ndarray:
        """Return one feature vector per text.

        The features are an intercept and the ``log1p`` of the total match weight, the weight per 100 words and the
        maximum weight in any window of ``burst_words`` words.
        """
        words = EncodedWords(texts)
        edits = self.lexicon.edits(words.vocabulary)
        fuzzy_ids = np.flatnonzero((edits > 0) & (edits < NO_MATCH))
        fuzzy_words = words.vocabulary.to_strings().take(fuzzy_ids).to_pylist()
        edits[
            fuzzy_ids[np.array([word in self.harmless for word in fuzzy_words], bool)]
        ] = NO_MATCH

        matches = np.flatnonzero(edits[words.numbers] < NO_MATCH)
        offsets = np.searchsorted(matches, words.offsets)
        row_ids = ragged.segment_ids(offsets)
        weights = self.context.per_edit ** edits[
            words.numbers[matches]
        ] * self._context_factors(words, matches, row_ids)
        total = ragged.segment_reduce(np.add, weights, offsets, float)
        burst_ends = np.searchsorted(
            matches,
            np.minimum(matches + self.context.burst_words, words.offsets[row_ids + 1]),
        )
        bursts = np.add.reduceat(
            np.append(weights, 0),
            np.column_stack([np.arange(len(matches)), burst_ends]).ravel(),
        )
        # Smooth the denominator so that a single match in a very short text does not saturate the density.
        density = 100 * total / (np.diff(words.offsets) + 100)
        raw_features = (
            total,
            density,
            ragged.segment_reduce(np.maximum, bursts[::2], offsets, float),
        )
        return np.column_stack([np.ones(len(texts)), *map(np.log1p, raw_features)])

    def scores(self, texts: TextBuffer) -> np.ndarray:
        return sigmoid((self.features(texts) * self.weights).sum(axis=1))

    def _context_factors(
        self, words: EncodedWords, positions: np.ndarray, row_ids: np.ndarray
    ) -> np.ndarray:
        rules = self.context
        window_starts = np.maximum(positions - rules.cue_words, words.offsets[row_ids])
        window_ends = np.minimum(
            positions + rules.cue_words + 1, words.offsets[row_ids + 1]
        )
        is_quoted = words.in_quotation(positions, rules.longest_quotation)
        is_reported = words.any_of(_REPORTING_WORDS, window_starts, positions)
        is_addressed = (
            words.any_of(_SECOND_PERSON_WORDS, window_starts, window_ends)
            & ~is_quoted
            & ~is_reported
        )
        return (
            rules.quoted**is_quoted
            * rules.reported**is_reported
            * rules.addressed**is_addressed
        )


class EncodedWords:
    """Lowercased, dictionary-encoded words. ``numbers`` indexes into ``vocabulary``; ``offsets`` delimits the texts."""

    def __init__(self, texts: TextBuffer):
        self._texts = texts
        self._classes = _build_character_classifier().of(texts.data)
        words = WordSpans(texts, self._classes == _WORD)
        self._starts = words.starts
        self.offsets = words.offsets
        self.numbers, distinct_words = words.spellings().numbered()
        self.vocabulary = TextBuffer.of(
            pc.ascii_trim(distinct_words.lower().to_strings(), _MASK_CHARACTERS)
        )

    def any_of(
        self, cues: tuple[str, ...], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each word range ``[start, end)`` contains any of the cue words."""
        is_cue = pc.is_in(self.vocabulary.to_strings(), pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[self.numbers])
        return np.searchsorted(cue_positions, ends) > np.searchsorted(
            cue_positions, starts
        )

    def in_quotation(self, positions: np.ndarray, max_words: int) -> np.ndarray:
        """Return whether each word is inside a single-line quotation of at most ``max_words`` words."""
        quotes = np.flatnonzero(
            (self._classes == _QUOTATION_MARK) & ~is_utf8_continuation(self._texts.data)
        )
        line_starts = np.union1d(
            self._texts.offsets, np.flatnonzero(self._texts.data == 0x0A)
        )
        is_first_in_line = ragged.changes(np.searchsorted(line_starts, quotes, "right"))
        closing = np.flatnonzero(
            (np.arange(len(quotes)) - ragged.run_starts(is_first_in_line)) % 2
        )
        spans = np.searchsorted(
            self._starts, np.column_stack([quotes[closing - 1], quotes[closing]])
        )
        return (
            np.searchsorted(
                spans[spans[:, 1] - spans[:, 0] <= max_words].ravel(),
                positions,
                "right",
            )
            % 2
            == 1
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is toxic, replacing any column of that name.

    Only the text column is used. Null and empty texts score the same as any text without matches. Rows are scored
    independently, so duplicate rows get equal scores. The model is broadcast; training limits its size.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs,
        text_col,
        lambda texts: {"score": bc_model.value.scores(texts)},
        "score double",
    )


@cache
def _build_character_classifier() -> CharacterClassifier:
    def classify(character: str) -> int:
        if character in _QUOTATION_MARKS:
            return _QUOTATION_MARK
        return _WORD * (character in _MASK_CHARACTERS or is_word_character(character))

    return CharacterClassifier(classify)
