"""Detect and redact PII using regular expressions for fixed formats and a sequence tagger for free-form values.

The patterns match email addresses, IP addresses, card numbers and international phone numbers. The tagger is a
linear-chain conditional random field (CRF) over word shapes and their context. It is trained on a small labelled
table to recognise names, street addresses, birth dates or any other kind annotated in that table.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.llm import buffers
from hextrail.llm.crf import CONTEXT_RADIUS, Chain, LinearChainCRF
from hextrail.llm.documents import doc_id, text_or_empty
from hextrail.llm.word_shapes import ANY_WORD, Words, extract_word_features

# Cue words that often appear near PII, grouped by category, in English, German, French and Spanish.
_CUE_GROUPS = {
    "title": "mr mrs ms miss dr prof herr herrn frau monsieur madame mme mlle señor señora sr sra",
    "naming": "name named dear signed sincerely regards author liebe lieber heiße nom cher chère nombre llamo",
    "phone": "phone tel telephone mobile fax telefon téléphone tél teléfono móvil",
    "calling": "call dial ring anrufen appelez llame",
    "birth": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    "street after": "street st avenue ave road rd lane drive boulevard blvd way straße strasse weg platz allee",
    "street before": "rue chemin quai calle avenida paseo",
    "residence": "address lives resides deliver ship adresse anschrift wohnt habite dirección vive",
    "identity": "ssn passport licence taxpayer ausweis reisepass passeport pasaporte dni",
    "bank": "iban account konto compte cuenta",
    "card": "card visa mastercard karte kreditkarte carte tarjeta",
    "link": "is was at on to no number ist am in est le es el en",
}
CUES = {word: group for group, words in _CUE_GROUPS.items() for word in words.split()}

_SLICE_BYTES = 1 << 20
_PIECE_LENGTH = 1 << 19
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "matched": pa.bool_(),
        "tagged": pa.bool_(),
    }
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, matched: boolean, tagged: boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip_address(text: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in text.split(".")
    )


# Maps each kind to (prefilter regex, pattern, validator). No pattern is retried within a run of characters
# where it has already failed, so matching time is linear in the text length.
_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": ("[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside, ``2 * k + 1`` begins kind ``k`` and ``2 * k + 2`` continues it."""

    kinds: tuple[str, ...]
    cues: Mapping[str, str]
    feature_nos: dict[str, int]
    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 5000,
        cues: Mapping[str, str] = CUES,
        penalty: float = 0.1,
    ) -> Self:
        """Train on ``text`` and ``spans``, an array of (kind, start, end) in code points with an exclusive end.

        Rows are deduplicated and up to ``max_examples`` are sampled by hash; keep them to a few sentences each.
        Null text and null span arrays are treated as empty, and spans with a null field are skipped. A span labels
        every word it overlaps, and later spans take precedence. A model trained without spans never tags anything.
        """
        examples_df = labelled_df.select(
            F.make_valid_utf8(text_or_empty()).alias("text"), "spans"
        ).distinct()
        rows = (
            examples_df.orderBy(F.xxhash64("text"), "text", "spans")
            .limit(max_examples)
            .collect()
        )
        words = extract_word_features([row.text for row in rows], cues)
        spans = sorted(
            (
                offset + max(span.start, 0),
                offset + min(span.end, len(row.text)),
                span.kind,
            )
            for row, offset in zip(rows, words.text_starts, strict=False)
            for span in row.spans or ()
            if span and None not in (span.kind, span.start, span.end)
        )
        kinds = tuple(sorted({kind for *_, kind in spans}))
        labels = np.zeros(len(words.types), np.int64)
        for start, end, kind in spans:
            span_labels = labels[
                np.searchsorted(words.ends, start, "right") : np.searchsorted(
                    words.starts, end
                )
            ]
            span_labels[:], span_labels[:1] = (
                2 * kinds.index(kind) + 2,
                2 * kinds.index(kind) + 1,
            )
        labels[words.is_line_break] = 0

        feature_ids = {
            name: index
            for index, name in enumerate(sorted({ANY_WORD}.union(*words.features)))
        }
        crf = LinearChainCRF.fit(
            _build_chain(words, feature_ids),
            labels,
            len(feature_ids),
            2 * len(kinds) + 1,
            penalty,
        )
        return cls(kinds, cues, feature_ids, crf)

    def tag(
        self, texts: Sequence[str], piece_length: int = _PIECE_LENGTH
    ) -> list[list[Span]]:
        """Return the most likely spans for each text. ``piece_length`` bounds memory without affecting the result."""
        short_text_spans = iter(
            self._tag_together([text for text in texts if len(text) <= piece_length])
        )
        return [
            (
                next(short_text_spans)
                if len(text) <= piece_length
                else self._tag_in_pieces(text, piece_length)
            )
            for text in texts
        ]

    def _tag_in_pieces(self, text: str, piece_length: int) -> list[Span]:
        """Tag a long text in chunks of whole lines.

        Labels are independent across line breaks, so each chunk only needs the surrounding words as context.
        """
        spans, start = [], 0
        while start < len(text):
            end = _line_end(text, start + piece_length)
            context_start, context_end = start, end
            for _ in range(CONTEXT_RADIUS - 1):
                context_start, context_end = max(
                    text.rfind("\n", 0, context_start), 0
                ), _line_end(text, context_end + 1)
            (chunk_spans,) = self._tag_together([text[context_start : context_end + 1]])
            absolute_spans = (
                Span(span.kind, context_start + span.start, context_start + span.end)
                for span in chunk_spans
            )
            spans += [span for span in absolute_spans if start <= span.start < end]
            start = end
        return spans

    def _tag_together(self, texts: Sequence[str]) -> list[list[Span]]:
        words = extract_word_features(texts, self.cues)
        kind_ids, is_continuation = np.divmod(
            self.field.decode(_build_chain(words, self.feature_nos)) - 1, 2
        )
        is_continuation = (is_continuation == 1) & (kind_ids == np.roll(kind_ids, 1))
        first_words, last_words = (
            np.flatnonzero((kind_ids >= 0) & ~np.roll(is_continuation, -shift))
            for shift in (0, 1)
        )
        rows = (
            np.searchsorted(words.text_starts, words.starts[first_words], "right") - 1
        )
        span_bounds = (
            np.stack([words.starts[first_words], words.ends[last_words]], axis=1)
            - words.text_starts[rows, None]
        )
        spans = [[] for _ in texts]
        for row, kind_id, bounds in zip(
            rows, kind_ids[first_words], span_bounds.tolist(), strict=True
        ):
            spans[row].append(Span(self.kinds[kind_id], *bounds))
        return spans


def _line_end(text: str, start: int) -> int:
    return end if (end := text.find("\n", start)) >= 0 else len(text)


def _build_chain(words: Words, feature_ids: Mapping[str, int]) -> Chain:
    known_features = [
        [feature_ids[name] for name in names if name in feature_ids]
        for names in words.features
    ]
    features = np.fromiter(chain.from_iterable(known_features), np.int64)
    return Chain(
        words.types,
        words.is_line_break,
        features,
        buffers.lengths_to_offsets(list(map(len, known_features))),
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Each span is (kind, start, end, matched, tagged), in code points with an exclusive end. It is ``matched`` by a
    pattern, ``tagged`` by the model, or both. For each kind, the leftmost non-overlapping matches are kept if they
    pass validation: octets up to 255 for ``ip``, 13 to 19 digits with a valid Luhn checksum for ``card``, and 9 to
    15 digits for ``phone``. A match overrides any overlapping tag of another kind. Spans are sorted by kind
    (``PATTERN_KINDS`` first, then the others by name) and then by position.

    Null or empty text has no spans. Long texts are decoded in chunks of whole lines, which does not affect the
    result; a chunk uses about 60 bytes per character. Rows are processed independently, so null ids and duplicate
    rows are preserved, and empty input gives empty output. Other columns are ignored. No shuffle is required.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(texts, tagger)], pa.list_(_SPAN_ARROW_TYPE)
        )

    return documents.select(
        doc_id(), detect_spans(F.make_valid_utf8(text_or_empty())).alias("spans")
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest one. All rows and columns are preserved, null
    text stays null, and empty input gives empty output.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_spans(text, spans) for text, spans in _scan(texts, tagger)],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), redact(F.make_valid_utf8(text_or_empty()))),
    )


def _scan(batch: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with the spans found by the patterns and the tagger."""
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    for chunk in buffers.slice_by_text_size(batch, _SLICE_BYTES):
        texts = batch[chunk].to_pylist()
        matches = [{} for _ in texts]
        for kind, (prefilter, pattern, is_valid) in _PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(batch[chunk], prefilter)
            ).to_pylist():
                candidates = re.finditer(pattern, texts[row])
                matches[row][kind] = [
                    Span(kind, *match.span())
                    for match in candidates
                    if is_valid(match[0])
                ]
        for text, matches_by_kind, predictions in zip(
            texts, matches, tagger.tag(texts), strict=True
        ):
            matched, tagged = set(chain(*matches_by_kind.values())), {
                span
                for span in predictions
                if not _is_overridden_by_pattern(span, matches_by_kind)
            }
            spans = sorted(
                matched | tagged, key=lambda span: (kinds.index(span.kind), span)
            )
            yield text, [(*span, span in matched, span in tagged) for span in spans]


def _is_overridden_by_pattern(
    prediction: Span, matches_by_kind: Mapping[str, list[Span]]
) -> bool:
    return any(
        bisect_right(spans, prediction.start, key=attrgetter("end"))
        < bisect_left(spans, prediction.end, key=attrgetter("start"))
        for kind, spans in matches_by_kind.items()
        if kind != prediction.kind
    )


def _redact_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
