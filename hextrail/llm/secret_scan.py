"""Detect credentials in text using regex patterns and a compression-based novelty score.

Keys and passwords have high entropy: even when compressed with their surrounding text and a dictionary of
common identifiers, they add about one byte per character. Names, paths and words add far less.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from hextrail.llm.documents import doc_id, text_bytes

KINDS = ("assign", "access", "hex", "novel")

# Known secret formats: (regex, capture group containing the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Keywords and well-known key prefixes that suggest a credential.
_CUE = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|cookie|session|signature|private)"
    r"|AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|\b[rs]k[-_]|eyJ|://[A-Za-z0-9_.-]{1,64}:"
)
_MAX_CUE_DISTANCE = 48
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_!#$%*~^-]{16,}={0,2}")
_ONE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTEXT_CHARS = 512

# Words commonly found in identifiers near credentials.
IDENTIFIER_WORDS = """
    access account address admin algorithm application authentication authorization backend bucket buffer cache
    callback certificate change client column config configuration connection content context controller create
    credentials current customer database default delete description development directory dummy enabled encoded
    encryption endpoint environment example expiration expires factory field file format from function generate
    generator get handler hash header here identifier index insert instance internal key length list load local
    location login manager message method minimum name number object options parameter password path placeholder
    policy prefix primary private production profile project property provider public random read redacted
    refresh replace repository request required reset resource response sample secret security server service
    session set settings signature storage store string system temporary test timeout token type update user
    username validate validation value variable version your
""".split()

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_SCHEMA = "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


def scan_secrets(
    documents: DataFrame,
    min_novelty: float = 0.75,
    identifiers: Iterable[str] = IDENTIFIER_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then ``KINDS`` order.

    Each finding is (kind, start, end, novelty). Offsets are in code points and the end is exclusive. Novelty is
    the increase in compressed size, in bytes per character. The first three kinds are regex matches, reported
    in full regardless of novelty. An ``assign`` span covers the keyword through the end of the value, but only
    the value is scored. A ``novel`` finding is any string of 16 or more characters, other than a plain word,
    that contains or closely follows a keyword on the same line and scores at least ``min_novelty``.
    Findings of different kinds may overlap.

    Null or empty texts have no findings, and long texts are not truncated. Rows are processed independently
    with no shuffle, so null ids and duplicate rows are preserved. Empty input produces empty output.
    Other columns are ignored.
    """
    dictionary = " ".join(
        f"{word}_{word.upper()}_{word.title()}" for word in identifiers
    ).encode()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(dictionary, min_novelty)
        for batch in batches:
            findings = [()] * len(batch)
            # Every finding requires a cue or a hex string, so one vectorized prefilter skips most texts.
            is_candidate = pc.match_substring_regex(
                batch["bytes"], f"{_CUE}|{_PATTERNS['hex'][0]}"
            )
            for row_idx in pc.indices_nonzero(is_candidate).to_pylist():
                findings[row_idx] = scanner.findings(
                    batch["bytes"][row_idx].as_py().decode(errors="replace")
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE)),
                }
            )

    return documents.select(doc_id(), text_bytes().alias("bytes")).mapInArrow(
        scan_partition, _SCHEMA
    )


class _Scanner:
    def __init__(self, dictionary: bytes, min_novelty: float):
        compression_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=9, dict_data=compression_dict, write_content_size=False
        )
        self._min_novelty = min_novelty
        self._cue = re.compile(_CUE, re.ASCII)

    def findings(self, text: str) -> list[Finding]:
        results = [
            Finding(kind, *match.span(), self._novelty(text, *match.span(group)))
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        for start, end in self._sensitive_strings(text):
            if (novelty := self._novelty(text, start, end)) >= self._min_novelty:
                results.append(Finding("novel", start, end, novelty))
        return sorted(
            results, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _sensitive_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for match in _CANDIDATE.finditer(text):
            start, end = match.span()
            window_start = max(0, start - _MAX_CUE_DISTANCE)
            search_start = max(window_start, text.rfind("\n", window_start, start) + 1)
            if not _ONE_WORD.fullmatch(match[0]) and self._cue.search(
                text, search_start, end
            ):
                yield start, end

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the candidate's marginal compressed size in bytes per character.

        Other occurrences of the candidate are removed from the context so they do not lower its score.
        """
        candidate = text[start:end]
        context = (
            text[end : end + _CONTEXT_CHARS]
            + text[max(0, start - _CONTEXT_CHARS) : start]
        )
        context = context.replace(candidate, "").encode()
        added_bytes = len(
            self._compressor.compress(context + candidate.encode())
        ) - len(self._compressor.compress(context))
        return added_bytes / len(candidate)
