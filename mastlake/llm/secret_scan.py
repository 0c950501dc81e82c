"""Detect credentials in documents and estimate their strength.

Three regexes detect secrets by format. In addition, `guessing` scores every value found in a
credential context: a weak value suggests a human-chosen password, a strong one a generated secret.
Both are leaks, but they need different remediation. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mastlake.llm.guessing import COMMON_WORDS, PasswordStrengthEstimator
from mastlake.llm.texts import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "weak", "strong")
# Minimum log10 guess count for a credential to be classified as strong.
STRONG_THRESHOLD = 10.0

# In every secret and context pattern, capture group 1 is the secret value.
_SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "(AKIA[A-Z0-9]{16,})",
    "hex": "([0-9a-f]{24,})",
}
_MIN_ASSIGNED_LENGTH = 6

_CREDENTIAL_NAME_PATTERN = "(?i:pass(?:word|wort|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key)"
_ASSIGNMENT_PATTERN = rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
_UNQUOTED_VALUE_PATTERN = r"""([^\s"'`=>][^\s"'`]{2,}[^\s"'`.,;)])"""
_CONTEXT_PATTERNS = (
    rf'{_ASSIGNMENT_PATTERN}"([^"\n]{{4,}})"',
    rf"{_ASSIGNMENT_PATTERN}'([^'\n]{{4,}})'",
    _ASSIGNMENT_PATTERN + _UNQUOTED_VALUE_PATTERN,
    f"--{_CREDENTIAL_NAME_PATTERN} +{_UNQUOTED_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]{4,})@",
    "(?i:authorization: *(?:bearer|basic) +)([A-Za-z0-9+/_.=~-]{4,})",
)
# False positives in a credential context: variables, function calls, masked values, CLI options and keywords.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|%.*%|<.*>|\{.*\}|\[.*\]|[\w.]+[(\[].*|[*xX.#]+|--.*|(?i:none|null|true|false|string)"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    log10_guesses: float | None = None
    parts: list[str] | None = None


def find_secrets(
    documents: DataFrame,
    wordlist: Iterable[str] = COMMON_WORDS,
    strong_threshold: float = STRONG_THRESHOLD,
) -> DataFrame:
    """Return each row's doc_id and `findings` (kind, start, end, log10_guesses, parts), sorted by start and kind.

    Spans are end-exclusive code point offsets, and different kinds may overlap. An `assign` span includes the
    key name. `weak` and `strong` findings cover only the value and include its guess count and part kinds.
    `wordlist` is the attack dictionary, most likely word first. `findings` is empty for a text without secrets.
    """
    estimator = PasswordStrengthEstimator(wordlist)
    prefilter_pattern = "|".join([*_SECRET_PATTERNS.values(), *_CONTEXT_PATTERNS])

    def scan_chunk(texts: list[bytes]) -> list[list[list[Finding]]]:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python's `re`.
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), prefilter_pattern
        ).to_pylist()
        decoded = (
            text.decode(errors="replace") if matched else ""
            for text, matched in zip(texts, candidate_mask)
        )
        return [
            [
                scan_text(text, estimator, strong_threshold) if text else []
                for text in decoded
            ]
        ]

    finding_schema = "struct<kind: string, start: long, end: long, log10_guesses: double, parts: array<string>>"
    return map_texts(
        documents.select("doc_id", "text"),
        scan_chunk,
        f"findings array<{finding_schema}>",
    )


def scan_text(
    text: str,
    estimator: PasswordStrengthEstimator,
    strong_threshold: float = STRONG_THRESHOLD,
) -> list[Finding]:
    """Return the findings for a single text, sorted by start offset and kind."""
    findings = [
        Finding(kind, *match.span())
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    for start, end in _find_credential_spans(text):
        log10_guesses, parts = estimator.cheapest(text[start:end])
        kind = "strong" if log10_guesses >= strong_threshold else "weak"
        findings.append(
            Finding(kind, start, end, log10_guesses, [part.kind for part in parts])
        )
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping spans of values in a credential context, left to right, skipping placeholders."""
    last_end = 0
    for start, end in sorted(
        match.span(1)
        for pattern in _CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    ):
        if start >= last_end and not _PLACEHOLDER_PATTERN.fullmatch(text, start, end):
            last_end = end
            yield start, end
