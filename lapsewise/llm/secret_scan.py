"""Detect secrets in text: known formats, and hard-to-guess values in a credential context.

Context alone is a weak signal, as in ``pwd: changeme`` or "the password is required". Guess cost
(:mod:`lapsewise.llm.guessing`) distinguishes real credentials from placeholders and ordinary words.
The scan runs in a single pass without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapsewise.llm.guessing import COMMON_WORDS, GuessCostEstimator
from lapsewise.llm.tasks import map_column, sanitize_text


class SecretFormat(NamedTuple):
    """A known secret format. A ``pattern`` match counts if its last group has at least ``shortest`` characters."""

    kind: str
    pattern: re.Pattern
    shortest: int


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_FORMATS = (
    SecretFormat(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6
    ),
    SecretFormat("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    SecretFormat("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
CREDENTIAL_KIND = "credential"
FINDING_KINDS = (
    *(secret_format.kind for secret_format in SECRET_FORMATS),
    CREDENTIAL_KIND,
)

_CREDENTIAL_KEY_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""

# Credential contexts: assignments, prose, command-line options, HTTP Authorization headers and URLs.
_CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""(?:{_CREDENTIAL_KEY_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
        rf"(?:{_CREDENTIAL_KEY_PATTERN}) is:? (?![a-z]+[.,;]?(?:\s|$)){_CREDENTIAL_VALUE_PATTERN}",
        rf"--(?:{_CREDENTIAL_KEY_PATTERN}) +{_CREDENTIAL_VALUE_PATTERN}",
        r"authorization: *(?:bearer|basic) +([\w.~+/=-]+)",
        r"://[^\s:/@]+:([^\s/@]+)@",
    )
)

# Every format or context match contains one of these alternatives, so a single regex can prefilter the rows.
_PREFILTER_PATTERN = rf"(?i:{_CREDENTIAL_KEY_PATTERN}|authorization:)|://[^ :/@]+:[^ /@]+@|AKIA|[0-9a-f]{{24}}"

_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: long, end: long, guess_cost: double, patterns: array<string>>>"


class Finding(NamedTuple):
    """A detected secret, located by a zero-based, end-exclusive span of code points."""

    kind: str
    start: int
    end: int
    guess_cost: float | None = None
    patterns: list[str] | None = None


def scan_secrets(
    documents: DataFrame,
    min_guess_cost: float = 6.0,
    dictionary: Iterable[str] = COMMON_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row of ``documents`` (``doc_id``, ``text``).

    Findings are sorted by start offset, then by kind in :data:`FINDING_KINDS` order. Each of :data:`SECRET_FORMATS`
    reports its leftmost non-overlapping matches. A value in a credential context is reported as a ``credential`` if
    it takes at least ``10 ** min_guess_cost`` guesses, along with its ``guess_cost`` and the ``patterns`` of its
    minimum-cost segmentation. ``dictionary`` is the attacker's word list, most likely first. The secret values
    themselves are not returned.

    Texts and values are never truncated. Null and empty texts have no findings. Duplicate rows and null ids
    are preserved, empty input gives empty output, and other columns are ignored.
    """
    estimator = GuessCostEstimator(dictionary)

    def scan_block(texts: pa.Array) -> list:
        findings = [[]] * len(texts)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            text = texts[row_index].as_py()
            row_findings = [
                *_find_known_formats(text),
                *_find_hard_to_guess_values(text, estimator, min_guess_cost),
            ]
            findings[row_index] = sorted(
                row_findings,
                key=lambda finding: (
                    finding.start,
                    FINDING_KINDS.index(finding.kind),
                    finding.end,
                ),
            )
        return [findings]

    return map_column(
        documents.select("doc_id", sanitize_text()),
        "text",
        scan_block,
        _FINDINGS_SCHEMA,
        size=4 << 20,
    )


def _find_known_formats(text: str) -> Iterator[Finding]:
    for kind, pattern, min_length in SECRET_FORMATS:
        for match in pattern.finditer(text):
            if len(match[match.lastindex]) >= min_length:
                yield Finding(kind, *match.span())


def _find_hard_to_guess_values(
    text: str, estimator: GuessCostEstimator, min_guess_cost: float
) -> Iterator[Finding]:
    for start, end in {
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }:
        cost, segments = estimator.cheapest(text[start:end])
        if cost >= min_guess_cost:
            yield Finding(
                CREDENTIAL_KIND,
                start,
                end,
                cost,
                [segment.pattern for segment in segments],
            )
