"""Tests for guess cost estimation and secret scanning. All keys and passwords here are fake."""

import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm import queries
from lapsewise.llm.guessing import (
    BRUTE_FORCE_COST,
    SEGMENT_TRANSITION_COST,
    GuessCostEstimator,
)
from lapsewise.llm.secret_scan import scan_secrets
from tests.llm import corpus

GUESSER = GuessCostEstimator()

# Synthetic fragments that are concatenated at random to build test documents.
FRAGMENTS = [
    *"password PassWd SECRET token apikey api_key toKen ſecret = : \" ' AKIA ABCDEFGH 0123456789ab x9 é😀".split(),
    *(" ", "\n", "token=", " = "),
]


def reference_base_spans(text: str) -> list[tuple[int, int, str, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return sorted(
        [
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assignment_pattern, text)
            if len(m[2]) >= 6
        ]
        + [
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ]
        + [
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
    )


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("k9Xk9Xk9Xk9X", ["repeat"]),
        ("zxcvbnm", ["keyboard_walk"]),
        ("1qaz2wsx", ["keyboard_walk", "keyboard_walk"]),
        ("Summer2019#vQ", ["word", "date", "brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(value)[1]] == patterns


@given(
    st.lists(
        st.sampled_from(["my", "key", "qwe", "rt", "19", "99", "1/2/", "Z", "aa"]),
        max_size=6,
    ).map("".join)
)
@settings(deadline=None)
def test_segmentation_has_minimum_cost(value):
    candidates = [
        (segment.start, segment.end, segment.cost)
        for segment in GUESSER.patterns(value)
    ]
    candidates += [
        (start, end, (end - start) * BRUTE_FORCE_COST)
        for end in range(len(value) + 1)
        for start in range(end)
    ]

    @cache
    def min_suffix_cost(offset: int) -> float:
        return min(
            (
                cost + SEGMENT_TRANSITION_COST + min_suffix_cost(end)
                for start, end, cost in candidates
                if start == offset
            ),
            default=0.0,
        )

    cost, segments = GUESSER.cheapest(value)

    assert cost == pytest.approx(max(0.0, min_suffix_cost(0) - SEGMENT_TRANSITION_COST))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_flags_only_hard_to_guess_values_in_credential_context(spark):
    expected = {
        "é😀 pwd: vT7#kq9!Zr.": ["vT7#kq9!Zr"],
        "the passphrase is Xk3$9mQpL, keep it": ["Xk3$9mQpL"],
        "open db://app:r8Jq2xNv4@host/db": ["r8Jq2xNv4"],
        "Authorization: Bearer g7Hs0aLq3nV": ["g7Hs0aLq3nV"],
        "run --password 'hq7 Vx2 pL9' now": ["hq7 Vx2 pL9"],
        "pwd: changeme, pwd=xxxxxxxxxxxxxxxx pwd=qwertyuiop pwd=Password1999": [],
        "the password is mandatory. vT7#kq9!Zr has no context": [],
    }
    texts = list(expected)

    rows = scan_secrets(corpus.create_documents_df(spark, texts)).collect()

    actual = {
        texts[i]: [
            texts[i][f.start : f.end] for f in findings if f.kind == "credential"
        ]
        for i, findings in rows
    }
    assert actual == expected


def test_secret_findings_job_reports_all_fixed_formats_in_edge_case_and_random_texts(
    spark, tmp_path
):
    rng = random.Random(3)
    rows = [(100 + i, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(400)]
    rows += [
        *corpus.make_edge_case_rows(),
        (50, corpus.generate_text(1, 20_000) + " AKIA" + "Q" * 16),
        (51, "token=" + "ab12" * 9000),
    ]
    documents = corpus.with_conflicting_columns(corpus.table(spark, rows))
    texts = {row[0]: row[1] or "" for row in rows}

    results = queries.secret_findings(
        spark, corpus.write_data_dir(tmp_path, documents=documents)
    ).collect()

    assert len(results) == len(rows)
    for row in results:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for start, _, kind, end in reference_base_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
    assert scan_secrets(documents.limit(0)).isEmpty()
