"""Test that the license join has no false negatives and that match positions agree with a brute-force search."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm import queries
from lapsewise.llm.license_scan import PrefixIndex, scan_licenses
from lapsewise.llm.license_templates import LICENSE_NAME_TEMPLATES, Template
from tests.llm import corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKENS = st.integers(0, 11)


@given(
    st.lists(st.lists(TOKENS, min_size=1, max_size=10), min_size=1, max_size=6),
    st.sets(TOKENS),
    st.dictionaries(TOKENS, st.integers(0, 5)),
    st.sampled_from([0.3, 0.5, 0.7, 0.8, 1.0]),
)
@settings(max_examples=500, deadline=None)
def test_prefix_index_has_no_false_negatives(
    templates, block_tokens, frequencies, threshold
):
    block_tokens &= set().union(*templates)
    containments = [
        len(block_tokens & set(template)) / len(set(template)) for template in templates
    ]

    matches = list(PrefixIndex(templates, frequencies, threshold).probe(block_tokens))

    assert matches == [
        (template_index, containment)
        for template_index, containment in enumerate(containments)
        if containment >= threshold
    ]


def test_edited_notice_is_detected_at_any_offset(spark):
    # A synthetic license with 11 word bigrams; changing one word breaks two of them.
    template = Template(
        "own", "you may copy this text freely if you keep our name here"
    )
    edited_notice = "You may COPY\n * this work freely, if you keep our name here"
    non_matching_text = "you may not copy our text"
    texts = [
        f"{corpus.generate_text(1, offset)} {edited_notice} {corpus.generate_text(2)}"
        for offset in range(30)
    ] + [non_matching_text]

    rows = (
        scan_licenses(corpus.create_documents_df(spark, texts), [template])
        .orderBy("doc_id")
        .collect()
    )

    assert [
        max((match.containment for match in row.matches), default=0) for row in rows
    ] == [9 / 11] * 30 + [0]


def test_job_matches_brute_force_search_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "GNU general",
        "Public license",
        "apache",
        "MIT",
        "license",
        "cc",
        "by",
        "é",
        "licenseé",
        "public",
    ]
    rows = [
        (
            100 + n,
            "".join(
                rng.choice(fragments) + rng.choice(" \n-_")
                for _ in range(rng.randrange(90))
            ),
        )
        for n in range(200)
    ]
    rows += [
        *corpus.make_edge_case_rows(),
        (50, corpus.generate_text(1, 20_000) + " CC BY-NC 4.0"),
        (51, "mit"),
        (52, "license"),
    ]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))

    def compute_expected_row(doc_id, text, *_):
        words = corpus.words_of(text, WORD_PATTERN)
        license_names = [
            (label, name.lower().split()) for label, name in LICENSE_NAME_TEMPLATES
        ]
        matches = [
            (start, label)
            for start in range(len(words))
            for label, name in license_names
            if words[start : start + len(name)] == name
        ]
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        return (
            doc_id,
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted({label for _, label in matches})),
        )

    actual = queries.license_findings(
        spark, corpus.write_data_dir(tmp_path, documents=documents_df)
    ).collect()

    assert corpus.sort_rows(row[:6] for row in actual) == corpus.sort_rows(
        compute_expected_row(*row) for row in rows
    )
    findings_by_doc_id = {row.doc_id: (row.labels, row.score) for row in actual}
    assert (findings_by_doc_id[50], findings_by_doc_id[5], findings_by_doc_id[1]) == (
        ("cc-by,cc-by-nc", 1.0),
        ("", 0.0),
        ("", 0.0),
    )
    assert scan_licenses(documents_df.limit(0)).isEmpty()
