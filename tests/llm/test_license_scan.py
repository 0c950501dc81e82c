"""License detection tests. All copyright holders and works named here are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlake.llm.license_scan import find_licenses
from mastlake.llm.license_templates import TEMPLATES
from mastlake.llm.queries import license_report
from mastlake.llm.templates import Automaton, split_words
from tests.compare import assert_rows
from tests.llm.corpora import make_documents, lower_ascii

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_AUTOMATON = Automaton(
    "Made <<beginOptional>>with <<beginOptional>>great<<endOptional>> care<<endOptional>> "
    'by <<var;name="who";words="1-3">> for you'
)

# Generates (template markup, equivalent regex) pairs for single-letter words.
TEMPLATE_REGION_STRATEGY = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("b ", "b"),
            ('<<var;words="0-2">>', ".{0,2}"),
            ('<<var;words="2-3">>', ".{2,3}"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda parts: (
            f"<<beginOptional>>{''.join(markup for markup, _ in parts)}<<endOptional>>",
            f"({''.join(pattern for _, pattern in parts)})?",
        )
    ),
    max_leaves=4,
)


def reference_report(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ("MADE by Ann, for you.", [(0, 5)]),
        (
            "so made with great care by Ann and Bo for you; made with care by for for you",
            [(1, 11), (11, 18)],
        ),
        ("made with by Ann for you", []),
        ("made great by Ann for you", []),
        ("made by for you", []),
        ("made by Ann and Bo too for you", []),
        ("made by Ann for them", []),
    ],
)
def test_template_allows_variable_regions_and_requires_mandatory_words(text, spans):
    assert [
        match[:2] for match in NOTICE_AUTOMATON.matches(split_words(text.encode()))
    ] == spans


@settings(max_examples=300)
@given(st.lists(TEMPLATE_REGION_STRATEGY, max_size=4), st.text("abc", max_size=7))
def test_automaton_agrees_with_equivalent_regex(regions, letters):
    automaton = Automaton(f"first {''.join(markup for markup, _ in regions)} last")
    words = split_words(" ".join(["first", *letters, "last"]).encode())
    assert any(automaton.matches(words)) == bool(
        re.fullmatch("".join(pattern for _, pattern in regions), letters)
    )


@pytest.mark.parametrize(
    "markup", ["a <<endOptional>>", "a <<beginOptional>> b", "<<var>>", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_full_text_matches_only_its_own_license_and_altered_text_matches_none(spark):
    full_text_templates = [
        template for template in TEMPLATES if template.form == "text"
    ]
    texts = [
        re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", "Exampleton", template.markup))
        for template in full_text_templates
    ]
    altered_texts = [text.replace("IN NO", "IN ANY") for text in texts]
    matches_df = find_licenses(make_documents(spark, texts + altered_texts)).selectExpr(
        "doc_id", "explode(matches.label)"
    )
    assert_rows(
        matches_df,
        [
            (doc_id, template.label)
            for doc_id, template in enumerate(full_text_templates)
        ],
    )


def test_report_combines_notice_and_phrase_labels(spark, tmp_path):
    labels = {
        "é Licensed under CC BY-NC-SA 4.0, not cc_by_nc.": "cc-by-nc,cc-by-nc-sa",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "under the GNU Lesser General Public License version 3": "lgpl-3",
        "(c) Exampleton. All rights\nreserved. Parts UNDER THE MIT LICENSE": "all-rights-reserved,mit",
        "under the MIT licensé; Apache License Version 20; some rights reserved": "",
        None: "",
    }
    make_documents(spark, labels).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path))
    expected = [
        (*reference_report(doc_id, text), labels[text], bool(labels[text]))
        for doc_id, text in enumerate(labels)
    ]
    assert_rows(report.withColumn("score", report.score.between(0.5, 1)), expected)


def test_corpus_report_matches_reference_phrase_search(spark, corpus_dir, corpus):
    expected = [reference_report(doc_id, text) for doc_id, text, *_ in corpus]
    assert_rows(license_report(spark, corpus_dir).drop("labels", "score"), expected)


def test_edge_case_rows_and_empty_input_have_no_matches(
    odd_documents, odd, no_documents
):
    assert_rows(
        find_licenses(odd_documents),
        [(*reference_report(*row[:2])[:2], []) for row in odd],
    )
    assert find_licenses(no_documents).isEmpty()
