"""All passwords, keys and tokens in these tests are fake and grant no access."""

import re
from functools import cache
from hashlib import sha256
from math import log10
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastlake.llm.guessing import PasswordStrengthEstimator
from mastlake.llm.queries import secret_report
from mastlake.llm.secret_scan import find_secrets, scan_text
from tests.llm.corpora import make_documents

GUESSER = PasswordStrengthEstimator()
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def assert_report_matches_patterns(report_df, texts: dict) -> None:
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        matches = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[1]) >= min_length
        )
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in matches]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans


@pytest.mark.parametrize(
    "password, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer1987", ["word", "date"]),
        ("24.12.2003", ["date"]),
        ("zxcvbnm", ["walk"]),
        ("k7k7k7k7k7k7", ["repeat"]),
        ("dragonX9!qasdfghj", ["word", "brute", "walk"]),
        ("Xk2Lq9Zp", ["brute"]),
        ("", []),
    ],
)
def test_segments_password_into_expected_patterns(password, kinds):
    assert [segment.kind for segment in GUESSER.cheapest(password)[1]] == kinds


@pytest.mark.parametrize(
    "pieces",
    [
        ["password", "sdfghjkl"],
        ["admin", "nnnnnnnn"],
        ["aaaaaaaa", "admin"],
        ["1111111", "1987"],
    ],
)
def test_word_or_date_takes_precedence_over_overlapping_keyboard_walk_or_repeat(pieces):
    password = "".join(pieces)
    assert [
        password[segment.start : segment.end]
        for segment in GUESSER.cheapest(password)[1]
    ] == pieces


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "Word", "qwer", "1999", "01", "aa", "a", "X", "$", "é"]
        ),
        min_size=1,
        max_size=7,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    password = "".join(fragments)
    matches = GUESSER.patterns(password)

    @cache
    def min_cost_from(start: int) -> float:
        candidates = [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        candidates += [
            (end, end - start) for end in range(start + 1, len(password) + 1)
        ]
        return min(
            cost + (log10(5) + min_cost_from(end) if end < len(password) else 0)
            for end, cost in candidates
        )

    cost, segments = GUESSER.cheapest(password)
    assert cost == pytest.approx(min_cost_from(0))
    assert cost == pytest.approx(
        sum(segment.cost for segment in segments) + log10(5) * (len(segments) - 1)
    )
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )


def test_estimator_uses_custom_dictionary():
    assert (
        PasswordStrengthEstimator(["Quibblewick"]).cheapest("quibblewick")[0]
        == 0
        < 10
        < GUESSER.cheapest("quibblewick")[0]
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pwd: Summer2020!, then log in", [("weak", "Summer2020!")]),
        ('"passphrase" => "blue horse"', [("weak", "blue horse")]),
        ("db://ann:Xk2!Lq9$Zp4m@host.example/x", [("strong", "Xk2!Lq9$Zp4m")]),
        ("run --password qwertyuiop --token --verbose", [("weak", "qwertyuiop")]),
        ("Authorization: Bearer Zq8Xv1Lm4Tp9Kb", [("strong", "Zq8Xv1Lm4Tp9Kb")]),
        (
            "password=${PASSWORD} pwd=<yours> secret: ***** token = None token = read(file)",
            [],
        ),
        ("Choose a password that is secret.", []),
    ],
)
def test_scores_strength_of_values_in_credential_context(text, expected):
    scored_findings = [finding for finding in scan_text(text, GUESSER) if finding.parts]
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in scored_findings
    ] == expected


def test_findings_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"\"' :=\n\U0001d518é",
        "toKen",
        "toKen",
        "API_KEY",
        "passwd=",
        " = ",
        "AKIA",
        "Z" * 8,
        "0a" * 6,
        "abc",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_report_matches_patterns(
        secret_report(spark, str(tmp_path)), dict(enumerate(texts))
    )


def test_corpus_report_matches_reference_regexes_and_clean_documents_have_no_spans(
    spark, corpus_dir, corpus
):
    report_df = secret_report(spark, corpus_dir)
    assert_report_matches_patterns(
        report_df, {doc_id: text for doc_id, text, *_ in corpus}
    )
    assert report_df.filter("n_assign + n_access + n_hex = 0 AND spans != ''").isEmpty()


def test_scores_long_value_at_end_of_long_text_without_truncation():
    value = Random(2).randbytes(20_000).hex()
    findings = scan_text("é " * 500_000 + "token=" + value, GUESSER)
    starts = {"assign": 1_000_000, "hex": 1_000_006, "strong": 1_000_006}
    assert [finding[:3] for finding in findings] == [
        (kind, start, 1_040_006) for kind, start in starts.items()
    ]


def test_edge_case_rows_and_empty_input_have_no_findings(
    odd_documents, odd, no_documents
):
    assert [row.findings for row in find_secrets(odd_documents).collect()] == [
        []
    ] * len(odd)
    assert find_secrets(no_documents).isEmpty()
