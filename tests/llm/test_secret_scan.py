"""Test the secret scanner's automaton against Python's ``re`` module. All credentials here are fake."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scaletrend.llm import automaton, queries
from scaletrend.llm.automaton import Automaton
from scaletrend.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    SecretScanner,
    default_scanner,
    find_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, rows_of

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "pass",
        "to",
        "ken",
        "AKIA",
        "AKI",
        "ABCDEF012345",
    ),
    *(
        "0123456789abcdef",
        "abc",
        "f",
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "-",
        "x",
        "K",
        "g" * 509,
    ),
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    length_checks = (
        lambda match: len(match[2]) >= 8,
        lambda match: len(match[0]) >= 16,
        lambda match: len(match[0]) >= 32,
    )
    spans = [
        (rule.kind, *match.span())
        for rule, is_long_enough in zip(BASE_RULES, length_checks, strict=True)
        for match in filter(
            is_long_enough, re.finditer(rule.pattern, text or "", re.ASCII)
        )
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(
    texts: list[str], scanner: SecretScanner | None = None
) -> list[list[tuple[str, int, int]]]:
    spans_per_text = (
        (scanner or default_scanner()).spans(pa.array(texts))["spans"].to_pylist()
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_text
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_base_rule_spans_match_python_re(texts):
    assert scan_texts(texts) == list(map(base_spans, texts))


def test_dense_candidates_across_many_lanes():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS[:-1], 20_000)) for _ in range(5)]
    expected = list(map(base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_texts(texts) == expected


def test_discarded_match_still_consumes_input():
    assert scan_texts(["token=token = abcdefghij", "token:token=abcdefghij"]) == [
        [],
        [("assign", 0, 22)],
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\nMadeUp+Key==\n"),
        ("url_password", "://someone:made-up@"),
        ("web_token", "eyJx.eyJy." + "Z" * 16),
        ("github", "ghp_" + "Z" * 36),
        ("google", "AIza" + "Z" * 35),
        ("slack", "xoxb-" + "Z" * 20),
        ("stripe", "sk_live_" + "Z" * 24),
    ],
)
def test_default_scanner_detects_known_credential_formats(kind, secret):
    assert scan_texts([f"é ({secret})", f"é ({secret[:12]})"]) == [
        [(kind, 3, 3 + len(secret))],
        [],
    ]


@pytest.mark.parametrize(
    "pattern",
    ["a", "ab", "a{2}b?", "(a|bc){2,3}d+", "(?i)a[^ab]b{2,}", r"(?:a?b)*c\x64*", "a.c"],
)
def test_custom_patterns_match_python_re(pattern):
    texts = [
        "".join(letters)
        for letters in np.random.default_rng(1).choice(list("abcdA\n"), (20, 700))
    ]
    expected = [
        [("own", *match.span()) for match in re.finditer(pattern, text)]
        for text in texts
    ]
    assert scan_texts(texts, SecretScanner([SecretRule("own", pattern)])) == expected


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    assert (
        len(Automaton(["(ab|cb|[ac]b)d+"]).transitions)
        == len(Automaton(["[ac]bd+"]).transitions)
        == 5
    )


@pytest.mark.parametrize(
    "pattern", ["a*", "a(bc)*", "^a", r"\ba", r"(a)\1", "a+?", "(?=a)b"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton([pattern])


def test_built_in_rules_share_one_automaton():
    assert len(default_scanner().patterns.parts) == 1


@pytest.mark.parametrize("max_states", [40, automaton.MAX_STATES])
def test_spans_do_not_depend_on_how_rules_are_split_across_automata(
    monkeypatch, max_states
):
    monkeypatch.setattr(automaton, "MAX_STATES", max_states)
    rules = [SecretRule(f"vendor{n}", f"{n}_([a-c]+)", n % 3) for n in range(150)]
    texts = [
        "".join(chars)
        for chars in np.random.default_rng(2).choice(
            list("0123456789___abc "), (5, 3_000)
        )
    ]

    def compute_expected_spans(text):
        matches = (
            (rule, match) for rule in rules for match in re.finditer(rule.pattern, text)
        )
        spans = [
            (rule.kind, *match.span())
            for rule, match in matches
            if len(match[1]) >= rule.min_value
        ]
        return sorted(spans, key=lambda span: span[1])

    assert scan_texts(texts, SecretScanner(rules)) == list(
        map(compute_expected_spans, texts)
    )
    assert scan_texts(texts, SecretScanner([])) == [[]] * len(texts)


def test_rejects_single_rule_exceeding_state_limit(monkeypatch):
    monkeypatch.setattr(automaton, "MAX_STATES", 40)
    with pytest.raises(automaton.AutomatonTooLargeError):
        SecretScanner([SecretRule("small", "ab"), SecretRule("large", "a[ab]{8}c")])


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = f"é token{' ' * 300_000}= '{'ab' * 300_000}' AKIA{'A' * 12}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "secret: 12345678",
        "secret: 12345678",
        "0" * 16,
        "0" * 16,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 51, 52]
    rows = find_secrets(documents(spark, texts, ids)).collect()
    spans = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in rows
    ]
    assert sort_rows(spans) == sort_rows(zip(ids, map(base_spans, texts), strict=True))
    assert [row.spans[0].value_start for row in rows if row.doc_id == 50] == [8, 8]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    def build_expected_row(document):
        spans = base_spans(document["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            [kind for kind, _, _ in spans].count(rule.kind) for rule in BASE_RULES
        )
        return (
            document["doc_id"],
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    actual = rows_of(queries.document_secrets(spark, sample_dir))
    assert actual == sort_rows(map(build_expected_row, sample_documents))
    assert any(row[1] for row in actual)
