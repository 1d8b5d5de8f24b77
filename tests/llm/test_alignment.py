"""Test token alignment against a reference that tokenizes whole texts with both libraries and enumerates every link."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scaletrend.llm import alignment, queries
from scaletrend.llm.token_groups import (
    Aligner,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
)
from scaletrend.llm.token_ids import bytes_to_unicode, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    rows_of,
)

FRAGMENTS = [
    *"    \n\t\r\xa0\x85\u2003\u3000\x1c§—あé漢😀.=1'",
    "'s",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def aligner() -> Aligner:
    a_path, b_path = map(
        tokenizer_file, (queries.BYTE_TOKENIZER, queries.PIECE_VOCABULARY)
    )
    return Aligner(ByteLevelTokenizer(a_path), SentencePieceTokenizer(b_path))


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    a_tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    char_to_byte = {character: byte for byte, character in bytes_to_unicode().items()}
    return (
        a_tokenizer,
        SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_VOCABULARY)),
        char_to_byte,
    )


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in a_encoding.tokens]
    pieces = zip(
        b_tokenizer.id_to_piece(b_ids), b_tokenizer.is_byte(b_ids), strict=True
    )
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (list(accumulate(map(len, side))) for side in (a_bytes, b_bytes))
    shared_boundaries = set(a_ends) & set(b_ends)

    def split_at_boundaries(ids, ends):
        groups = [[]]
        for token, end in zip(ids, ends, strict=True):
            groups[-1].append(token)
            groups += [[]] if end in shared_boundaries else []
        return groups[:-1]

    return list(
        zip(
            split_at_boundaries(a_encoding.ids, a_ends),
            split_at_boundaries(b_ids, b_ends),
            strict=True,
        )
    )


def spelled(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def compute_expected_rows(ids, texts) -> list[tuple]:
    groups_per_doc = list(map(plain_groups, texts))
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(link for links in links_per_doc for link in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def build_row(doc_id, groups, links):
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        return (
            doc_id,
            *token_counts,
            len(groups),
            len(links),
            n_best,
            sum(map(counts.get, links)),
            spelled(groups),
        )

    return sort_rows(map(build_row, ids, groups_per_doc, links_per_doc))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(texts):
    aligned = pa.record_batch(aligner().align(pa.array(texts)))
    assert aligner().layout.notation(aligned).to_pylist() == [
        spelled(plain_groups(text)) for text in texts
    ]


@pytest.mark.parametrize("common_pairs", [0, 20])
def test_handles_edge_cases_and_duplicates_when_most_pairs_are_joined(
    spark, monkeypatch, large_scale_joins, common_pairs
):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    texts = [
        *EDGE_CASE_TEXTS,
        "=" * 700,
        generate_text(0, 30_000),
        *["a copied text"] * 9,
        "a copied text ",
        "tied",
        "tied",
    ]
    ids = [*range(len(texts) - 3), None, 99, 99]
    assert rows_of(
        alignment.align_documents(documents(spark, texts, ids), aligner())
    ) == compute_expected_rows(ids, texts)


def test_token_map_counts_duplicate_documents_and_includes_both_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        *["the unbelievable"] * 3,
        "the the",
    ]
    links_per_doc = (
        {link for group in plain_groups(text) for link in product(*group)}
        for text in texts
    )
    counts = Counter(link for links in links_per_doc for link in links)
    counts_by_a_id = defaultdict(list)
    for (a_id, _), count in counts.items():
        counts_by_a_id[a_id].append(count)
    expected = [
        (a_id, b_id, n, n / sum(counts_by_a_id[a_id]), n == max(counts_by_a_id[a_id]))
        for (a_id, b_id), n in counts.items()
    ]

    token_map_df = alignment.build_token_map(documents(spark, texts), aligner())
    assert rows_of(
        token_map_df, "a_id", "b_id", "documents", "share", "best"
    ) == sorted(expected)
    assert (b" the", b" the", 4) in rows_of(
        token_map_df, "a_token", "b_token", "documents"
    )
    assert alignment.build_token_map(documents(spark, [None, ""]), aligner()).isEmpty()


def test_billion_link_group_is_not_materialized():
    aligned = pa.record_batch(aligner().align(pa.array(["#" * 1_000_000])))
    links = aligner().layout.links(aligned)
    assert links.occurrences.sum() == aligned["n_links"][0].as_py() > 10**9
    assert len(links.pair) < 100


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]], ids=["no rows", "no tokens"])
def test_handles_input_without_alignable_tokens(spark, texts):
    result_df = alignment.align_documents(documents(spark, texts), aligner())
    assert rows_of(result_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    expected = compute_expected_rows(
        *(
            [document[name] for document in sample_documents]
            for name in ("doc_id", "text")
        )
    )
    expected_hashed = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert rows_of(queries.tokenizer_alignments(spark, sample_dir)) == expected_hashed
