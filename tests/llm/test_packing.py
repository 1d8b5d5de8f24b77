import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scaletrend.llm import queries
from scaletrend.llm.best_fit import plan_placement_runs
from scaletrend.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from scaletrend.llm.token_ids import FileTokenizer, pack_ids, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    rows_of,
)

WORD_TOKENIZER_FILE = tokenizer_file(queries.WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(WORD_TOKENIZER_FILE)
OURS = FileTokenizer(WORD_TOKENIZER_FILE)


def encode_text(text: str, tokenizer: FileTokenizer = OURS) -> bytes:
    return tokenizer.encode(pa.array([text]))[0].as_py()


def compute_reference_fill_sizes(lengths: list[int], capacity: int) -> list[int]:
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        )
        if best_fit_size:
            fill_sizes.remove(best_fit_size)
        fill_sizes.append(best_fit_size + length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(placements) -> list[int]:
    """Return sorted sequence fill sizes, asserting that the ``(sequence_id, offset, length)`` pieces are contiguous."""
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


def compute_reference_pieces(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    token_ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]
    chunks = [
        token_ids[start : start + capacity]
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (doc_id, index, index * capacity, len(chunk), pack_ids(chunk))
        for index, chunk in enumerate(chunks)
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=200)
        )
    )
)
def test_placement_runs_match_best_fit_decreasing(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_placement_runs(Counter(lengths), capacity)
        for n in range(run.end_rank - run.first_rank)
    ]
    assert get_contiguous_fill_sizes(placements) == compute_reference_fill_sizes(
        lengths, capacity
    )


def test_plan_size_does_not_grow_with_piece_count():
    assert (
        len(
            plan_placement_runs(
                {length: 10**13 // length for length in range(1, 4097)}, 4096
            )
        )
        < 2 * 4096 * 14
    )


@settings(max_examples=500, deadline=None)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x320))
    | st.text("aS'st<|>.1 \n\u00a0İ")
)
def test_per_word_tokenization_matches_reference_tokenizer(text):
    assert encode_text(text) == pack_ids(
        LIBRARY.encode(text, add_special_tokens=False).ids
    )


def test_latin_character_preprocessing_matches_reference_tokenizer():
    text = " ".join(f"{chr(code)} a{chr(code)}b .{chr(code)}1" for code in range(0x260))
    assert encode_text(text) == pack_ids(
        LIBRARY.encode(text, add_special_tokens=False).ids
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    text = "Two  spaces\n"
    assert encode_text(text, FileTokenizer(path)) == pack_ids(
        Tokenizer.from_file(path).encode(text).ids
    )


def test_query_matches_reference_chunking_and_packing(
    spark, sample_dir, sample_documents
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    pieces = [
        piece
        for doc in sample_documents
        for piece in compute_reference_pieces(doc["doc_id"], doc["text"], 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    fill_sizes = get_contiguous_fill_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fill_sizes == compute_reference_fill_sizes(
        [row.length for row in rows], 4096
    )


def test_edge_case_rows_and_skewed_lengths_are_packed_losslessly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "a " * 31,
        "a " * 32,
        "twice",
        "twice",
        *["the same length"] * 500,
    ]
    ids = [*range(len(texts) - 502), 99, 99, *[None] * 250, *range(100, 350)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts, ids), WORD_TOKENIZER_FILE, end_id=1, capacity=32
        ),
        capacity=32,
    )
    pieces = sort_rows(
        piece
        for doc_id, text in zip(ids, texts)
        for piece in compute_reference_pieces(doc_id, text, 32)
    )
    assert rows_of(packed_df, "doc_id", "piece", "start", "length", "ids") == pieces
    fill_sizes = get_contiguous_fill_sizes(
        rows_of(packed_df, "sequence_id", "offset", "length")
    )
    assert fill_sizes == compute_reference_fill_sizes(
        [piece[3] for piece in pieces], 32
    )

    actual = [
        (
            span.doc_id,
            span.start,
            bytes(sequence.ids[4 * span.offset : 4 * (span.offset + span.length)]),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for span in sequence.spans
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, start, token_bytes) for doc_id, _, start, _, token_bytes in pieces
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )


def test_empty_input_returns_empty_result(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), WORD_TOKENIZER_FILE, end_id=1)
        ).collect()
        == []
    )
