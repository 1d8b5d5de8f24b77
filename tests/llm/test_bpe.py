import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scaletrend.llm import queries
from scaletrend.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from scaletrend.llm.token_ids import pack_ids, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    rows_of,
)

BYTE_TOKENIZER_FILE = tokenizer_file(queries.BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(BYTE_TOKENIZER_FILE)
CODEC = BytePairCodec(BYTE_TOKENIZER_FILE)


def library_ids(text: str | None) -> bytes:
    return pack_ids(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_sequential_merging_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    table = MergeTable(merges)
    for word in [
        *tokens,
        *("".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(100)),
    ]:
        assert [
            table.tokens[token] for token in table.encode(word)
        ] == apply_merges_sequentially(word, merges)


@settings(max_examples=500, deadline=None)
@given(
    st.text()
    | st.lists(
        st.sampled_from([*"as'1.é \n\t\x1c\x85\u00a0\u2028", "<|endoftext|>"])
    ).map("".join)
)
def test_encode_matches_library_and_round_trips(text):
    assert CODEC.encode(text) == library_ids(text)
    assert CODEC.decode(CODEC.encode(text)) == text


def test_tokenization_matches_library_across_unicode_ranges():
    for start, end in ((0, 0xD800), (0xE000, 0x40000)):
        text = " ".join(f"a{chr(code_point)}'s" for code_point in range(start, end, 37))
        assert CODEC.encode(text) == library_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_decode_matches_library(ids):
    assert CODEC.decode(pack_ids(ids)) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_query_matches_library(spark, sample_dir, sample_documents):
    encoded = [
        (doc["doc_id"], library_ids(doc["text"]), doc["text"].encode())
        for doc in sample_documents
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert rows_of(queries.bpe_round_trip(spark, sample_dir)) == sorted(expected)


def test_edge_cases_and_very_long_words_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        " " * 50_000,
        "=-" * 50_000,
        generate_text(1, 150_000),
        "twice",
        "twice",
    ]
    ids = [None, *range(1, len(texts) - 2), 99, 99]
    encoded_df = encode_documents(documents(spark, texts, ids), CODEC)
    assert rows_of(encoded_df) == sort_rows(zip(ids, map(library_ids, texts)))
    assert rows_of(decode_documents(encoded_df, CODEC)) == sort_rows(
        zip(ids, (text or "" for text in texts))
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        BytePairCodec(tokenizer_file(queries.WORD_TOKENIZER))


def test_empty_input_returns_empty_result(spark):
    assert (
        encode_documents(documents(spark, []), CODEC, round_trip=True).collect() == []
    )
