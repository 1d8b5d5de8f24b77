from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scaletrend.llm import lattice, queries
from scaletrend.llm.lattice import END_PIECE, Vocabulary, expected_uses, log_likelihoods
from scaletrend.llm.piece_model import read_piece_model
from scaletrend.llm.token_ids import tokenizer_file
from scaletrend.llm.words import END, EncodedWords

PIECES = [
    END_PIECE,
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b" a",
    b"ab",
    b"ba",
    b"aa",
    b" aba",
    b"bab",
    "é".encode(),
]
VOCABULARY = Vocabulary(PIECES)
LOG_PROBS = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 3).T)
WORD_LISTS = st.lists(st.text("abé", max_size=8), min_size=1, max_size=6)


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def spelled(word: str) -> bytes:
    return END_PIECE if word == END else f" {word}".encode()


@settings(deadline=None)
@given(WORD_LISTS, st.sampled_from([1, 40, 10_000]))
def test_forward_algorithm_sums_over_all_segmentations(words, window):
    expected = [
        sum(
            np.exp(LOG_PROBS[path].sum(axis=0))
            for path in enumerate_segmentations(spelled(word))
        )
        for word in words
    ]
    assert log_likelihoods(
        VOCABULARY, pa.array(words), LOG_PROBS, window
    ) == pytest.approx(np.log(expected))


@settings(deadline=None)
@given(WORD_LISTS, st.sampled_from([1, 11, 10_000]))
def test_expected_piece_counts_match_brute_force(words, window):
    counts = np.arange(1, len(words) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(spelled(word)))
        weights = np.array([np.exp(LOG_PROBS[path, 0].sum()) for path in paths])
        for path, weight in zip(paths, weights):
            np.add.at(expected, path, count * weight / weights.sum())
    assert expected_uses(
        VOCABULARY, pa.array(words), counts, LOG_PROBS[:, 0], window
    ) == pytest.approx(expected)


def test_long_word_does_not_underflow_or_depend_on_window_size():
    word = pa.array(["abaab" * 2_000])
    unchunked, chunked = (
        log_likelihoods(VOCABULARY, word, LOG_PROBS, window)
        for window in (100_000, 300)
    )
    assert np.isfinite(unchunked).all() and chunked == pytest.approx(unchunked)
    unchunked, chunked = (
        expected_uses(VOCABULARY, word, np.ones(1), LOG_PROBS[:, 0], n)
        for n in (100_000, 301)
    )
    assert chunked == pytest.approx(unchunked, rel=1e-9)


@pytest.mark.parametrize("window", [300, 100_000])
def test_splitting_long_words_preserves_likelihoods_and_expected_counts(
    monkeypatch, window
):
    letters = np.random.default_rng(2).choice(list("abé"), 3_000, p=[0.48, 0.48, 0.04])
    words = pa.array(
        ["ab", "".join(letters), END, "é" * 200, "ab" * 200, "a" * 63, "a" * 63 + "é"]
    )
    counts = np.arange(1, len(words) + 1)

    def compute_results() -> tuple[np.ndarray, np.ndarray]:
        piece_counts = expected_uses(VOCABULARY, words, counts, LOG_PROBS[:, 0])
        return log_likelihoods(VOCABULARY, words, LOG_PROBS, window), piece_counts

    split_results = compute_results()
    monkeypatch.setattr(lattice, "_RUN_BYTES", 100_000)
    for split, unsplit in zip(split_results, compute_results(), strict=True):
        assert split == pytest.approx(unsplit, rel=1e-9)


def test_text_without_spaces_takes_few_lattice_steps(monkeypatch):
    steps = []
    original_level = lattice._Lattice._level
    monkeypatch.setattr(
        lattice._Lattice,
        "_level",
        lambda self, depth: steps.append(depth) or original_level(self, depth),
    )
    model = read_piece_model(tokenizer_file(queries.PIECE_VOCABULARY))
    text = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9000, 100_000)))
    assert (
        np.isfinite(model.score(EncodedWords(pa.array([text])))).all()
        and len(steps) < 1_000
    )


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\u00a0"), min_size=1))
def test_text_is_encoded_as_words_plus_end_token(texts):
    words = EncodedWords(pa.array(texts))
    expected = [
        [*(word.decode() for word in text.encode().split()), END] for text in texts
    ]
    assert words.only(np.ones(len(words.distinct), bool)).to_pylist() == expected


def test_pretrained_vocabulary_is_normalised_and_covers_any_word():
    model = read_piece_model(tokenizer_file(queries.PIECE_VOCABULARY))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    common, garbled, unseen = model.score(
        EncodedWords(pa.array(["the house", "hte ohsue", "\x00\U0010ffff▁"]))
    )[:, 0]
    assert 0 > common > garbled and np.isfinite(unseen)
