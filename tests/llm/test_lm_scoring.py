import struct
import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest

from scaletrend.llm import queries
from scaletrend.llm.lattice import END_PIECE, Vocabulary
from scaletrend.llm.lm_scoring import count_corpus_words, score_documents
from scaletrend.llm.piece_model import PieceModel, read_piece_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    rows_of,
)

BYTE_PIECES = [bytes([byte]) for byte in range(256) if not 9 <= byte <= 13]
PIECES = [
    END_PIECE,
    *BYTE_PIECES,
    b"ka",
    b" ka",
    b"lo",
    b"kalo",
    b"ne",
    b" one",
    "é".encode(),
]
MODEL = PieceModel(
    Vocabulary(PIECES),
    np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES))))[:, None],
)
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def with_approx_score(row: tuple) -> tuple:
    return *row[:-1], pytest.approx(row[-1], rel=1e-9)


def compute_expected_baseline(ids: list, texts: list, train_texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()

    def build_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return doc_id, len(token_counts), np.count_nonzero(token_counts), total, score

    return [with_approx_score(row) for row in sort_rows(map(build_row, ids, texts))]


def forward_over_whole_text(text: str | None) -> float:
    encoded = b"".join(b" " + word for word in tokens(text)[:-1]) + END_PIECE
    log_probs = dict(zip(PIECES, MODEL.log_probs[:, 0]))
    log_alpha = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = [
            start
            for start in range(max(0, end - 4), end)
            if encoded[start:end] in log_probs
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [log_alpha[start] + log_probs[encoded[start:end]] for start in starts]
            )
        )
    return log_alpha[-1] / log(10)


@pytest.mark.parametrize("common_words", [0, 20])
def test_edge_case_scores_do_not_depend_on_which_words_are_joined(spark, common_words):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 10_000),
        "kalo" * 5_000,
        "Kalo one",
        "Kalo one",
    ]
    ids = [None, *range(1, len(texts) - 2), 99, 99]
    train_texts = [*texts[::2], generate_text(2, 3_000), "kalo" * 5_000]
    counts = count_corpus_words(documents(spark, train_texts), common_words)
    result = score_documents(documents(spark, texts, ids), MODEL, counts)
    assert counts.common.num_rows <= common_words
    assert rows_of(result, *BASELINE_COLUMNS) == compute_expected_baseline(
        ids, texts, train_texts
    )
    expected = sort_rows(zip(ids, map(forward_over_whole_text, texts)))
    assert rows_of(result, "doc_id", "score") == [
        with_approx_score(row) for row in expected
    ]


def test_handles_empty_training_corpus_and_empty_input(spark):
    empty_df = documents(spark, [])
    counts = count_corpus_words(empty_df)
    assert rows_of(
        score_documents(documents(spark, ["one"]), MODEL, counts), *BASELINE_COLUMNS
    ) == [(0, 2, 0, 0, 0)]
    assert score_documents(empty_df, MODEL, counts).collect() == []


def make_unigram_model_bytes(scores: dict[str, float]) -> bytes:
    """Serialise a synthetic SentencePiece unigram model to protobuf wire format, with each piece's score and type."""
    typed_pieces = [
        ("<unk>", 0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    entries = (
        bytes([0x0A, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in typed_pieces
    )
    return b"".join(bytes([0x0A, len(entry)]) + entry for entry in entries)


def test_unigram_model_score_and_adapted_score_match_brute_force(spark, tmp_path):
    scores = {"▁": -2.5, "k": -3.25, "a": -1.75, "ka": -2.125, "▁ka": -1.5, "ak": -4.5}
    (tmp_path / "unigram.model").write_bytes(make_unigram_model_bytes(scores))
    weights = dict.fromkeys([END_PIECE, *BYTE_PIECES], np.exp(-4.5))
    weights |= {
        piece.replace("▁", " ").encode(): np.exp(score)
        for piece, score in scores.items()
    }

    def normalise(raw_weights):
        return {
            key: weight / sum(raw_weights.values())
            for key, weight in raw_weights.items()
        }

    def enumerate_paths(remaining, probabilities):
        prefixes = [piece for piece in probabilities if remaining.startswith(piece)]
        tails = {
            piece: enumerate_paths(remaining[len(piece) :], probabilities)
            for piece in prefixes
        }
        path_probs = {
            (piece, *tail): probabilities[piece] * p
            for piece in prefixes
            for tail, p in tails[piece].items()
        }
        return path_probs if remaining else {(): 1.0}

    texts = ["kaka ak", "KA z", ""]
    encoded_texts = [
        "".join(f" {word}" for word in text.lower().split()).encode() + END_PIECE
        for text in texts
    ]
    prior = normalise(weights)
    piece_counts = {
        piece: len(prior) * probability for piece, probability in prior.items()
    }
    for path, posterior in (
        item
        for text in encoded_texts
        for item in normalise(enumerate_paths(text, prior)).items()
    ):
        for piece in path:
            piece_counts[piece] += posterior
    expected = [
        [
            log10(sum(enumerate_paths(text, model).values()))
            for model in (prior, normalise(piece_counts))
        ]
        for text in encoded_texts
    ]

    docs = documents(spark, texts)
    scored_df = score_documents(
        docs,
        read_piece_model(str(tmp_path / "unigram.model")),
        count_corpus_words(docs),
    )
    assert np.array(rows_of(scored_df, "doc_id", "score", "adapted_score"))[
        :, 1:
    ] == pytest.approx(np.array(expected))


@pytest.mark.parametrize("common_words", [0, 2, 20])
def test_fitted_score_interpolates_word_counts_with_subword_model(spark, common_words):
    train_texts = ["kalone kalone one", "Kalone ne", "kalo" * 500, None]
    texts = ["", "kalone", "ne", "unseen", "kalo" * 500, "kalone NE unseen kalone"]
    counts = Counter(token for text in train_texts for token in tokens(text))
    scored_df = score_documents(
        documents(spark, texts),
        MODEL,
        count_corpus_words(documents(spark, train_texts), common_words),
    )
    _, adapted, fitted = zip(
        *rows_of(scored_df, "doc_id", "adapted_score", "fitted_score")
    )
    subword_scores = {None: adapted[0]} | {
        text.encode(): score - adapted[0]
        for text, score in zip(texts[1:5], adapted[1:])
    }
    escape_count = len(counts) + 1

    def compute_probability(token):
        return (counts[token] + escape_count * 10 ** subword_scores[token]) / (
            counts.total() + escape_count
        )

    assert fitted == pytest.approx(
        [
            sum(log10(compute_probability(token)) for token in tokens(text))
            for text in texts
        ]
    )
