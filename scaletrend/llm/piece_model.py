"""Unigram language models over a fixed SentencePiece vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scaletrend.llm.lattice import END_PIECE, Vocabulary, expected_uses, log_likelihoods
from scaletrend.llm.words import EncodedWords


@dataclass(frozen=True)
class PieceModel:
    """Piece log probabilities (natural log), with one row per piece and one column per label, such as a language."""

    vocabulary: Vocabulary
    log_probs: np.ndarray

    def beside(self, *others: Self) -> Self:
        """Concatenate this model column-wise with ``others``, which must share its vocabulary."""
        return PieceModel(
            self.vocabulary,
            np.hstack([self.log_probs, *(other.log_probs for other in others)]),
        )

    def score(self, words: EncodedWords) -> np.ndarray:
        """Return each text's log-likelihood (natural log) under each label, marginalised over all segmentations."""
        word_scores = log_likelihoods(self.vocabulary, words.distinct, self.log_probs)
        return np.column_stack(
            [words.totals(np.ascontiguousarray(column)) for column in word_scores.T]
        )


def read_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file and convert its piece scores to log probabilities.

    Unigram scores are already log probabilities. BPE scores are integers that only rank pieces by frequency, so they
    are converted using Zipf's law. Unscored single bytes and the end-of-text piece get the weight of the rarest piece.
    Pieces that cannot occur within a word are dropped, and the probabilities are normalised to sum to one.
    """
    processor = SentencePieceProcessor(model_file=path)
    special_piece_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    pieces = sorted(
        (piece for piece in scores if _is_within_word_piece(piece)),
        key=scores.get,
        reverse=True,
    )
    log_weights = np.array([scores[piece] for piece in pieces])
    if np.array_equal(log_weights, np.rint(log_weights)):
        log_weights = -np.log(np.arange(1, len(pieces) + 1))
    single_bytes = (bytes([byte]) for byte in range(256))
    extra_pieces = [
        END_PIECE,
        *(
            piece
            for piece in single_bytes
            if piece not in scores and _is_within_word_piece(piece)
        ),
    ]
    log_weights = np.append(log_weights, np.full(len(extra_pieces), log_weights.min()))
    return PieceModel(
        Vocabulary(pieces + extra_pieces),
        (log_weights - np.logaddexp.reduce(log_weights))[:, None],
    )


def run_em_step(
    model: PieceModel, word_counts: DataFrame, pseudo_counts: np.ndarray | float
) -> PieceModel:
    """Run one expectation-maximisation step on ``(label, word, n)`` rows, refitting each label's column separately.

    Each task runs forward-backward on its words; only the expected counts per label and piece are collected to the
    driver. These are smoothed with ``pseudo_counts`` so that no piece has zero probability.
    """

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(model.log_probs.shape)
        for labels, words, counts in (batch.columns for batch in batches):
            for label in labels.unique().to_pylist():
                mask = labels.to_numpy() == label
                log_probs = np.ascontiguousarray(model.log_probs[:, label])
                expected_counts[:, label] += expected_uses(
                    model.vocabulary,
                    words.filter(mask),
                    counts.to_numpy()[mask],
                    log_probs,
                )
        pieces, labels = np.nonzero(expected_counts)
        yield pa.record_batch(
            {"piece": pieces, "label": labels, "uses": expected_counts[pieces, labels]}
        )

    partial_counts_df = word_counts.select("label", "word", "n").mapInArrow(
        run_e_step, "piece long, label long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("piece", "label")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    smoothed_counts = np.zeros(model.log_probs.shape) + pseudo_counts
    smoothed_counts[totals["piece"].to_numpy(), totals["label"].to_numpy()] += totals[
        "uses"
    ].to_numpy()
    return PieceModel(
        model.vocabulary, np.log(smoothed_counts / smoothed_counts.sum(axis=0))
    )


def _is_within_word_piece(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return stripped == b"".join(stripped.split())
