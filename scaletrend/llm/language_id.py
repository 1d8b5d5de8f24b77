"""Language identification with per-language unigram models, marginalised over all segmentations of a text."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from scaletrend.llm.joins import create_broadcast_df
from scaletrend.llm.piece_model import PieceModel, read_piece_model, run_em_step
from scaletrend.llm.texts import apply_text_kernel, sanitised_text
from scaletrend.llm.words import EncodedWords, count_words, lower_unicode
from scaletrend.sources.scratch import staging

UNDETERMINED = "und"

# Languages are fitted and scored in blocks of this size to bound per-task memory for lattices and sums.
LANGUAGES_PER_BLOCK = 64

_SMOOTHING_PSEUDO_COUNT = 0.05
_SAMPLE_HASH_BITS = 52
_TIERS_PER_BIT = 16


@dataclass(frozen=True)
class LanguageModel:
    """Fitted ``languages``, model ``blocks`` with one column per language, and a ``background`` model for other text.

    The background model uses the original weights from the vocabulary file, which were trained on general text.
    """

    languages: list[str]
    blocks: list[PieceModel]
    background: PieceModel

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's ``lang_pred``, ``score`` and ``fits`` (whether the language outscores the background)."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        fits = np.zeros(len(texts), bool)
        if self.languages and has_letter.any():
            best_idx, scores[has_letter], fits[has_letter] = self._likeliest(
                EncodedWords(lower_unicode(texts.filter(has_letter)))
            )
            predictions[has_letter] = np.array(self.languages, object)[best_idx]
        return {
            "lang_pred": pa.array(predictions, pa.string()),
            "score": pa.array(scores),
            "fits": pa.array(fits),
        }

    def _likeliest(
        self, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Words are far from independent. Without temperature scaling, any paragraph would get a posterior near 1.
        temperature = np.sqrt(words.totals(np.ones(len(words.distinct))))[:, None]
        first_logits = self.background.beside(self.blocks[0]).score(words) / temperature
        best_idx = 0
        max_logit = -np.inf
        log_norm = -np.inf
        offset = 0
        for logits in chain(
            [first_logits[:, 1:]],
            (block.score(words) / temperature for block in self.blocks[1:]),
        ):
            best_idx = np.where(
                logits.max(axis=1) > max_logit, offset + logits.argmax(axis=1), best_idx
            )
            max_logit = np.maximum(max_logit, logits.max(axis=1))
            offset = offset + logits.shape[1]
            log_norm = np.logaddexp(log_norm, np.logaddexp.reduce(logits, axis=1))
        return (
            best_idx,
            np.exp(max_logit - log_norm).round(12),
            max_logit > first_logits[:, 0],
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = 2_000,
    em_steps: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` over a SentencePiece vocabulary, using expectation maximisation.

    Each language is trained on the full text of at most ``docs_per_language`` documents, sampled by hash.
    Rows with a null ``lang`` or ``text`` are ignored, and input without a ``lang`` column yields no languages. The
    number of languages is unlimited; each adds one weight per piece to the model.
    """
    base_model = read_piece_model(vocabulary_path)
    blocks = []
    label = col("label")
    languages, sample_df = (
        _sample_per_language(labelled_df, docs_per_language)
        if "lang" in labelled_df.columns
        else ([], None)
    )
    if languages:
        with staging(labelled_df.sparkSession) as stage:
            counts_df = stage(count_words(sample_df, lower_unicode, label))
            for labels in batched(range(len(languages)), LANGUAGES_PER_BLOCK):
                block_counts_df = counts_df.filter(
                    label.between(labels[0], labels[-1])
                ).withColumn("label", label - labels[0])
                block = base_model.beside(*[base_model] * (len(labels) - 1))
                for _ in range(em_steps):
                    block = run_em_step(block, block_counts_df, _SMOOTHING_PSEUDO_COUNT)
                blocks.append(block)
    return LanguageModel(languages, blocks, base_model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)``: each document's most likely language and its posterior probability.

    Prediction uses only the text, is case-insensitive and assumes a uniform prior; ties are broken alphabetically.
    Log-likelihoods are divided by the square root of the word count, including the end-of-text token. Texts that are
    null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no languages. Long texts
    are not truncated and must fit in one task. Rows are scored independently, without a shuffle, including those with
    null or duplicate ids. Other columns are ignored, and empty input gives an empty result.
    """
    predictions_df = docs.select("doc_id", _predict_language(model).alias("prediction"))
    return predictions_df.select("doc_id", "prediction.lang_pred", "prediction.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, classified as one of ``languages`` (default: all fitted) with at least ``min_score``.

    Texts that are more likely under the background model than under their best language are also dropped, such as code,
    encoded data or unseen languages. If no languages were fitted or requested, only texts without letters are dropped.
    """
    allowed_languages = pa.array(
        list(model.languages if languages is None else languages), pa.string()
    )

    def compute_keep_mask(texts: pa.Array) -> dict[str, pa.Array]:
        if not model.languages and languages is None:
            return {"kept": _has_letter(texts)}
        predictions = model.predict(texts)
        is_confident = pc.and_(
            predictions["fits"], pc.greater_equal(predictions["score"], min_score)
        )
        return {
            "kept": pc.and_(
                pc.is_in(predictions["lang_pred"], allowed_languages), is_confident
            )
        }

    return docs.filter(
        apply_text_kernel(sanitised_text(), compute_keep_mask, "kept boolean")["kept"]
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_kernel(
        sanitised_text(), model.predict, "lang_pred string, score double, fits boolean"
    )


def _sample_per_language(
    labelled_df: DataFrame, limit: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and at most ``limit`` texts per language, with the language index as ``label``.

    Documents are bucketed into tiers by the logarithm of a hash. Each language takes the tiers that fit within the
    limit, rarest first, so the sample is determined from counts alone, without shuffling or sorting any text.
    """
    sample_hash = (
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _SAMPLE_HASH_BITS) + 1
    )
    tiered_df = labelled_df.select(
        "text", "lang", floor(log2(sample_hash) * _TIERS_PER_BIT).alias("tier")
    ).dropna()
    sorted_tiers = sort_array(collect_list(struct("tier", "count")))
    tiers_by_language = sorted(
        tiered_df.groupBy("lang", "tier")
        .count()
        .groupBy("lang")
        .agg(sorted_tiers)
        .collect()
    )
    selected_tiers = []
    for label, (language, tier_sizes) in enumerate(tiers_by_language):
        remaining = limit
        for tier, size in tier_sizes:
            if size <= remaining:
                selected_tiers.append((language, tier, label))
                remaining -= size
    selected_df = create_broadcast_df(
        labelled_df.sparkSession,
        selected_tiers,
        lang=pa.string(),
        tier=pa.int64(),
        label=pa.int32(),
    )
    return [language for language, _ in tiers_by_language], tiered_df.join(
        selected_df, ["lang", "tier"]
    )
