"""Document scoring by likelihood over a subword lattice, with a word-count baseline for comparison."""

from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from scaletrend.llm.lattice import log_likelihoods
from scaletrend.llm.piece_model import PieceModel, run_em_step
from scaletrend.llm.texts import map_documents, apply_text_kernel, sanitised_text
from scaletrend.llm.words import EncodedWords, count_words, lower_ascii
from scaletrend.operators.skew import adaptive_skew_join
from scaletrend.sources.scratch import materialize

# Additive smoothing applied to every word count in the baseline, including out-of-vocabulary words.
SMOOTHING = 0.1

# Maximum number of frequent, short words whose counts are shipped to tasks. All other words are looked up with a join.
MAX_COMMON_WORDS = 500_000
_COMMON_WORD_BYTES = 48

_SCAN_SCHEMA = (
    "n_tokens long, n_common long, common_sum double, rare array<string>, "
    "score double, adapted_score double, fitted_sum double"
)


class WordCounts(NamedTuple):
    """A corpus's ``(label, word, n)`` table, its token and distinct word totals, and its common and rare subsets."""

    table: DataFrame
    tokens: int
    distinct: int
    common: pa.Table
    rare: DataFrame


def count_corpus_words(
    training_df: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> WordCounts:
    """Count the words in ``training_df``, lowercasing A-Z and adding one end-of-text token per text."""
    counts_df = materialize(count_words(training_df, lower_ascii, lit(0)))
    tier = when(octet_length("word") <= _COMMON_WORD_BYTES, floor(log2("n"))).otherwise(
        -1
    )
    tier_stats = sorted(
        counts_df.groupBy(tier).agg(count("*"), F.sum("n")).collect(), reverse=True
    )
    within_limit = (
        np.cumsum([n_words for _, n_words, _ in tier_stats]) <= max_common_words
    )
    is_common = tier.isin(
        [
            level
            for (level, _, _), fits in zip(tier_stats, within_limit, strict=True)
            if fits and level >= 0
        ]
    )
    return WordCounts(
        counts_df,
        tokens=sum(n_tokens for _, _, n_tokens in tier_stats),
        distinct=sum(n_words for _, n_words, _ in tier_stats),
        common=counts_df.filter(is_common)
        .select("word", "n")
        .toArrow()
        .combine_chunks(),
        rare=counts_df.filter(~is_common).select("word", "n"),
    )


def score_documents(
    docs: DataFrame, piece_model: PieceModel, counts: WordCounts
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, adapted_score, fitted_score)``.

    All scores are log10 probabilities.

    Each text is tokenised into words, with A-Z lowercased, plus an end-of-text token. ``score`` marginalises over all
    segmentations using the original ``piece_model`` weights. ``adapted_score`` does the same after one expectation
    maximisation step on ``counts``, which helps when the corpus differs from the vocabulary's training data.
    ``base_score`` scores whole words by their smoothed ``counts``; ``n_known`` is the number of tokens with a count.

    ``fitted_score`` uses the model fitted to the corpus. Pieces are independent, so on their own they greatly
    underestimate frequent multi-piece words. The lattice therefore gets an extra whole-word edge for each counted word,
    and the adapted segmentations share the probability mass that Witten-Bell smoothing reserves for unseen words.
    Unlike the baseline, this includes the subword cost of each unseen word.

    A null or blank text has only the end-of-text token. Rows are scored independently, including those with null or
    duplicate ids. Other columns are ignored, and empty input gives an empty result. If ``counts`` is empty, all tokens
    are unknown. Long texts are not truncated and must fit in one task; runs of one character are slow (about 100 kB/s).
    """
    prior = piece_model.vocabulary.size * np.exp(piece_model.log_probs)
    adapted_model = run_em_step(piece_model, counts.table, prior)
    stacked_model = piece_model.beside(adapted_model)
    common_counts = counts.common
    escape_count = counts.distinct + 1

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        words = EncodedWords(lower_ascii(texts))
        word_counts = (
            common_counts["n"]
            .take(pc.index_in(words.distinct, common_counts["word"]))
            .fill_null(0)
            .to_numpy()
        )
        original_ll, adapted_ll = np.ascontiguousarray(
            log_likelihoods(
                stacked_model.vocabulary, words.distinct, stacked_model.log_probs
            ).T
        )
        log_counts = np.log(
            word_counts, out=np.full(len(word_counts), -np.inf), where=word_counts > 0
        )
        return {
            "n_tokens": words.totals(np.ones_like(word_counts)),
            "n_common": words.totals(np.sign(word_counts)),
            "common_sum": words.totals(
                np.where(word_counts > 0, np.log10(word_counts + SMOOTHING), 0)
            ),
            "rare": words.only(word_counts == 0),
            "score": words.totals(original_ll) / log(10),
            "adapted_score": words.totals(adapted_ll) / log(10),
            "fitted_sum": words.totals(
                np.logaddexp(log_counts, adapted_ll + log(escape_count))
            )
            / log(10),
        }

    def score_subwords(words: pa.Array) -> dict[str, pa.Array]:
        return {
            "spelled": log_likelihoods(
                adapted_model.vocabulary, words, adapted_model.log_probs
            )[:, 0]
            + log(escape_count)
        }

    # score_batch scores rare words from subwords only. The gain adds the contribution of their whole-word edge.
    subword_scores_df = counts.rare.withColumn(
        "spelled",
        apply_text_kernel(col("word"), score_subwords, "spelled double")["spelled"],
    )
    gain = (F.log(col("n") + exp("spelled")) - col("spelled")) / log(10)
    rare_words_df = subword_scores_df.select("word", "n", gain.alias("gain"))

    scored_df = map_documents(docs, sanitised_text(), score_batch, _SCAN_SCHEMA)
    indexed_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_matches_df = adaptive_skew_join(
        indexed_df.select("row", explode("rare").alias("word")), rare_words_df, ["word"]
    )
    rare_sum = F.sum(F.log10(col("n") + SMOOTHING)).alias("rare_sum")
    rare_totals_df = rare_matches_df.groupBy("row").agg(
        count("*").alias("n_rare"), rare_sum, F.sum("gain").alias("gain")
    )

    n_tokens = col("n_tokens")
    n_known = col("n_common") + zeroifnull("n_rare")
    log_numerator = (
        col("common_sum")
        + zeroifnull("rare_sum")
        + (n_tokens - n_known) * log10(SMOOTHING)
    )
    log_denominator = log10(counts.tokens + SMOOTHING * (counts.distinct + 1))
    fitted_score = (
        col("fitted_sum")
        + zeroifnull("gain")
        - n_tokens * log10(counts.tokens + escape_count)
    )
    return indexed_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        lit(counts.tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
        "score",
        "adapted_score",
        fitted_score.alias("fitted_score"),
    )
