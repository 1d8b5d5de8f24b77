"""Align two tokenizers over a corpus to learn a mapping between their tokens.

A text is split into *groups* at the token boundaries shared by both tokenizers. Within a group, each token from one
tokenizer is *linked* to every token from the other. Documents are deduplicated by full text, so each distinct text is
tokenised and aligned once, then weighted by its number of copies.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    inline,
    sha2,
    struct,
    unhex,
)

from scaletrend.llm.joins import materialize_hot_keys
from scaletrend.llm.texts import iter_text_blocks, sanitised_text
from scaletrend.llm.token_groups import (
    ALIGNMENT_COLUMNS,
    SIZE_COLUMNS,
    Aligner,
    AlignmentLayout,
    segment_sums,
)
from scaletrend.operators.skew import salted_join
from scaletrend.sources.scratch import Stage, materialize, staging

# Number of most frequent pairs whose counts are broadcast. The rest are joined, and are too rare to cause skew.
COMMON_PAIRS = 500_000

_KEY = ["text_key"]


def align_documents(
    docs: DataFrame,
    aligner: Aligner,
    transform_groups: Callable[[Column], Column] = lambda notation: notation,
) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every input row.

    The *count* of a token id pair is the number of rows that link it at least once. ``count_sum`` sums these counts
    over a text's links, and ``n_best`` is the number of links with the highest count for their A id, including ties.
    ``groups`` formats the alignment as ``a1,a2|b1;a3|b2,b3``. That string is several times longer than the text, so
    pass ``transform_groups`` to reduce it to what you need before it is materialized and shuffled.

    A text that is null, empty or not reproduced exactly by both tokenizers has no tokens: its metrics are 0 and its
    alignment string is empty. Very long texts are not split, and need about 60 bytes of task memory per input byte.
    Rows with a null or duplicate id are counted normally. Extra columns are ignored; empty input gives an empty result.
    """
    with staging(docs.sparkSession) as stage:
        aligned_df = stage(align_distinct_texts(docs, aligner), compression="zstd")
        stats_df = compute_link_stats(
            aligned_df,
            stage(count_links(aligned_df, aligner.layout)),
            aligner.layout,
            stage,
        )
        formatted_df = aligned_df.select(
            *_KEY,
            *SIZE_COLUMNS,
            transform_groups(_format_alignment(aligner.layout)).alias("groups"),
        )
        per_text_df = materialize(formatted_df.join(stats_df, _KEY))
    doc_keys_df = materialize(docs.select("doc_id", _text_key()))
    joined_df = salted_join(
        doc_keys_df,
        per_text_df,
        _KEY,
        materialize_hot_keys(doc_keys_df, _KEY),
        ["doc_id"],
    )
    return joined_df.select("doc_id", *SIZE_COLUMNS, "n_best", "count_sum", "groups")


def build_token_map(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Return ``(a_id, a_token, b_id, b_token, documents, share, best)`` for every id pair linked in at least one text.

    Use this mapping to transfer embeddings or logits between vocabularies. ``documents`` is the pair's count, ``share``
    is its fraction of the total count for that A id, and ``best`` flags the highest count, including ties. Tokens are
    bytes. Rows are counted as in :func:`align_documents`, and input without tokens gives an empty mapping.
    """
    with staging(docs.sparkSession) as stage:
        counts_df = materialize(
            count_links(
                stage(align_distinct_texts(docs, aligner), compression="zstd"),
                aligner.layout,
            )
        )
    for vocabulary in aligner.vocabularies():
        counts_df = counts_df.join(
            broadcast(docs.sparkSession.createDataFrame(vocabulary)),
            vocabulary.column_names[0],
        )
    share = col("documents") / F.sum("documents").over(Window.partitionBy("a_id"))
    return counts_df.select(
        "a_id", "a_token", "b_id", "b_token", "documents", share.alias("share"), "best"
    )


def align_distinct_texts(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Return one row per distinct text with its SHA-256 ``text_key``, number of ``copies``, sizes and alignment.

    Copies are pre-aggregated map-side, so each task shuffles one row per text regardless of how often it occurs.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, copies, texts in (batch.columns for batch in batches):
            for block in iter_text_blocks(texts):
                yield pa.record_batch(
                    {
                        "text_key": keys[block],
                        "copies": copies[block],
                        **aligner.align(texts[block]),
                    }
                )

    distinct_df = (
        docs.select(sanitised_text().alias("text"))
        .groupBy("text")
        .count()
        .select(_text_key(), "count", "text")
    )
    fields = [
        *(f"{name} long" for name in ("copies", *SIZE_COLUMNS)),
        *(f"{name} binary" for name in ALIGNMENT_COLUMNS),
    ]
    return distinct_df.mapInArrow(
        align_batches, f"text_key binary, {', '.join(fields)}"
    )


def count_links(aligned_df: DataFrame, layout: AlignmentLayout) -> DataFrame:
    """Return ``(pair, a_id, b_id, documents, best)``: each pair's document count and whether it is its A id's highest."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in layout.blocks(batch)):
            links = layout.links(block)
            pair_text_keys = np.sort(links.pair * len(block) + links.text)
            pairs, text_indices = np.divmod(
                pair_text_keys[np.diff(pair_text_keys, prepend=-1) > 0], len(block)
            )
            pair_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            doc_counts = segment_sums(
                block["copies"].to_numpy()[text_indices],
                np.append(pair_starts, len(pairs)),
            )
            yield pa.record_batch({"pair": pairs[pair_starts], "documents": doc_counts})

    partial_counts_df = aligned_df.select("copies", *ALIGNMENT_COLUMNS).mapInArrow(
        count_pairs, "pair long, documents long"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    id_cols = expr(f"pair div {layout.b_size}").alias("a_id"), (
        col("pair") % layout.b_size
    ).alias("b_id")
    # Each window partition is bounded by the size of the other vocabulary.
    is_best = col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    return counts_df.select("pair", *id_cols, "documents").withColumn("best", is_best)


def compute_link_stats(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    layout: AlignmentLayout,
    store: Stage = materialize,
) -> DataFrame:
    """Return ``(text_key, n_best, count_sum)`` for each aligned text, given materialized counts of all its pairs."""
    top_pairs_df = (
        counts_df.select("pair", "documents", "best")
        .orderBy(desc("documents"), "pair")
        .limit(COMMON_PAIRS)
    )
    # Append a sentinel row that matches no pair and keeps every binary search in bounds.
    columns = [
        np.append(column.to_numpy(), np.iinfo(np.int64).max)
        for column in top_pairs_df.toArrow().sort_by("pair").columns
    ]
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(columns)

    def sum_common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, doc_counts, is_best = broadcast_counts.value
        for block in (block for batch in batches for block in layout.blocks(batch)):
            links, text_indices = layout.links(block), np.arange(len(block) + 1)
            encoded = pc.dictionary_encode(links.pair)
            lookup_indices = np.searchsorted(pairs, encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            is_rare, offsets = pairs[lookup_indices] != links.pair, np.searchsorted(
                links.text, text_indices
            )
            sums = (
                segment_sums(
                    links.occurrences * ~is_rare * values[lookup_indices], offsets
                )
                for values in (is_best, doc_counts)
            )
            rare_links = pa.StructArray.from_arrays(
                [links.pair[is_rare], links.occurrences[is_rare]],
                ["pair", "occurrences"],
            )
            rare_links = pa.ListArray.from_arrays(
                pa.array(
                    np.searchsorted(links.text[is_rare], text_indices), pa.int32()
                ),
                rare_links,
            )
            yield pa.record_batch(
                [block["text_key"], *sums, rare_links],
                ["text_key", "n_best", "count_sum", "rare"],
            )

    schema = "text_key binary, n_best long, count_sum long, rare array<struct<pair: long, occurrences: long>>"
    partial_stats_df = store(
        aligned_df.select(*_KEY, *ALIGNMENT_COLUMNS).mapInArrow(
            sum_common_pairs, schema
        )
    )
    occurrences = col("occurrences")
    rare_links_df = partial_stats_df.select(*_KEY, inline("rare")).join(
        counts_df, "pair"
    )
    rare_stats_df = rare_links_df.select(
        *_KEY, occurrences * col("best").cast("long"), occurrences * col("documents")
    )
    totals = (F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    return partial_stats_df.drop("rare").union(rare_stats_df).groupBy(_KEY).agg(*totals)


def _text_key() -> Column:
    return unhex(sha2(sanitised_text(), 256)).alias("text_key")


def _format_alignment(layout: AlignmentLayout) -> Column:
    @arrow_udf("string")
    def format_groups(alignments: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(
                layout.notation,
                layout.blocks(pa.RecordBatch.from_struct_array(alignments)),
            )
        )

    return format_groups(struct(*ALIGNMENT_COLUMNS))
