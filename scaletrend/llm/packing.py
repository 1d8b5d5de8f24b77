"""Sequence packing: pack documents into fixed-capacity training sequences, splitting only oversized documents."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scaletrend.llm.best_fit import PlacementRun, plan_placement_runs
from scaletrend.llm.joins import create_broadcast_df
from scaletrend.llm.texts import iter_text_blocks, sanitised_text
from scaletrend.llm.token_ids import ID_BYTES, FileTokenizer, pack_ids
from scaletrend.sources.scratch import materialize

SEQUENCE_CAPACITY = 4096

# Pieces of equal length are ranked within salt buckets (the `lane` column). Rounding up can add one per length.
_MAX_SALT_BUCKETS = 65_536
_MIN_SALT_BUCKET_SIZE = 128


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text yields one piece containing only ``end_id``. Rows are processed independently, even if their ids are
    null or duplicated. Other columns are ignored.
    """
    tokenizer = FileTokenizer(tokenizer_path)
    end_bytes = pack_ids([end_id])

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, byte_offset in enumerate(
            range(0, len(ids), capacity * ID_BYTES)
        ):
            piece_ids = ids[byte_offset : byte_offset + capacity * ID_BYTES]
            yield doc_id, piece_index, piece_index * capacity, len(
                piece_ids
            ) // ID_BYTES, piece_ids

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = dict(
            doc_id=pa.int64(),
            piece=pa.int32(),
            start=pa.int64(),
            length=pa.int64(),
            ids=pa.binary(),
        )
        for doc_ids, texts in (batch.columns for batch in batches):
            for block in iter_text_blocks(texts):
                documents = zip(
                    doc_ids[block].to_pylist(),
                    tokenizer.encode(texts[block]).to_pylist(),
                    strict=True,
                )
                pieces = [
                    piece
                    for doc_id, ids in documents
                    for piece in split_document(doc_id, ids + end_bytes)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, pa.struct(fields))
                )

    texts_df = docs.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing over the whole table.

    The packing plan is computed from the ``length`` histogram and broadcast; the capacity bounds the size of both. Each
    piece's placement then follows from its rank among pieces of the same length. Ranking is salted to avoid skew, even
    if a third of the pieces share one length, and the pieces are shuffled only once.

    Sequences are numbered from 0 and filled without gaps. Ties in length are broken by ``doc_id`` and ``piece``, and
    duplicate rows are placed separately. Other columns are preserved, and empty input gives an empty result.
    """
    spark = pieces_df.sparkSession
    input_df = pieces_df.drop("sequence_id", "offset")
    # Materialized row ids are stable across task retries and distinguish otherwise identical rows.
    row_id = monotonically_increasing_id().alias("row")
    indexed_df = materialize(
        input_df.select("length", struct("*").alias("carried"), row_id)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    salted_df = _add_salt(indexed_df, histogram)
    runs_df = create_broadcast_df(
        spark,
        plan_placement_runs(histogram, capacity),
        **dict.fromkeys(PlacementRun._fields, pa.int64()),
    )
    bucket_runs_df = _runs_by_salt_bucket(salted_df, runs_df)
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "carried.doc_id", "carried.piece", "row"
    )
    ranked_df = salted_df.withColumn("nth", row_number().over(bucket_window) - 1).join(
        broadcast(bucket_runs_df), ["length", "lane"]
    )
    rank = col("lane_start") + col("nth")
    placed_df = ranked_df.filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    return placed_df.withColumn("in_run", rank - col("first_rank")).select(
        "carried.*",
        expr("first_sequence + in_run div per_sequence").alias("sequence_id"),
        expr("first_offset + in_run % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, n_tokens, ids, spans)``: each sequence's concatenated token ids and document spans."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        aggregate(
            "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("spans"),
    )


def _add_salt(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    bucket_size = max(
        _MIN_SALT_BUCKET_SIZE, ceil(sum(histogram.values()) / _MAX_SALT_BUCKETS)
    )
    bucket_counts = [
        (length, ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    salt_hash = xxhash64(coalesce("carried.doc_id", "row"), "carried.piece")
    joined_df = df.join(
        create_broadcast_df(
            df.sparkSession, bucket_counts, length=pa.int64(), lanes=pa.int64()
        ),
        "length",
    )
    return joined_df.withColumn("lane", pmod(salt_hash, "lanes")).drop("lanes")


def _runs_by_salt_bucket(salted_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each salt bucket's starting rank, joined to the placement runs that overlap its rank range.

    The result has fewer rows than there are buckets and runs combined.
    """
    bucket_end = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .withColumn("lane_start", bucket_end - col("count"))
    )
    overlaps = (col("first_rank") < col("lane_start") + col("count")) & (
        col("lane_start") < col("end_rank")
    )
    return buckets_df.join(runs_df, "length").filter(overlaps).drop("count")
