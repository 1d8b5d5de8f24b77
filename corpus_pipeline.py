"""Pipeline from raw documents to packed training sequences: language ID, exact dedup, near-dedup and best-fit packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last only
filter rows and preserve every column, including extra ones. Empty input produces empty output. No stage truncates
long texts, so each text must fit in a single task.

Unless the session configures an Arrow batch size, the stages set it to the block size used to process texts in Python.
"""

from pyspark.sql import DataFrame, SparkSession

from scaletrend.llm import exact_dedup, language_id, packing, queries, simhash
from scaletrend.llm.texts import BLOCK_BYTES
from scaletrend.sources.scratch import new_scratch_path

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, match no known language or are classified with low confidence.

    The model is trained on the labels in ``docs``. Unlabeled and duplicate rows are classified like any other. If
    there are no labels, or no ``lang`` column, every text that contains a letter is kept.
    """
    _limit_arrow_batch_size(spark)
    return language_id.filter_by_language(
        docs, queries.train_language_model(docs), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical after whitespace normalization, keeping the row with the smallest id."""
    return exact_dedup.deduplicate_exact(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHashes within Hamming distance 4."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ``ids`` into sequences of 4,096 tokens, splitting longer documents into pieces."""
    _limit_arrow_batch_size(spark)
    packed = packing.pack_pieces(queries.build_training_pieces(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block, unless a size is already configured.

    A task holds several off-heap copies of its batch, and batches larger than a block save no work.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, BLOCK_BYTES)
