"""Queries that run each operator with its production settings over a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id,
turn, role, text). Where an operator returns full texts or token ids, its query returns their digests, which are enough
to audit a run or compare two runs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    transform,
    when,
)

from scaletrend.llm import (
    alignment,
    bpe,
    chat,
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    packing,
    secret_scan,
    simhash,
    top_k,
    whitening,
)
from scaletrend.llm.piece_model import read_piece_model
from scaletrend.llm.token_groups import (
    Aligner,
    ByteLevelTokenizer,
    SentencePieceTokenizer,
)
from scaletrend.llm.token_ids import ID_BYTES, tokenizer_file
from scaletrend.sources.scratch import materialize
from scaletrend.sources.snapshot import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return each document's line counts and remaining-text digest."""
    cleaned_df = line_dedup.drop_common_lines(
        read_corpus_table(spark, data_dir), min_documents=10
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit decreasing placement of each document, or piece of a long one, in 4,096-token sequences."""
    return packing.pack_pieces(
        build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 4.
    """
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML training examples from each role's perspective, with their loss spans."""
    return chat.rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), speaker="role"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and digest of each document's byte-level BPE token ids, and the digest of the decoded text."""
    codec = bpe.BytePairCodec(tokenizer_file(BYTE_TOKENIZER))
    return bpe.encode_documents(
        read_corpus_table(spark, data_dir), codec, round_trip=True
    ).select(
        "doc_id",
        (octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licence that each document matches as a whole, if any, and the licence notices it contains."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir), licenses.build_default_catalog(spark)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    predictions_df = language_id.identify_languages(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text; return the retained id and group size for each document."""
    groups_df = exact_dedup.find_copies(read_corpus_table(spark, data_dir))
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword lattice and word count models. A tenth is ``held_out``.

    ``score`` uses the lattice model fitted on the other nine tenths; ``given_score`` uses the vocabulary's own scores.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(0, folds=10)
    word_counts = lm_scoring.count_corpus_words(docs.filter(~is_held_out))
    scored_df = lm_scoring.score_documents(
        docs, read_piece_model(tokenizer_file(PIECE_VOCABULARY)), word_counts
    )
    scored_df = scored_df.withColumnRenamed("score", "given_score").withColumnRenamed(
        "fitted_score", "score"
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    vectors_df = top_k.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return top_k.search_top_k(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its links are in the corpus."""
    a = ByteLevelTokenizer(tokenizer_file(BYTE_TOKENIZER))
    b = SentencePieceTokenizer(tokenizer_file(PIECE_VOCABULARY))
    aligned_df = alignment.align_documents(
        read_corpus_table(spark, data_dir), Aligner(a, b), partial(sha2, numBits=256)
    )
    return aligned_df.withColumn(
        "groups_sha256", when(col("n_a") > 0, col("groups")).otherwise("")
    ).drop("groups")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors in steps of 1/64, offset by a million, and whiten them on the top 32 principal components."""
    offset, n_components = 1_000_000, 32
    valid_df = whitening.filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    vectors_df = materialize(whitening.quantise_vectors(valid_df, 64, offset))
    model = whitening.fit_whitening(vectors_df, fill=offset)
    whitened_df = whitening.whiten(
        vectors_df.withColumn("deviation", model.centre.scaled_deviation()),
        model,
        n_components,
    )
    # With a non-outer explode, Spark would project every vector a second time just to check the result is non-empty.
    exploded_df = whitened_df.select(
        "vec_id",
        "deviation",
        posexplode_outer("whitened").alias("position", "whitened"),
    )
    return exploded_df.filter(isnotnull("position")).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained[:n_components]), "position").alias("explained"),
        lit(whitening.identity_error(vectors_df, model, n_components)).alias(
            "identity_error"
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, the digest of those spans, and the spans of all kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on the labelled documents outside the holdout set."""
    return language_id.fit_language_model(
        docs.filter(~_is_language_holdout()), tokenizer_file(PIECE_VOCABULARY)
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 4,096 word tokenizer ids, each with a CRC-32 checksum of its ids."""
    pieces_df = packing.tokenize_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def _is_language_holdout() -> Column:
    return _in_fold(2, folds=4)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``folds`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
