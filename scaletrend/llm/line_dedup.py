"""Cross-document line deduplication for boilerplate such as menus, footers and banners. Runs entirely in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

from scaletrend.llm.joins import join_lookup
from scaletrend.llm.texts import sanitised_text
from scaletrend.operators.bloom import bloom_split
from scaletrend.sources.scratch import materialize

# At this hash size, the probability of any collision among a trillion distinct lines is below 1e-14.
_HASH_BYTES = 16


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents; return ``(doc_id, n_lines, n_dropped, text)``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Blank lines are always
    kept, and retained lines keep their original content and order. Only hashes and positions are aggregated. Texts with
    lines to drop are shuffled once, for the join with their dropped positions; a Bloom filter lets nearly all other
    texts skip the shuffle.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes empty. Every input row
    produces an output row, including those with null ids. Rows with the same id and text count as one document, and a
    line repeated within a document counts once. Each text and its array of lines must fit in one task. Other columns
    are ignored, and empty input gives an empty result.
    """
    doc_key = struct("doc_id", xxhash64(sanitised_text()).alias("hash"))
    texts_df = docs.select(doc_key.alias("document"), sanitised_text().alias("text"))
    exploded_df = texts_df.select(
        "document", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed_df = exploded_df.withColumn(
        "line", btrim("line", lit(string.whitespace))
    ).filter(col("line") != "")
    lines_df = materialize(
        trimmed_df.select(
            "document", "position", _line_hash(col("line")).alias("line_hash")
        )
    )

    doc_freq_df = lines_df.groupBy("line_hash").agg(
        count_distinct("document").alias("n_documents")
    )
    common_hashes_df = doc_freq_df.filter(col("n_documents") >= min_documents).select(
        "line_hash"
    )
    common_lines_df = join_lookup(
        lines_df, common_hashes_df, ["line_hash"], ["document", "position"], "semi"
    )
    drops_df = materialize(
        common_lines_df.groupBy("document").agg(
            collect_set("position").alias("dropped")
        )
    )

    candidates_df, unaffected_df = bloom_split(
        texts_df, drops_df.select("document"), drops_df.count()
    )
    # Force a sort-merge join: positions compress so well that Spark, going by file size, might broadcast millions.
    joined_df = candidates_df.join(
        drops_df.hint("merge"), "document", "left"
    ).unionByName(unaffected_df, allowMissingColumns=True)

    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    retained_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return joined_df.withColumn("lines", _split_lines()).select(
        "document.doc_id",
        size("lines").cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        array_join(
            transform(retained_positions, lambda position: col("lines")[position]), "\n"
        ).alias("text"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    lowercased = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return substring(unhex(sha2(lowercased, 256)), 1, _HASH_BYTES)
