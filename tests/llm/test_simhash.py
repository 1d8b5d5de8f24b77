import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import bit_count, col

from scaletrend.llm import ball_hashing, queries
from scaletrend.llm.components import find_component_roots
from scaletrend.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_component_min,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    rows_of,
)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_min_component_ids(num_nodes: int, edges) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def brute_force_groups(fingerprints: list[int], radius: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    return compute_min_component_ids(len(fingerprints), edges)


def generate_near_duplicate_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by flipping up to six bits of earlier ones.

    Many pairs therefore fall just inside or just outside the Hamming radius under test.
    """
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    docs = sorted(sample_documents, key=lambda doc: doc["doc_id"])
    fingerprints = [compute_reference_simhash(doc["text"]) for doc in docs]
    groups = brute_force_groups(fingerprints, 4)
    ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_id, f"{value:016x}", ids[min_index])
        for doc_id, value, min_index in zip(ids, fingerprints, groups)
    ]
    assert rows_of(queries.near_duplicate_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("radius", "variants_per_bucket"), [(4, 500_000), (4, 40), (3, 5_000), (0, 500_000)]
)
def test_groups_match_brute_force_regardless_of_bucket_size(
    spark, radius, variants_per_bucket
):
    fingerprints = generate_near_duplicate_fingerprints(radius, 200)
    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    grouped_df = with_component_min(df, col("doc_id"), radius, variants_per_bucket)
    assert rows_of(grouped_df, "doc_id", "least") == list(
        enumerate(brute_force_groups(fingerprints, radius))
    )


def test_dense_cluster_is_split_into_bounded_cells_covering_all_variants(
    spark, large_scale_joins
):
    cluster_df = spark.range(512).select(col("id").alias("fingerprint"))
    packed_df = ball_hashing._build_packed_variants(
        cluster_df, reach=2, variants_per_cell=50_000
    )
    variant_counts = Counter()
    for free_bits, cell, num_flips, num_rows in (
        packed_df.groupBy("free_bits", "cell", bit_count("flips")).count().collect()
    ):
        variant_counts[free_bits, cell] += num_rows * ball_hashing._hamming_ball_size(
            free_bits, 2 - num_flips
        )
    assert max(variant_counts.values()) <= 50_000
    assert sum(variant_counts.values()) == 512 * 2_081


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 199))]
    edges += [rng.sample(range(200, 400), 2) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(compute_min_component_ids(400, edges))
        if node != root
    ]
    assert rows_of(find_component_roots(edges_df)) == expected


def test_handles_edge_case_texts_and_ids(spark):
    long_text = generate_text(1, 130_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        "ONE",
        "one",
        "only without an id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, None, 3, None]
    components = [0, 0, 0, *range(3, len(EDGE_CASE_TEXTS)), 20, 20, 3, 3, None]
    expected = sort_rows(
        zip(
            ids,
            (signed(compute_reference_simhash(text)) for text in texts),
            components,
            strict=True,
        )
    )
    assert rows_of(find_near_duplicate_groups(documents(spark, texts, ids))) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark, large_scale_joins):
    base_text = generate_text(1, 5_000)
    other_text = generate_text(2, 100)
    docs = documents(
        spark,
        [*[base_text] * 8, base_text + " and more", other_text, other_text],
        ids=[None, *range(2, 9), 1, 9, 9],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (1, base_text + " and more"),
        (9, other_text),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
