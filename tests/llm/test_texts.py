"""Results must not depend on how texts are chunked for Python workers, or on the package being installed on them."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from scaletrend.llm import queries, simhash, texts
from scaletrend.llm.bpe import BytePairCodec, encode_documents
from scaletrend.llm.cover_tree import DualTreeSearch
from scaletrend.llm.language_id import LanguageModel
from scaletrend.llm.licenses import canonical_digest
from scaletrend.llm.texts import BoundedCache, sanitised_text
from scaletrend.llm.token_ids import FileTokenizer, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, rows_of

CODEC = BytePairCodec(tokenizer_file(queries.BYTE_TOKENIZER))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], generate_text(1, 200), "a" + " " * 50 + "b   c"],
    ids=len,
)
def test_results_do_not_depend_on_chunk_size(monkeypatch, text):
    def compute_results():
        return CODEC.encode(text), simhash._compute_fingerprint(text.encode(), 4)

    expected = compute_results()
    monkeypatch.setattr(texts, "STRETCH", 3)
    assert compute_results() == expected


def test_results_do_not_depend_on_block_size(spark, monkeypatch):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(30))]
    ).coalesce(1)

    def compute_results():
        return rows_of(encode_documents(docs, CODEC)), rows_of(
            docs.select("doc_id", simhash.simhash(sanitised_text()))
        )

    expected = compute_results()
    monkeypatch.setattr(texts, "BLOCK_BYTES", 100)
    assert compute_results() == expected


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("SELECT cast(X'61FF' AS string) AS text")
    assert (
        malformed_df.select(sanitised_text()).first()[0] == "a\N{REPLACEMENT CHARACTER}"
    )


def test_cache_respects_entry_and_key_length_limits():
    cache = BoundedCache(str.upper, max_entries=3, max_key_length=2)
    assert [cache[key] for key in [*"abcde", "long"]] == [*"ABCDE", "LONG"]
    assert set(cache) == {"d", "e"}


def test_worker_code_unpickles_without_package_installed():
    worker_objects = (
        CODEC,
        FileTokenizer,
        LanguageModel,
        DualTreeSearch,
        canonical_digest,
        simhash._compute_fingerprint,
    )
    unpickle_script = "import pickle, sys; sys.modules['scaletrend'] = None; pickle.load(sys.stdin.buffer)[0].encode('text')"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(worker_objects),
        check=True,
    )


def test_cache_respects_byte_limit_with_large_values():
    cache = BoundedCache(lambda key: key * 1_000, max_bytes=50_000)
    for key in map(str, range(500)):
        assert cache[key] == key * 1_000 and key in cache
        assert sum(map(len, cache.values())) <= 50_000
