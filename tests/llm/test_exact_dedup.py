import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from scaletrend.llm import queries, queries_sql
from scaletrend.llm.exact_dedup import (
    DedupIndex,
    _create_rocksdb_session,
    deduplicate_exact,
    find_copies,
)
from scaletrend.llm.located import ParquetSource
from scaletrend.sources.table import Table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, rows_of, run_sql

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def landing(spark, tmp_path):
    """Return a source over a landing directory with special characters in its name, and a function to add a file to it."""
    landing_dir = tmp_path / "landed 100%"
    landing_dir.mkdir()

    def write_file(texts: dict[int, str]) -> None:
        name = f"delivery [{len(list(landing_dir.iterdir()))}].parquet"
        pq.write_table(
            pa.table({"doc_id": list(texts), "text": list(texts.values())}),
            landing_dir / name,
        )

    return (
        ParquetSource(
            spark, str(landing_dir), StructType.fromDDL("doc_id long, text string")
        ),
        write_file,
    )


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, sample_dir),
    )


def test_handles_nulls_whitespace_duplicate_rows_and_long_texts(spark):
    long_text = generate_text(1, 300_000)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a  b",
        "a\r\nb",
        "a b ",
        "A b",
        "a\u00a0b",
        "x",
        "x",
        "x",
        "y",
    ]
    texts += [long_text, long_text]
    ids = [1, 0, 2, 3, 5, 4, 6, 7, 8, 9, 9, None, None, 10, 11]
    assert rows_of(
        find_copies(documents(spark, texts, ids)), *DEDUP_RESULT_COLUMNS
    ) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 3, False),
        (9, 9, 3, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (None, 9, 3, False),
        (None, None, 1, True),
    ]


def test_skewed_group_deduplicates_to_one_row_with_all_columns(
    spark, large_scale_joins
):
    docs_df = documents(
        spark, ["copy" if n % 3 == 2 else f"text {n}" for n in range(600)]
    )
    assert_same_rows(
        deduplicate_exact(docs_df), docs_df.filter("doc_id % 3 != 2 OR doc_id = 2")
    )


def test_state_persists_across_restarts_and_batch_replay_is_idempotent(
    landing, tmp_path, monkeypatch, capsys
):
    source, write_file = landing
    index = DedupIndex(source, str(tmp_path / "index"))
    write_file({5: "a", 6: "b", 7: "a"})
    index.start().awaitTermination()

    write_file({1: "a", 8: "b", 9: "c"})
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Table, "append", lambda *_: 1 / 0)
        index.start().awaitTermination()
    resumed_query = index.start()
    resumed_query.awaitTermination()

    resumed_query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert any(
        "rocksdb" in metric
        for metric in resumed_query.lastProgress.stateOperators[0].customMetrics
    )
    assert rows_of(index.verdicts(), *DEDUP_RESULT_COLUMNS) == [
        (1, 1, 3, True),
        (5, 1, 3, False),
        (6, 6, 2, True),
        (7, 1, 3, False),
        (8, 6, 2, False),
        (9, 9, 1, True),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(landing, tmp_path):
    source, write_file = landing
    write_file({1: "aa", 2: "c", 3: "c"})
    write_file({4: "bb", 5: "bb", 6: "aa"})
    index = DedupIndex(
        source, str(tmp_path / "index"), digest=lambda text: length(text).cast("string")
    )
    index.start(files_per_batch=1).awaitTermination()
    assert rows_of(index.verdicts(), *DEDUP_RESULT_COLUMNS) == [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 1, 2, False),
    ]


def test_plain_scan_is_streamed_in_place_and_other_plans_are_materialized(
    spark, sample_dir
):
    docs_df = queries.read_corpus_table(spark, sample_dir)
    assert ParquetSource.of(docs_df).read().inputFiles() == docs_df.inputFiles()
    assert ParquetSource.of(docs_df.filter("doc_id < 5")).read().count() == 5


def test_empty_input_returns_empty_result(spark):
    assert find_copies(documents(spark, [])).collect() == []


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_late_arriving_file_does_not_change_result(
    spark, tmp_path, monkeypatch, moment
):
    def maybe_write_late_file(phase):
        if phase == moment:
            pq.write_table(
                pa.table({"doc_id": [1], "text": ["five"]}), tmp_path / "part-1"
            )

    pq.write_table(
        pa.table({"doc_id": [5, 6], "text": ["five", "six"]}), tmp_path / "part-0"
    )
    docs_df = spark.read.parquet(str(tmp_path))
    original_start = DedupIndex.start
    monkeypatch.setattr(
        DedupIndex,
        "start",
        lambda index: maybe_write_late_file("during") or original_start(index),
    )
    maybe_write_late_file("before")
    deduplicated_df = deduplicate_exact(docs_df)
    maybe_write_late_file("after")
    assert rows_of(deduplicated_df, "doc_id") == [(5,), (6,)]


def test_state_store_off_heap_memory_is_bounded(spark):
    conf = _create_rocksdb_session(spark).conf
    prefix = "spark.sql.streaming.stateStore.rocksdb"
    assert conf.get(f"{prefix}.boundedMemoryUsage") == "true"
    assert (
        int(conf.get(f"{prefix}.writeBufferSizeMB"))
        < int(conf.get(f"{prefix}.maxMemoryUsageMB"))
        <= 128
    )
    assert spark.conf.get(f"{prefix}.maxMemoryUsageMB", None) is None
