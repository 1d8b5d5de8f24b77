from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from scaletrend.sources.snapshot import table_path
from tests.llm.corpus import documents, generate_text, rows_of


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, tmp_path):
    long_text = generate_text(1, 20_000)
    other_lang_text = generate_text(2, 80, "sch ung ver keit zu")
    duplicate_text = generate_text(3, 80)
    texts = [
        long_text,
        other_lang_text,
        None,
        "12 34",
        other_lang_text.replace(" ", "\n"),
        long_text + " more",
        duplicate_text,
        duplicate_text,
        generate_text(4, 80),
    ]
    labels = ["aa", "bb", "aa", "bb", "bb", None, "aa", "aa", None]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None], lang=labels)
    original_rows = set(docs_df.collect())
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert set(docs_df.collect()) <= original_rows
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs_df, "doc_id")])
    assert ids_by_stage[:3] == [
        [0, 1, 4, 5, 6, 6, None],
        [0, 1, 5, 6, None],
        [0, 1, 6, None],
    ]
    assert set(ids_by_stage[3]) == {0, 1, 6, None} and ids_by_stage[3].count(0) > 1


def test_sample_corpus_is_deduplicated_and_packed_into_full_sequences(
    spark, sample_dir, sample_documents
):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    texts_by_id = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    retained_texts = [
        texts_by_id[doc_id]
        for (doc_id,) in rows_of(packed_df.filter("piece = 0"), "doc_id")
    ]
    assert (
        0.9 * len(set(texts_by_id.values()))
        < len(retained_texts)
        == len(set(retained_texts))
    )
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert 0.99 < num_tokens / (4096 * num_sequences) <= 1


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    documents(spark, [], lang=[]).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stage_preserves_session_arrow_batch_size(spark, sample_dir, spark_settings):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = spark.sql("SELECT 1L AS doc_id, 'word' AS text")
    with spark_settings({config_key: "1024"}):
        assert (
            corpus_pipeline.keep_identified_languages(
                spark, docs_df, sample_dir
            ).count()
            == 1
        )
        assert spark.conf.get(config_key) == "1024"
