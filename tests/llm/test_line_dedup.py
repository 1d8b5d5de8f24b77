from scaletrend.llm import queries, queries_sql
from scaletrend.llm.line_dedup import drop_common_lines
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, rows_of, run_sql


def test_query_matches_sql_and_runs_in_jvm(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_same_rows(result, run_sql(queries_sql.DEDUPLICATED_LINES, sample_dir))
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_drops_common_lines_from_all_documents_and_preserves_line_order(spark):
    texts = [
        " Menu\t\nfirst\n\nMENU",
        "menu\r\n  \nÉté\npair",
        "second\nmenu\n\nété\npair",
    ]
    texts += ["menu", "été\nown\nown\nown"]
    assert rows_of(drop_common_lines(documents(spark, texts), min_documents=3)) == [
        (0, 4, 2, "first\n"),
        (1, 4, 1, "  \nÉté\npair"),
        (2, 5, 1, "second\n\nété\npair"),
        (3, 1, 1, ""),
        (4, 4, 0, "été\nown\nown\nown"),
    ]


def test_edge_case_texts_are_unchanged(spark):
    expected = [
        (n, (text or "").count("\n") + 1, 0, text or "")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        rows_of(drop_common_lines(documents(spark, EDGE_CASE_TEXTS), min_documents=2))
        == expected
    )


def test_duplicate_rows_count_once_and_null_ids_are_counted(spark):
    docs = documents(spark, ["a\nb", "a\nb", "c\nb", "b\nd\na"], ids=[1, 1, 1, None])
    assert rows_of(drop_common_lines(docs, min_documents=3), "doc_id", "text") == [
        (1, "a"),
        (1, "a"),
        (1, "c"),
        (None, "d\na"),
    ]


def test_large_scale_plan_handles_skewed_line_and_long_text(spark, large_scale_joins):
    long_text = "\n".join(f"footer\nline {n}" for n in range(50_000))
    rows = rows_of(
        drop_common_lines(
            documents(spark, [long_text, *(f"{n}\nfooter" for n in range(20))])
        )
    )
    assert rows[0] == (0, 100_000, 50_000, long_text.replace("footer\n", ""))
    assert rows[1:] == [(n + 1, 2, 1, str(n)) for n in range(20)]


def test_unchanged_texts_are_not_shuffled(spark, meter):
    # Each synthetic text is 6,400 hex digits, and every twentieth also has a footer.
    hex_digits_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id, '/', n), 256)), '')"
    docs = spark.range(1_000).selectExpr(
        "id AS doc_id",
        f"concat({hex_digits_expr}, if(id % 20 = 0, '\\nfooter', '')) AS text",
    )
    with meter() as usage:
        rows = rows_of(
            drop_common_lines(docs).selectExpr(
                "doc_id", "n_dropped", "length(text) AS size"
            )
        )
    assert rows == [(n, int(n % 20 == 0), 6_400) for n in range(1_000)]
    assert usage.shuffled_bytes < 1_000 * 6_400 / 5


def test_empty_input_returns_empty_result(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
