"""Line dedup, exact dedup and chat formatting run entirely in the JVM, including their plans for skewed keys."""

import pytest

from scaletrend.llm import chat, exact_dedup, line_dedup

NUM_ROWS = 12


@pytest.mark.parametrize(
    ("operator", "n_results"),
    [
        (line_dedup.drop_common_lines, NUM_ROWS),
        (exact_dedup.find_copies, NUM_ROWS),
        (chat.rotate_perspectives, 1),
    ],
)
def test_operator_does_not_use_arrow_pandas_or_rdd(
    spark, monkeypatch, large_scale_joins, operator, n_results
):
    # The same synthetic text is used for every document and for every turn of a single conversation.
    df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "1 AS conv_id", "id AS turn", "'ada' AS role", "'hi' AS text"
    )

    def fail_if_called(*_args, **_kwargs):
        pytest.fail("rows left the JVM")

    for name in ("toArrow", "toPandas", "mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(df), name, fail_if_called)
    monkeypatch.setattr(type(df), "rdd", property(fail_if_called))
    monkeypatch.setattr(type(spark), "createDataFrame", fail_if_called)
    assert operator(df).count() == n_results
