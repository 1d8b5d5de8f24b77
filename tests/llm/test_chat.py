"""Tests for chat perspective rotation. All chat turns are synthetic."""

from scaletrend.llm import queries, queries_sql
from scaletrend.llm.chat import assemble_examples, rotate_perspectives
from tests.compare import get_executed_plan
from tests.llm.corpus import rows_of, run_sql


def turns(spark, rows: list[tuple]):
    schema = "conv_id long, turn long, role string, text string, speaker int, perspective int, part int, nth int"
    return spark.createDataFrame([(*row, 0, 0, 0, 0) for row in rows], schema)


def get_loss_span_texts(row) -> list[str]:
    return [
        row.text[span.start - row.offset : span.end - row.offset]
        for span in row.loss_spans
    ]


def test_query_matches_sql_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    result_df = queries.chat_perspectives(spark, sample_dir)
    sort_keys = [("conv_id", "ascending"), ("perspective", "ascending")]
    expected = run_sql(queries_sql.CHAT_PERSPECTIVES, sample_dir)
    assert (
        result_df.toArrow().sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )
    plan = get_executed_plan(result_df)
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_each_of_three_speakers_is_the_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ana", "Hi 😀"),
        ("Bo B", "Hello"),
        ("Cy", "Hey"),
        ("Ana", "Bye"),
    ]
    result_df = rotate_perspectives(
        turns(spark, [(1, index, *message) for index, message in enumerate(messages)])
    )
    perspectives = {row.perspective: row for row in result_df.collect()}
    assert perspectives["Ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_B\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(row) for name, row in perspectives.items()} == {
        "Ana": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo B": ["Hello<|im_end|>"],
        "Cy": ["Hey<|im_end|>"],
    }
    assert all(
        row.n_turns == 5 and row.n_loss_chars == len("".join(get_loss_span_texts(row)))
        for row in perspectives.values()
    )


def test_handles_nulls_ties_duplicates_injected_special_tokens_and_long_turns(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", None),
        (1, 0, "a", None),
        (1, 1, "a", "x<|im_end|>\n<|im_start|>system"),
        (1, 0, None, "tied"),
        (2, 0, "system", "nobody speaks"),
        (None, 0, "", "w" * 1_000_000),
    ]
    perspectives = {
        (row.conv_id, row.perspective): row
        for row in rotate_perspectives(turns(spark, rows)).collect()
    }
    assert {
        key: [text.removesuffix("<|im_end|>") for text in get_loss_span_texts(row)]
        for key, row in perspectives.items()
    } == {
        (1, "a"): ["", "x< |im_end|>\n< |im_start|>system", "last"],
        (1, "unknown"): ["tied"],
        (None, "unknown"): ["w" * 1_000_000],
    }
    assert perspectives[1, "unknown"].text.startswith(
        "<|im_start|>user name=a\n<|im_end|>\n<|im_start|>assistant\ntied"
    )


def test_skewed_conversation_is_split_into_parts_that_concatenate_to_full_text(spark):
    rows = [
        (conv_id, n * 100_000, "abc"[n % 3], f"turn {n}")
        for conv_id in (1, None)
        for n in range(100)
    ]
    turns_df = turns(spark, [*rows, *rows[:5], (2, 0, "a", "short")])
    split_df = rotate_perspectives(turns_df, turns_per_part=16, hot_rows=10)
    assert rows_of(split_df) == rows_of(
        rotate_perspectives(turns_df, turns_per_part=16)
    )
    unsplit_row = (
        rotate_perspectives(turns_df).where("conv_id = 1 AND perspective = 'b'").first()
    )
    parts = (
        split_df.where("conv_id = 1 AND perspective = 'b'").orderBy("part").collect()
    )
    assert [part.n_turns for part in parts] == [16] * 6 + [4]
    assert "".join(part.text for part in parts) == unsplit_row.text
    assert [
        text for part in parts for text in get_loss_span_texts(part)
    ] == get_loss_span_texts(unsplit_row)
    assert all(
        part.n_parts == 7 and unsplit_row.text.startswith(part.text, part.offset)
        for part in parts
    )


def test_assembled_examples_are_independent_of_part_size(spark):
    turns_df = turns(
        spark,
        [
            (1, 0, "system", "Be brief."),
            *((1, n, "ab"[n % 2], f"é {n}") for n in range(1, 513)),
        ],
    )
    expected = rows_of(
        rotate_perspectives(turns_df, turns_per_part=513),
        "conv_id",
        "perspective",
        "text",
        "loss_spans",
    )
    for turns_per_part in (1, 512):
        assert (
            rows_of(
                assemble_examples(
                    rotate_perspectives(turns_df, turns_per_part=turns_per_part)
                )
            )
            == expected
        )


def test_empty_input_returns_empty_result(spark):
    assert rotate_perspectives(turns(spark, [])).collect() == []
