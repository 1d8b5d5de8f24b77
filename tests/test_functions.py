import json
import math
from datetime import UTC, date, datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from scaletrend import Clock, schemas
from scaletrend.functions import dates, doc_ids, numbers
from scaletrend.operators.documents import decode_documents
from tests.builders import make_df, to_sorted_tuples


def evaluate_expression(spark, expression, values, arrow_type=None):
    """Evaluate ``expression(column)`` for each of ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        pa.table(
            {"position": range(len(values)), "value": pa.array(values, arrow_type)}
        )
    )
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("position", expression(col("value")))
        )
    ]


def test_round_exact_matches_python_for_every_gram_value(spark):
    kilograms = [grams / 1000 for grams in range(30_000, 200_001)]
    assert evaluate_expression(
        spark, lambda kg: numbers.round_exact(kg, 2), kilograms
    ) == [round(kg, 2) for kg in kilograms]


def test_format_fixed_point_omits_thousands_separator_and_preserves_negative_zero(
    spark,
):
    values = [
        0.25,
        0.35,
        0.05,
        0.04,
        -0.04,
        -0.0,
        0.0,
        12345.65,
        99.95,
        1e-12,
        math.nextafter(0.25, 1),
    ]
    assert evaluate_expression(
        spark, lambda value: numbers.format_fixed_point(value, 1), values
    ) == [f"{value:.1f}" for value in values]


def test_sorted_median(spark):
    arrays = [[], [1.0], [1.0, 3.0], [1.0, 2.0, 9.0]]
    assert evaluate_expression(spark, numbers.sorted_median, arrays) == [
        None,
        1.0,
        2.0,
        2.0,
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-2-3",
        "2025-02-03\n",
        "2025-02-03T00:00",
        "0000-01-01",
        "2025",
        None,
    ]
    assert (
        evaluate_expression(spark, dates.parse_iso_date, date_strings)
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_parse_iso_time_assumes_utc(spark):
    time_strings = [
        "2025-03-09T02:30:00.25",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:60",
        "2025-03-09T02:30:00Z",
    ]
    assert (
        evaluate_expression(spark, dates.parse_iso_time, time_strings)
        == [datetime(2025, 3, 9, 2, 30, 0, 250_000, UTC)] + [None] * 3
    )


def test_local_date_handles_daylight_saving_time(spark):
    timestamps = [
        datetime(2025, 11, 2, 4, tzinfo=UTC),
        datetime(2025, 11, 3, 4, 59, tzinfo=UTC),
    ]
    assert (
        evaluate_expression(
            spark, lambda ts: dates.local_date(ts, "America/New_York"), timestamps
        )
        == [date(2025, 11, 2)] * 2
    )


def test_out_of_range_epoch_converts_to_null(spark):
    local_dates = evaluate_expression(
        spark,
        lambda seconds: dates.local_date(dates.epoch_to_timestamp(seconds)),
        [-1, 2**63 - 1, -(2**63)],
    )
    assert local_dates == [date(1969, 12, 31), None, None]


def test_is_doc_id_for_date_allows_only_optional_numeric_suffix(spark):
    suffixes = ["", "_1", "_007", "_", "_1\n", "_١", "x", "_1_2"]
    ids = [f"2025-07-24{suffix}" for suffix in suffixes]
    matches = evaluate_expression(
        spark,
        lambda doc_id: doc_ids.is_doc_id_for_date(doc_id, lit(date(2025, 7, 24))),
        ids,
    )
    assert matches == [True] * 3 + [False] * 5


def test_clock_requires_utc_offset_and_returns_local_date():
    with pytest.raises(ValueError, match="offset"):
        Clock(datetime(2025, 1, 1))
    assert Clock(datetime(2025, 1, 1, 3, tzinfo=UTC), "America/New_York").today == date(
        2024, 12, 31
    )


def decode_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_float_or_none(value):
        return float(value) if type(value) in (int, float) else None

    try:
        document = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return "malformed", None, None
    average = document.get("totalAverage")
    if not isinstance(average, dict) or not to_float_or_none(average.get("weight")):
        return "no_weight", None, None
    return (
        "ok",
        round(average["weight"] / 1000, 2),
        to_float_or_none(average.get("bodyFat")),
    )


def test_body_with_injected_closing_bracket_is_malformed(spark):
    # Synthetic, deliberately corrupted JSON body.
    corrupt_record = {
        "subject_id": "a",
        "doc_id": "x",
        "body": '{"date":"2025-01-01","weight":80}],"x":[1',
    }
    assert to_sorted_tuples(
        decode_documents(make_df(spark, schemas.RAW_DOCUMENTS, [corrupt_record])),
        "reason",
    ) == [("malformed",)]
