"""Test the shuffle cost of classifying a batch in which the sync marker is updated after every fetch."""

from pyspark.sql.functions import col, date_add, expr, lit

from scaletrend.functions.dates import start_of_day
from scaletrend.operators.markers import classify_feed_items
from tests.builders import CLOCK, day, to_sorted_tuples

SUBJECTS, DAYS, FETCHES = 10, 5, 200
NUM_ITEMS = SUBJECTS * DAYS * FETCHES


def test_classification_shuffles_once_and_flags_dates_before_marker_as_late(
    spark, meter
):
    subject_id = (col("id") % SUBJECTS).cast("string").alias("subject_id")
    null_string = lit(None).cast("string")
    date = date_add(lit(day(0)), expr(f"int(id div {SUBJECTS} % {DAYS})"))
    items = spark.range(NUM_ITEMS).select(
        subject_id,
        expr(f"id div {SUBJECTS * DAYS}").alias("fetch_seq"),
        date.alias("date"),
        start_of_day(date).alias("measured_at"),
        lit(80.0).alias("weight"),
        null_string.alias("defect"),
        null_string.alias("body"),
    )
    windows = spark.range(SUBJECTS).select(subject_id, lit(day(0)).alias("start_date"))
    with meter() as usage:
        classified = classify_feed_items(items, windows, CLOCK, fetch_by_fetch=True)
        late_rows = to_sorted_tuples(
            classified.filter("reason = 'late'"), "fetch_seq", "date"
        )
    assert late_rows == sorted(
        [
            (fetch_seq, day(n))
            for fetch_seq in range(1, FETCHES)
            for n in range(DAYS - 1)
        ]
        * SUBJECTS
    )
    assert usage.shuffled < 1.2 * NUM_ITEMS
