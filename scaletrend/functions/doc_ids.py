"""Document ids: ``yyyy-MM-dd`` for a day's group reading and ``yyyy-MM-dd_n`` for appended readings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substr, substring

from scaletrend.functions.dates import parse_iso_date


def date_doc_id(day: Column) -> Column:
    return day.cast("string")


def numbered_doc_id(day: Column, sequence_number: Column) -> Column:
    return concat(date_doc_id(day), lit("_"), sequence_number.cast("string"))


def parse_doc_id_date(doc_id: Column) -> Column:
    """Parse an id's date prefix, returning null if invalid. A corrected row's date may differ from this prefix."""
    return parse_iso_date(substring(doc_id, 1, 10))


def is_doc_id_for_date(doc_id: Column, day: Column) -> Column:
    """Check whether an id is the plain or numbered document id for ``day``."""
    suffix = substr(doc_id, length(date_doc_id(day)) + 1)
    return doc_id.startswith(date_doc_id(day)) & suffix.rlike(r"\A(_[0-9]+)?\z")
