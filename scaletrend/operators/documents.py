"""Decode and encode documents from the schemaless store, where each of the three writers uses its own schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    json_object_keys,
    sort_array,
    struct,
    to_json,
    when,
)

from scaletrend.functions.dates import (
    format_iso_timestamp,
    parse_iso_date,
    parse_iso_time,
)
from scaletrend.functions.numbers import finite_or_null
from scaletrend.functions.strict_json import (
    evaluate_once,
    parse_json_object,
    json_number_or_null,
)
from scaletrend.schemas import DOC_KEY, GROUP, MANUAL, SUMMARY

MALFORMED_SHAPE = "(malformed)"

_BODY_SCHEMA = "struct<date: string, weight: variant, bodyFat: variant, scraped_at: string, entryTime: string>"


def decode_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON body into measurement columns, adding a rejection ``reason`` for invalid documents.

    The source is inferred from the write timestamp field: the summary feed sets ``scraped_at``, the entry form sets
    ``entryTime`` and the group feed sets neither.
    """
    body = col("_body")
    parsed_date = parse_iso_date(body["date"])
    source = (
        when(body["scraped_at"].isNotNull(), SUMMARY)
        .when(body["entryTime"].isNotNull(), MANUAL)
        .otherwise(GROUP)
    )
    columns = {
        "date": parsed_date,
        "weight": json_number_or_null(body["weight"]),
        "body_fat": json_number_or_null(body["bodyFat"]),
        "source": source,
        "ingested_at": parse_iso_time(coalesce(body["scraped_at"], body["entryTime"])),
        "reason": when(body.isNull(), "malformed").when(
            parsed_date.isNull(), "bad_date"
        ),
    }
    return _parse_bodies(documents).withColumns(columns).drop("_body")


def encode_documents(measurements: DataFrame) -> DataFrame:
    """Serialize each row in its source's document format, returning ``(subject_id, doc_id, shape, body)``.

    Unknown sources use the group feed's format. Finite numbers round-trip exactly; non-finite ones become null.
    """

    def build_body(**extra_fields: Column) -> Column:
        fields = {
            "date": col("date").cast("string"),
            "weight": finite_or_null(col("weight")),
        }
        fields |= {"bodyFat": finite_or_null(col("body_fat")), **extra_fields}
        document = struct(*(value.alias(name) for name, value in fields.items()))
        return to_json(document, {"ignoreNullFields": "false"})

    source = col("source")
    ingested_at = format_iso_timestamp(col("ingested_at"))
    return measurements.select(
        *DOC_KEY,
        when(source.isin(SUMMARY, MANUAL), source).otherwise(GROUP).alias("shape"),
        when(source == SUMMARY, build_body(scraped_at=ingested_at, source=source))
        .when(source == MANUAL, build_body(entryTime=ingested_at))
        .otherwise(build_body())
        .alias("body"),
    )


def count_document_shapes(documents: DataFrame) -> DataFrame:
    """Count documents, subjects and numeric weights for each distinct set of top-level field names."""
    body = col("_body")
    field_names = array_join(sort_array(array_distinct(json_object_keys("body"))), ",")
    document_shapes = _parse_bodies(documents).select(
        *DOC_KEY,
        when(body.isNull(), MALFORMED_SHAPE).otherwise(field_names).alias("shape"),
        json_number_or_null(body["weight"]).alias("weight"),
    )
    return (
        document_shapes.distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("documents"),
            count_distinct("subject_id").alias("subject_count"),
            count("weight").alias("numeric_weights"),
        )
    )


def _parse_bodies(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "_body", evaluate_once(parse_json_object(col("body"), _BODY_SCHEMA))
    )
