"""Strict JSON parsing on top of ``from_json``, which on its own accepts many kinds of malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` as a struct, returning null unless the entire text is one JSON object that matches ``schema``.

    ``from_json`` ignores anything after the first value, so the text is parsed inside an array, between two sentinels
    that contain its hash. The input cannot forge them, and anything other than a single value either displaces a
    sentinel or makes the array malformed. Fields declared ``string`` or ``variant`` accept any value. For duplicate
    keys, the last value is used.
    """
    envelope_schema = (
        f"enclosed array<{schema.removesuffix('>')}, _seal: string>>, damage string"
    )

    def parse(digest: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
        envelope = concat(
            lit('{"enclosed":['),
            sentinel,
            lit(","),
            text,
            lit(","),
            sentinel,
            lit("]}"),
        )

        def extract_payload(parsed: Column) -> Column:
            first, payload, last = (
                get(parsed["enclosed"], index) for index in range(3)
            )
            is_valid = (
                parsed["damage"].isNull()
                & (first["_seal"] == digest)
                & (last["_seal"] == digest)
            )
            return when(is_valid, payload.dropFields("_seal"))

        return transform(
            array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
            extract_payload,
        )[0]

    return transform(array(md5(text)), parse)[0]


def json_number_or_null(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Numeric strings, booleans and all other types return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap a parse expression in a single-row generator so Catalyst does not re-evaluate it in downstream filters."""
    return explode(array(expr))
