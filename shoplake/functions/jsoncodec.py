"""JSON column functions for the activity stream and the step log.

Decoding parses each value once into Spark's VARIANT type and reads typed fields
from it, so that a field of the wrong JSON type (a number where text is expected,
a fraction where an integer is expected) is told apart from a good one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of an activity message and the JSON type each must have to be valid.
ACTIVITY_FIELDS = (
    ("customer_id", "bigint", "BIGINT"),
    ("product_id", "bigint", "BIGINT"),
    ("activity", "string", "STRING"),
    ("timestamp", "bigint", "BIGINT"),
)


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_closed(text: str | Column) -> Column:
    """The text parsed as a VARIANT array of its value and a hash of the text; ``as_object`` takes the value out.

    Spark's parser stops at the end of the first value and ignores what follows. With the hash
    expected behind the value, text after it (a second record, say) no longer goes unnoticed.
    """
    text = _col(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def as_object(parsed: str | Column, text: str | Column) -> Column:
    """The value of a ``parse_closed`` result when ``text`` is one JSON object and nothing else, else null.

    Only an object can be read as a struct, and a struct without fields copies nothing of it.
    """
    parsed = _col(parsed)
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(_col(text))) & F.try_variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    is_object = F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull()
    return F.when(alone & is_object, F.try_variant_get(parsed, "$[0]", "variant"))


def parse_json_object(text: str | Column) -> Column:
    """The text parsed as a VARIANT when it is one JSON object, else null."""
    return as_object(parse_closed(text), text)


def json_field(obj: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` of a parsed object cast to ``spark_type`` (null when absent or not castable)."""
    return F.try_variant_get(obj, f"$.{name}", spark_type)


def json_field_type(obj: Column, name: str) -> Column:
    """JSON type name of field ``name`` (BIGINT, STRING, DECIMAL(...), ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def decode_activity(parsed: str | Column) -> Column:
    """Decode a parsed activity message (a VARIANT, see ``as_object``) into a struct.

    Fields: ``customer_id``, ``product_id``, ``activity``, ``ts`` (epoch seconds),
    ``corrupt`` (the text is not a JSON object) and ``valid`` (every field present,
    non-null and of its JSON type: integers for ids and time, text for activity).
    """
    obj = _col(parsed)
    valid = obj.isNotNull()
    for name, _, json_type in ACTIVITY_FIELDS:
        valid = valid & F.coalesce(json_field_type(obj, name) == F.lit(json_type), F.lit(False))
    return F.struct(
        *[json_field(obj, name, spark_type).alias("ts" if name == "timestamp" else name)
          for name, spark_type, _ in ACTIVITY_FIELDS],
        obj.isNull().alias("corrupt"),
        valid.alias("valid"),
    )


def encode_json(*columns: str | Column) -> Column:
    """A JSON object of the given columns; null values are written as JSON null."""
    return F.to_json(F.struct(*[_col(c) for c in columns]), {"ignoreNullFields": "false"})
