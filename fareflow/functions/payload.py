"""Decoding and parsing of ride message payloads.

A payload is UTF-8 JSON holding one object with the eight ride fields. Bytes
that are not valid UTF-8 become U+FFFD. A field whose JSON type does not fit
its declared type (a quoted fare, a text ride id) is NULL on its own; a payload
that is not a readable JSON object gives NULL in every field. Quoted or bare
``NaN``/``Infinity`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.schema import PAYLOAD_SCHEMA

# ISO-8601 date-time with a mandatory zone (``Z`` or ``+hh:mm``); seconds and their fraction are optional.
ISO_ZONED_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"

# Fields that a producer must send as JSON text.
TEXT_ONLY = ("city", "status")

JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def decode_utf8(value: Column) -> Column:
    """Binary payload to text, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _in_array(text: Column) -> Column:
    """The text as an array's only element, which nothing may follow; text that itself closes the array is refused."""
    return F.when(F.rtrim(F.translate(text, "\t\r\n", "   ")).endswith("}"), F.concat(F.lit("["), text, F.lit("]")))


def parse_payload(text: Column, schema=PAYLOAD_SCHEMA) -> Column:
    """Parse payload text into the declared eight-field struct (or a wider ``schema``).

    ``from_json`` alone reads a number or object into a text field as its JSON text, and ignores
    what follows the object. So text-only fields are read as variants, which know their
    type, and the object as an array's only element. The text is parsed once.
    """
    fields = [T.StructField(f.name, T.VariantType() if f.name in TEXT_ONLY else f.dataType) for f in schema.fields]
    parsed = F.from_json(_in_array(text), T.ArrayType(T.StructType(fields)), JSON_OPTIONS)

    def typed(ride: Column) -> Column:
        values = []
        for field in schema.fields:
            value = ride[field.name]
            if field.name in TEXT_ONLY:
                value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
            values.append(value.alias(field.name))
        return F.struct(*values)

    return F.get(F.transform(F.array(parsed), lambda found: typed(F.when(F.size(found) == 1, F.get(found, F.lit(0))))), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the text is one readable JSON object (any keys, even none) and nothing else."""
    return F.json_object_keys(text).isNotNull() & F.coalesce(F.json_array_length(_in_array(text)) == 1, F.lit(False))


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with a zone to a UTC timestamp; anything else is NULL. A zone may be whole hours (``+05``)."""
    whole_hours = F.substring(text, -3, 1).isin("+", "-")
    return F.try_to_timestamp(F.when(whole_hours, F.concat(text, F.lit(":00"))).otherwise(text), F.lit(ISO_ZONED_PATTERN))


def trip_duration(pickup: Column, dropoff: Column) -> Column:
    """Whole epoch seconds of dropoff minus those of pickup, as a double.

    Each end is truncated to whole seconds before subtracting, so 0.9 s to
    1.1 s gives 1. NULL if either end is NULL; negative when they are swapped.
    """
    return (F.unix_seconds(dropoff) - F.unix_seconds(pickup)).cast("double")
