"""Strict, typed parsing and serialization of JSON payloads.

Each payload is parsed once in the JVM, and only for the requested fields. A field with a type
mismatch becomes null without affecting the other fields.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from hertzline.functions.columns import ColumnOrName, column, with_columns_once
from hertzline.functions.numbers import finite
from hertzline.functions.times import iso_time

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_STRING_TOKEN = r'"([^"\\]*(?:\\.[^"\\]*)*+)"'


class JsonField(NamedTuple):
    """A top-level JSON field: its name, the type it is parsed as, and a post-parse conversion."""

    name: str
    parsed_as: str
    convert: Callable[[Column], Column] = column


def text_field(name: str, convert: Callable[[Column], Column] = column) -> JsonField:
    """Define a string field. Non-string values are read as compact JSON text."""
    return JsonField(name, "string", convert)


def time_field(name: str) -> JsonField:
    """Define an ISO 8601 timestamp field. Unparseable values become null."""
    return text_field(name, iso_time)


def number_field(name: str) -> JsonField:
    """Define a finite numeric field. Other values, including quoted numbers, become null."""
    return JsonField(name, "double", finite)


def fields_from_schema(schema: StructType) -> dict[str, JsonField]:
    """Map a message schema's doubles to number fields and its strings to text fields."""
    factories = {DoubleType(): number_field, StringType(): text_field}
    return {field.name: factories[field.dataType](field.name) for field in schema}


def variant_field(name: str, convert: Callable[[Column], Column]) -> JsonField:
    """Define a variant field, for conversions that depend on the value's type."""
    return JsonField(name, "variant", convert)


def as_int32(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer that fits in 32 bits; null otherwise."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def _with_parsed_object(
    df: DataFrame, json_col: str, object_type: str, name: str
) -> DataFrame:
    """Parse a string into a struct or map column; null unless it is exactly one JSON object.

    The JSON parser stops after the first value, so the payload is wrapped in an array to force it
    to consume trailing content. It also flags both syntax errors and type mismatches as corrupt
    records. Only the few flagged records are parsed again, to check their syntax alone.
    """
    wrapped = F.concat(F.lit('{"items":['), json_col, F.lit('],"read_to_end":true}'))

    def parse_as(item_type: str) -> Column:
        schema = f"items array<{item_type}>, read_to_end boolean, complaint string"
        return F.from_json(wrapped, schema, _READ_OPTIONS)

    parsed = F.col(name)
    valid = parsed["complaint"].isNull() | parse_as("struct<>")["complaint"].isNull()
    complete = parsed["read_to_end"] & (F.size(parsed["items"]) == 1)
    obj = F.when(
        complete,
        F.when(valid & _is_single_json_value(json_col), F.get(parsed["items"], 0)),
    )
    return df.withColumn(name, parse_as(object_type)).withColumn(name, obj)


def _is_single_json_value(json_col: str) -> Column:
    """Check that a payload is one array element, not an injection that closes the wrapper array.

    Only a payload with a closing bracket can break out. It is reparsed in a top-level array, which
    cannot be reopened, followed by its own hash as a sentinel that it cannot contain.
    """
    digest = F.sha2(json_col, 256)
    wrapped = F.concat(F.lit("["), json_col, F.lit(',"'), digest, F.lit('"]'))
    second_element = F.get(F.from_json(wrapped, "array<string>", _READ_OPTIONS), 1)
    return ~F.col(json_col).contains("]") | (second_element == digest)


def parse_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add ``is_object`` and one column per field. All fields are null for non-object payloads."""
    field_types = {field.name: field.parsed_as for field in fields.values()}
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    parsed = F.col("_object")
    values = {
        alias: field.convert(parsed[field.name]) for alias, field in fields.items()
    }
    df = _with_parsed_object(df, json_col, f"struct<{fields_ddl}>", "_object")
    return with_columns_once(df, {"is_object": parsed.isNotNull(), **values}).drop(
        "_object"
    )


def explode_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into a row per top-level key, with ``field_name`` and ``json_type``.

    The types are string, number, boolean, null, array and object. For duplicate keys, the last
    value is used.
    """
    # Prefix every string with a marker, since "50" and 50 are identical when parsed as strings.
    marked_df = df.withColumn(
        json_col, F.regexp_replace(json_col, _STRING_TOKEN, '"s$1"')
    )
    parsed_df = _with_parsed_object(
        marked_df, json_col, "map<string, string>", "_members"
    )
    keys = F.map_keys("_members")
    # Only search for later occurrences of a key in the rare objects that have duplicate keys.
    keys_to_check = F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    parsed_df = with_columns_once(
        parsed_df, {"_members": F.col("_members"), "_repeating": keys_to_check}
    )

    later_keys = F.slice("_repeating", F.col("_place") + 2, F.size("_repeating"))
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    passthrough_cols = [name for name in df.columns if name != json_col]
    unmarked_key = F.substr("_name", F.lit(2))
    return (
        parsed_df.select(
            "*", F.posexplode("_members").alias("_place", "_name", "_value")
        )
        .filter(
            F.col("_repeating").isNull() | ~F.array_contains(later_keys, F.col("_name"))
        )
        .select(
            *passthrough_cols,
            unmarked_key.alias("field_name"),
            json_type.alias("json_type"),
        )
    )


def encode(*fields: ColumnOrName, keep_nulls: bool = True) -> Column:
    """Serialize the columns as a JSON object, with UTC timestamps at microsecond precision."""
    options = {**_WRITE_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*fields), options)


def merge_json_objects(*objects: Column) -> Column:
    """Merge compact JSON objects by concatenating their members, without parsing them."""
    members = (
        F.nullif(obj.substr(F.lit(2), F.length(obj) - 2), F.lit("")) for obj in objects
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
