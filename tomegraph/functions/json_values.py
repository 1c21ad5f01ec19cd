"""Strictly typed parsing of schemaless JSON.

Spark's JSON reader coerces numbers and arrays to strings when the schema specifies a string. Reading fields as
variants first preserves their JSON type, so values of the wrong type can be treated as null.

That parser also rejects some valid JSON: oversized values, very long numbers, deep nesting and duplicate keys.
Rejected records fall back to a Python parser, so whether a record counts as a JSON object never depends on its
size or on the requested fields.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tomegraph.functions.columns import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WHITE_SPACE = " \t\r\n"

# The key is random so that input cannot inject JSON that closes or reopens the envelope it is parsed in.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


class JsonReader(NamedTuple):
    """Converters from a variant or a Python value to the Arrow type ``kind``. A JSON type mismatch returns null."""

    kind: pa.DataType
    of_variant: Callable[[Column], Column]
    of_value: Callable[[object], object]


# Strings are the only JSON values that cast to binary, and trying the cast is cheaper than checking the type.
STRING = JsonReader(
    pa.string(),
    lambda value: value.try_cast("binary").cast("string"),
    lambda value: value.encode(errors="replace") if type(value) is str else None,
)

# Accepts only 32-bit integers; "3" and 3.0 are not coerced.
INT = JsonReader(
    pa.int32(),
    lambda value: when(schema_of_variant(value) == "BIGINT", value.try_cast("int")),
    lambda value: value if type(value) is int and -(2**31) <= value < 2**31 else None,
)


def list_of(element_reader: JsonReader) -> JsonReader:
    """Build a JSON array reader that applies ``element_reader`` to each element."""
    return JsonReader(
        pa.list_(element_reader.kind),
        lambda value: transform(
            value.try_cast("array<variant>"),
            lambda item: element_reader.of_variant(item),
        ),
        lambda value: (
            list(map(element_reader.of_value, value)) if type(value) is list else None
        ),
    )


def object_of(
    readers: Mapping[str, JsonReader], keys: Mapping[str, str] | None = None
) -> JsonReader:
    """Build a JSON object reader with one field per reader. ``keys`` maps field names to JSON keys if they differ."""
    fields = [
        (name, (keys or {}).get(name, name), reader) for name, reader in readers.items()
    ]
    variant_schema = _struct_of_variants(dict.fromkeys(key for _, key, _ in fields))

    def convert_struct(record: Column) -> Column:
        values = (
            reader.of_variant(record[key]).alias(name) for name, key, reader in fields
        )
        return when(record.isNotNull(), struct(*values))

    def convert_value(value: object) -> dict | None:
        return (
            {name: reader.of_value(value.get(key)) for name, key, reader in fields}
            if type(value) is dict
            else None
        )

    arrow_type = pa.struct({name: reader.kind for name, reader in readers.items()})
    return JsonReader(
        arrow_type,
        lambda value: let(value.try_cast(variant_schema), convert_struct),
        convert_value,
    )


def string_object_of(*fields: str) -> JsonReader:
    """Build a reader for JSON objects whose ``fields`` are all strings."""
    return object_of(dict.fromkeys(fields, STRING))


def parse_json_objects(
    df: DataFrame, json_col: str, readers: Mapping[str, JsonReader]
) -> DataFrame:
    """Parse the JSON in ``json_col``, adding ``is_object`` and one column per reader.

    ``is_object`` is false, and the other new columns are null, unless the input is exactly one JSON object.
    Fields without a reader are ignored. For duplicate keys, the last value is used.
    """
    # Spark stops parsing after the first value; wrapping the input in an envelope exposes trailing content.
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), json_col, lit(f',{{"{_SENTINEL_KEY}":1}}]}}')
    )
    schema = f"{_SENTINEL_KEY} array<{_struct_of_variants([*readers, _SENTINEL_KEY])}>, error string"
    parsed = from_json(
        envelope, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )

    def unwrap_object(result: Column) -> Column:
        is_single = (
            result["error"].isNull()
            & (size(result[_SENTINEL_KEY]) == 2)
            & get(result[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
        )
        return when(is_single, result[_SENTINEL_KEY][0])

    def cast_fields(record: Column) -> Column:
        fields = (
            reader.of_variant(record[name]).alias(name)
            for name, reader in readers.items()
        )
        return when(record.isNotNull(), struct(lit(True).alias("is_object"), *fields))

    object_reader = object_of(readers)
    arrow_type = pa.struct([pa.field("is_object", pa.bool_()), *object_reader.kind])

    def parse_in_python(texts: pa.Array) -> pa.Array:
        values = (
            None if raw is None else object_reader.of_value(decode_object(raw))
            for raw in texts.to_pylist()
        )
        return pa.array(
            [
                None if value is None else {"is_object": True, **value}
                for value in values
            ],
            arrow_type,
        )

    # The generator blocks predicate pushdown, so each record is parsed once regardless of downstream filters.
    parsed_df = df.withColumn(
        "_read",
        explode(transform(transform(array(parsed), unwrap_object), cast_fields)),
    )
    rejected_json = when(col("_read").isNull(), col(json_col).cast("binary"))
    resolved = coalesce(
        "_read", arrow_udf(parse_in_python, from_arrow_type(arrow_type))(rejected_json)
    )
    resolved_df = parsed_df.withColumn("_found", explode(array(resolved)))
    fields = {name: col("_found")[name] for name in readers}
    return resolved_df.withColumns(
        {"is_object": col("_found").isNotNull(), **fields}
    ).drop("_read", "_found")


def strict_decoder() -> json.JSONDecoder:
    """Build a decoder that rejects NaN and Infinity and accepts numbers of any length."""
    return json.JSONDecoder(
        parse_int=lambda text: int(text) if len(text) < 20 else float(text),
        parse_constant=int,
    )


def decode_object(raw_json: bytes) -> dict | None:
    """Decode a JSON object, or return ``None`` if the input is not one. Exceeding the recursion limit raises."""
    trimmed = raw_json.decode(errors="replace").strip(WHITE_SPACE)
    try:
        return (
            strict_decoder().decode(trimmed)
            if trimmed.startswith("{") and trimmed.endswith("}")
            else None
        )
    except ValueError:
        return None


def _struct_of_variants(fields: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: variant' for name in fields)}>"
