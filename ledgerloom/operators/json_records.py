"""Strict JSON decoding against a declared schema.

``from_json`` alone is too permissive for monetary data: it rounds decimals, coerces between
numbers and strings, and ignores trailing content after the first value. Its typed result is
therefore used only when none of these can have occurred, which covers nearly all records. The
rest are reparsed by the same parser with every value preserved as raw text, then validated field
by field. Everything runs in the JVM.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from ledgerloom.functions.columns import quoted

# Field name for the JSON wrapper around each record. Randomized so that input cannot spoof it.
_SENTINEL = f"mark_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                        'columnNameOfCorruptRecord', 'error')"""

# Patterns for JSON strings (after the opening quote) and JSON numbers.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}(?=\s*+:))*+")({_STRING_REST})'
_NEXT_NUMBER = rf'\G((?:[^-"\d]++|"{_STRING_REST})*+)({_NUMBER})(?!\s*+:)'
_STRING_TAG = "s"


def decode_json(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Decode a JSON string column, adding a ``fields`` struct and an ``all_fit`` flag.

    ``fields`` is null unless the input is exactly one JSON object. Unknown fields are ignored, and
    duplicate keys take the last value. Fields that are missing, null or cannot be cast losslessly
    become null; ``all_fit`` is false if a number, string or boolean fails that cast. Declare a
    field as variant to accept any of these three types unchanged.
    """
    json_col = quoted(column)
    field_names = [quoted(name) for name in schema.names]
    typed_fields = ", ".join(
        f"quick.{_SENTINEL}[0].{name} AS {name}" for name in field_names
    )
    decode_expr = _chain_transforms(
        _parse_with_sentinel(json_col, _field_list(schema)),
        f"""quick -> IF({_is_complete_value("quick")} AND NOT {_needs_strict_parse(json_col, schema)},
                        (struct({typed_fields}) AS fields, true AS all_fit),
                        {_parse_strict(json_col, schema)}[0])""",
    )
    return df.select("*", F.expr(f"inline({decode_expr})"))


def prepare_json_value(df: DataFrame, column: str) -> Column:
    """Prepare a column for ``to_json``, which would otherwise serialize a decimal zero as 0E-8."""
    is_decimal = isinstance(df.schema[column].dataType, DecimalType)
    return col(column).cast("variant") if is_decimal else col(column)


def _chain_transforms(expr: str, *steps: str) -> str:
    """Chain SQL ``transform`` calls over a one-element array so each input is evaluated once."""
    result = f"array({expr})"
    for step in steps:
        result = f"transform({result}, {step})"
    return result


def _parse_with_sentinel(json_expr: str, fields_ddl: str) -> str:
    """Build SQL that parses the input wrapped in an array ending with a sentinel object."""
    wrapped = (
        f"""concat('{{"{_SENTINEL}":[', {json_expr}, ',{{"{_SENTINEL}":true}}]}}')"""
    )
    wrapper_schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, error string"
    )
    return (
        f"from_json({wrapped}, {_sql_literal(wrapper_schema)}, {_STRICT_JSON_OPTIONS})"
    )


def _is_complete_value(parsed: str) -> str:
    """Build SQL that checks the sentinel is second, meaning the input was one complete value."""
    first, second = (f"get({parsed}.{_SENTINEL}, {index})" for index in (0, 1))
    return f"({parsed}.error IS NULL AND {first} IS NOT NULL AND {second}.{_SENTINEL} IS TRUE)"


def _needs_strict_parse(json_expr: str, schema: StructType) -> str:
    """Build SQL that flags every record ``from_json`` would coerce, allowing false positives."""
    fields_by_pattern = defaultdict(list)
    for name, data_type in _leaf_fields(schema):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            return "true"
        if isinstance(data_type, StringType):
            fields_by_pattern['[^"n]'].append(f'(?<="{name}":)')
        elif isinstance(data_type, VariantType):
            fields_by_pattern[r"[\[{]"].append(f'(?<="{name}":)')
        elif isinstance(data_type, DecimalType):
            string_or_inexact = (
                rf'"|[-\d]++(?:\.\d{{{data_type.scale + 1}}}|[.\d]*+[eE])'
            )
            fields_by_pattern[string_or_inexact].append(f'(?<="{name}":)')
    # Matching the colon with a lookbehind for the field name is fastest. It misses names that are
    # followed by whitespace or contain Unicode escapes, so those also trigger strict parsing.
    patterns = [r"(?<=\s:)"]
    patterns += [
        rf"(?:{'|'.join(names)})\s*+(?:{value})"
        for value, names in fields_by_pattern.items()
    ]
    return rf"({json_expr} RLIKE r':(?:{'|'.join(patterns)})' OR contains({json_expr}, r'\u00'))"


def _leaf_fields(data_type: DataType, name: str = "") -> Iterator[tuple[str, DataType]]:
    """Recursively yield each leaf field's name and type. Scalar array elements have an empty name."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_fields(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _leaf_fields(data_type.elementType)
    else:
        yield name, data_type


def _parse_strict(json_expr: str, schema: StructType) -> str:
    """Build SQL that parses with strings tagged and numbers quoted to preserve type and precision."""
    tagged = (
        f"regexp_replace({json_expr}, r'{_NEXT_STRING_VALUE}', '$1{_STRING_TAG}$2')"
    )
    with_quoted_numbers = f"""regexp_replace({tagged}, r'{_NEXT_NUMBER}', '$1"$2"')"""
    return _chain_transforms(
        _parse_with_sentinel(with_quoted_numbers, _field_list(schema, as_text=True)),
        f"parsed -> IF({_is_complete_value('parsed')}, parsed.{_SENTINEL}[0], NULL)",
        f"object -> {_parse_nested_fields('object', schema)}",
        f"sent -> named_struct('sent', sent, 'typed', {_cast_leaves('sent', schema)})",
        f"pair -> (pair.typed AS fields, {_is_lossless_cast('pair.sent', 'pair.typed', schema)} AS all_fit)",
    )


def _parse_nested_fields(parsed: str, schema: StructType) -> str:
    fields = (
        f"{_parse_nested_value(f'{parsed}.{quoted(f.name)}', f.dataType)} AS {quoted(f.name)}"
        for f in schema
    )
    return f"CASE WHEN {parsed} IS NOT NULL THEN struct({', '.join(fields)}) END"


def _parse_nested_value(json_expr: str, data_type: DataType) -> str:
    """Build SQL that parses a field down to its leaf values, or null on a structure mismatch."""
    if isinstance(data_type, StructType):
        schema_literal = _sql_literal(f"struct<{_field_list(data_type, as_text=True)}>")
        parsed = f"IF(startswith({json_expr}, '{{'), from_json({json_expr}, {schema_literal}), NULL)"
        return (
            _chain_transforms(
                parsed, f"object -> {_parse_nested_fields('object', data_type)}"
            )
            + "[0]"
        )
    if isinstance(data_type, ArrayType):
        parsed = f"IF(startswith({json_expr}, '['), from_json({json_expr}, 'array<string>'), NULL)"
        return f"transform({parsed}, element -> {_parse_nested_value('element', data_type.elementType)})"
    return json_expr


def _cast_leaves(raw: str, data_type: DataType) -> str:
    """Build SQL that casts ``raw`` to ``data_type``, setting incompatible leaf values to null."""
    if isinstance(data_type, StructType):
        fields = (
            f"{_cast_leaves(f'{raw}.{quoted(f.name)}', f.dataType)} AS {quoted(f.name)}"
            for f in data_type
        )
        return f"CASE WHEN {raw} IS NOT NULL THEN struct({', '.join(fields)}) END"
    if isinstance(data_type, ArrayType):
        return f"transform({raw}, element -> {_cast_leaves('element', data_type.elementType)})"

    string_expr = f"IF(startswith({raw}, '{_STRING_TAG}'), substr({raw}, 2), NULL)"
    cast_expr = f"try_cast({raw} AS {data_type.simpleString()})"
    is_number = f"{raw} RLIKE '^[-0-9]'"
    if isinstance(data_type, StringType):
        return string_expr
    if isinstance(data_type, VariantType):
        return f"IF({raw} RLIKE '^[-0-9tf]', try_parse_json({raw}), CAST({string_expr} AS VARIANT))"
    if isinstance(data_type, BooleanType):
        return f"IF({raw} IN ('true', 'false'), {cast_expr}, NULL)"
    if isinstance(data_type, IntegralType):
        return f"IF({raw} RLIKE '^-?[0-9]+$', {cast_expr}, NULL)"
    if isinstance(data_type, DoubleType):
        return f"IF({is_number}, {cast_expr}, NULL)"
    if isinstance(data_type, DecimalType):
        return f"""CASE WHEN {raw} RLIKE '^-?[0.]+([eE]|$)' THEN CAST(0 AS {_type_name(data_type)})
                        WHEN {is_number} AND {_decimal_places(raw)} BETWEEN -38 AND {data_type.scale}
                        THEN {cast_expr} END"""
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def _decimal_places(number: str) -> str:
    """Build SQL for a number's effective scale: the decimal place of its last non-zero digit."""
    fraction_length = f"length(regexp_extract({number}, '[.]([0-9]+)'))"
    digits = f"regexp_replace({number}, '[.]|[eE].*', '')"
    trailing_zeros = f"(length({digits}) - length(trim(TRAILING '0' FROM {digits})))"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)') AS DOUBLE), 0)"
    return f"({fraction_length} - {trailing_zeros} - {exponent})"


def _is_lossless_cast(raw: str, typed: str, data_type: DataType) -> str:
    """Build SQL that is true if every non-null leaf value in ``raw`` was cast successfully."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _is_lossless_cast(
                f"{raw}.{quoted(f.name)}", f"{typed}.{quoted(f.name)}", f.dataType
            )
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_check = f"(before, after) -> {_is_lossless_cast('before', 'after', data_type.elementType)}"
        return f"array_contains(zip_with({raw}, {typed}, {element_check}), false) IS NOT TRUE"
    return f"({typed} IS NOT NULL OR {raw} IS NULL)"


def _field_list(schema: StructType, as_text: bool = False) -> str:
    """Format a struct's fields as DDL, optionally typing them all as strings."""
    return ", ".join(
        f"{quoted(f.name)}: {'string' if as_text else _type_name(f.dataType)}"
        for f in schema
    )


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{_field_list(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_type_name(data_type.elementType)}>"
    return data_type.simpleString()


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
