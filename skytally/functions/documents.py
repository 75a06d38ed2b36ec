"""Parsing of untrusted JSON: rejects malformed syntax but tolerates individual invalid fields."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
)

from skytally.functions import ColumnOrName
from skytally.functions.clock import parse_iso_timestamp
from skytally.schemas import CODES, Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Marks the end of the payload wrapper. It is generated per process so that a payload cannot forge it.
_SENTINEL = uuid.uuid4().hex

# If a document contains none of these substrings, none of its string values can be parsed as an object.
_QUOTED_OBJECT_HINTS = ('"{', '\\"', "\\u0022", "\\u007")

# Spark coerces any JSON value to a string, so string fields are parsed as variants to preserve their JSON type.
_PARSE_TYPES = {"string": "variant", "timestamp": "string", CODES: "array<bigint>"}


def parse_json_document(text: Column, schema: str, sentinel_template: str) -> Column:
    """Parse `text` with `schema`, returning null unless the entire input is a single well-formed JSON value.

    `sentinel_template` is any JSON matching the schema, with `%s` in place of one string value.
    """
    # Validate inside a lambda rather than with `when` so that the JSON is parsed only once.
    return get(
        F.filter(
            array(_parse_wrapped(text, schema, sentinel_template)), _ends_with_sentinel
        ),
        0,
    )[0]


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is a single JSON value of any type. Never returns null."""
    return exists(
        array(_parse_wrapped(text, "string", "%s")), _ends_with_sentinel
    ).eqNullSafe(True)


def extract_array_elements(
    text: Column, key: str | None = None, parsed_strings: Column | None = None
) -> Column:
    """Return the elements of the JSON array at the top level or under `key` as strings, or null if there is none.

    An element starts with `{` if and only if it is an object. If the array has already been parsed as strings,
    pass it as `parsed_strings` to avoid parsing it again.
    """

    def parse_array(element_type: str) -> Column:
        if key is None:
            return parse_json_document(text, f"array<{element_type}>", "[%s]")
        return parse_json_document(
            text, f"struct<`{key}`: array<{element_type}>>", f'{{"{key}": [%s]}}'
        )[key]

    # Parsing as strings strips the quotes from string elements. If one could then be mistaken for an object,
    # fall back to the slower variant parsing, which preserves them.
    is_ambiguous = reduce(or_, map(text.contains, _QUOTED_OBJECT_HINTS))
    quoted_elements = when(
        is_ambiguous, transform(parse_array("variant"), lambda value: to_json(value))
    )
    return coalesce(
        quoted_elements,
        parse_array("string") if parsed_strings is None else parsed_strings,
    )


def is_object(element: Column) -> Column:
    """Check whether an element from `extract_array_elements` is a JSON object. Never returns null."""
    return coalesce(element.startswith("{"), lit(False))


def parse_json_object(text: ColumnOrName, fields: Iterable[Field]) -> Column:
    """Parse the paths in `fields` from a JSON object into a struct for `extract_field`, ignoring other keys."""
    schema_tree: dict = {}
    for field in fields:
        *parents, leaf = field.path.split(".")
        node = schema_tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = (
            _PARSE_TYPES.get(field.kind, field.kind)
            if field.element is None
            else "array<variant>"
        )
    return from_json(text, _build_struct_ddl(schema_tree), _STRICT_JSON_OPTIONS)


def extract_field(parsed_col: str, field: Field) -> Column:
    """Extract a field from a `parse_json_object` column, returning null if it is missing or has the wrong type."""
    value = col(f"{parsed_col}.{field.path}")
    if field.element is not None:
        element = get(value, field.element)
        value = when(
            ~schema_of_variant(element).isin("STRING", "BOOLEAN"),
            element.try_cast(field.kind),
        )
    elif field.kind == "string":
        value = when(schema_of_variant(value) == "STRING", value.cast("string"))
    elif field.kind == "timestamp":
        value = parse_iso_timestamp(value)
    elif field.kind == CODES:
        value = to_json(value)
    return value.alias(field.name)


def _parse_wrapped(text: Column, schema: str, sentinel_template: str) -> Column:
    """Parse `text` wrapped as `[payload, sentinel]` to detect trailing content, which `from_json` would ignore."""
    suffix = "," + sentinel_template % f'"{_SENTINEL}"' + "]"
    return from_json(
        concat(lit("["), text, lit(suffix)), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )


def _ends_with_sentinel(values: Column) -> Column:
    return (size(values) == 2) & get(values, 1).cast("string").contains(_SENTINEL)


def _build_struct_ddl(schema_tree: dict | str) -> str:
    if isinstance(schema_tree, str):
        return schema_tree
    return (
        "struct<"
        + ", ".join(
            f"`{key}`: {_build_struct_ddl(child)}" for key, child in schema_tree.items()
        )
        + ">"
    )
