"""Helpers for reading loosely typed JSON from VARIANT columns.

Collectors use several aliases for the same field and fill the unused ones with placeholders. A value is
*truthy* unless it is missing, null, "", 0, false, [] or {}. The strings "0" and "false" are truthy.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    schema_of_variant,
    try_variant_get,
    when,
    zip_with,
)

# String representations of the non-string falsy values.
_FALSY_JSON_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")


def get_path_value(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path; null if missing or not castable to ``data_type``. JSON null is a variant value."""
    return try_variant_get(document, f"$.{path}", data_type)


def get_path_values(document: Column, paths: Sequence[str]) -> Column:
    """Extract multiple dotted paths into a struct, using a single pass over the object instead of one per path."""

    def build_schema(paths: Sequence[str]) -> str:
        subpaths_by_key = defaultdict(list)
        for key, _, subpath in (path.partition(".") for path in paths):
            subpaths_by_key[key] += [subpath] if subpath else []
        fields = ", ".join(
            f"{key}: {build_schema(subpaths)}"
            for key, subpaths in subpaths_by_key.items()
        )
        return f"struct<{fields}>" if fields else "variant"

    return document.try_cast(build_schema(paths))


def is_object(value: Column) -> Column:
    return value.try_cast("struct<any_field: int>").isNotNull()


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def first_truthy_text(
    values: Iterable[Column],
    converter: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Return the first truthy value as text: strings unchanged, and other types serialized as JSON.

    If given, ``converter(value, text)`` overrides the text returned for a value.
    """

    def text_if_truthy(value: Column, text: Column) -> Column:
        is_truthy = when(text.isin(*_FALSY_JSON_VALUES), is_string(value)).otherwise(
            text != ""
        )
        return when(is_truthy, converter(value, text) if converter else text)

    candidates = array(*values)
    return get(
        array_compact(
            zip_with(candidates, candidates.try_cast("array<string>"), text_if_truthy)
        ),
        0,
    )


def extract_object_array(document: Column, keys: Sequence[str]) -> Column:
    """Return the objects in a top-level array, or else in the first array under ``keys``, even if it is empty."""
    arrays = (get_path_value(document, key, "array<variant>") for key in keys)
    return F.filter(
        coalesce(document.try_cast("array<variant>"), *arrays, array()), is_object
    )
