"""Validate variant values against a JSON Schema using column expressions."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Maps each JSON type to a regex matching the start of its ``schema_of_variant`` type name.
_SPARK_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "null": "VOID",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """An array with one text such as ``$.city: required`` for each rule that a value breaks.

    An absent value breaks none. A keyword that is not supported is a ValueError, so that no rule
    is passed over in silence.
    """
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    messages = (
        when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _keyword_violations(value, schema)
    )
    violation_arrays = [array(*messages), *_nested_violations(value, schema, path)]
    string_arrays = (
        violations.cast("array<string>") for violations in violation_arrays
    )
    return array_distinct(array_compact(flatten(array_compact(array(*string_arrays)))))


def has_type(value: Column, type_name: str) -> Column:
    """Check whether a variant has the given JSON Schema type. Any whole number is an integer."""
    if type_name == "integer":
        return has_type(value, "number") & (_try_cast_variant(value, "double") % 1 == 0)
    return schema_of_variant(value).rlike(rf"\A({_SPARK_TYPES[type_name]})")


def _keyword_violations(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    numeric_value = when(has_type(value, "number"), _try_cast_variant(value, "double"))
    string_value = when(has_type(value, "string"), _try_cast_variant(value, "string"))
    for keyword, constraint in schema.items():
        match keyword:
            case "type":
                type_names = [constraint] if isinstance(constraint, str) else constraint
                yield keyword, ~array_max(
                    array(*(has_type(value, name) for name in type_names))
                )
            case "enum":
                choices = (
                    to_json(parse_json(lit(json.dumps(choice))))
                    for choice in constraint
                )
                yield keyword, ~to_json(value).isin(*choices)
            case "minimum":
                yield keyword, numeric_value < constraint
            case "maximum":
                yield keyword, numeric_value > constraint
            case "minLength":
                yield keyword, length(string_value) < constraint
            case "maxLength":
                yield keyword, length(string_value) > constraint
            case "pattern":
                yield keyword, ~string_value.rlike(constraint)


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    fields = _try_cast_variant(value, "map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield array(when(~map_contains_key(fields, name), f"{path}.{name}: required"))
    for name, subschema in properties.items():
        yield find_violations(
            try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
        )

    additional_fields = map_filter(fields, lambda name, _: ~name.isin(*properties))
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        yield array(when(size(additional_fields) > 0, f"{path}: additionalProperties"))
    elif additional_schema is not True:
        yield _element_violations(
            map_values(additional_fields), additional_schema, f"{path}.*"
        )
    if "items" in schema:
        yield _element_violations(
            _try_cast_variant(value, "array<variant>"), schema["items"], f"{path}[]"
        )


def _element_violations(values: Column, schema: Mapping, path: str) -> Column:
    return flatten(
        transform(values, lambda value: find_violations(value, schema, path))
    )


def _try_cast_variant(value: Column, target_type: str) -> Column:
    return try_variant_get(value, "$", target_type)
