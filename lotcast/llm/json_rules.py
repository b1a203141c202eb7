"""JSON canonicalization, and validation for the subset of JSON Schema used in tool definitions."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to (applicable JSON type, measurement function, comparison that must hold).
_BOUND_CONSTRAINTS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_VALIDATION_KEYWORDS = {
    *_BOUND_CONSTRAINTS,
    *"type enum const pattern items required properties additionalProperties anyOf".split(),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def canonical(value: Any) -> str:
    """Serialize ``value`` as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse(text: str) -> Any:
    """Parse strict JSON, normalizing 1.0 to 1. Raise ValueError if the result cannot be serialized as UTF-8."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def iter_schema_violations(
    value: Any, schema: dict | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each ``schema`` violation in ``value`` as ``path: keyword``. Unknown keywords are reported, not skipped."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: unsupported {keyword}"
        for keyword in sorted(
            schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS
        )
    )
    type_names = schema.get("type", _TYPES)
    if not any(
        type(value) in _TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    ):
        yield f"{path}: type"
        return
    for keyword, allowed_values in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(canonical, allowed_values):
            yield f"{path}: {keyword}"
    for keyword, (name, measure, compare) in _BOUND_CONSTRAINTS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[name]
            and not compare(measure(value), schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path}: anyOf"

    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}: pattern"
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_schema_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )
