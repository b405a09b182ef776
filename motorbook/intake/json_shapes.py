"""Infer the schema of undeclared JSON fields from the value types observed at each path.

These functions run on executors and assume well-formed JSON.
"""

import json
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Sentinel path segment for array elements; it can't collide with a field name.
ELEMENT = None

Path = tuple[str | None, ...]

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|\S')
_KINDS = {
    '"': "string",
    "{": "struct",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


class Value(NamedTuple):
    """A parsed JSON value: its type, its minified source text, and its object fields or array elements."""

    kind: str
    text: str
    parts: list[tuple[str | None, "Value"]]


class Shape(NamedTuple):
    """The schema at a JSON path: its type, its stored column name, and the schemas of its children."""

    kind: str
    stored_as: str
    parts: dict[str | None, "Shape"]


def parse(text: str) -> Value:
    """Parse JSON into a `Value` tree, keeping the last value for duplicate keys."""
    tokens, stack = _TOKEN.findall(text), [(0, [])]
    for index, token in enumerate(tokens):
        if token in "{[":
            stack.append((index, []))
        elif token in "}]":
            start, items = stack.pop()
            children = [(ELEMENT, item) for item in items]
            if token == "}":
                children = list(
                    {
                        json.loads(name.text): value
                        for name, value in zip(items[::2], items[1::2])
                    }.items()
                )
            stack[-1][1].append(
                Value(
                    _KINDS[tokens[start]], "".join(tokens[start : index + 1]), children
                )
            )
        elif token not in ",:":
            is_bigint = (
                re.fullmatch(r"-?\d{1,19}", token) and -(2**63) <= int(token) < 2**63
            )
            stack[-1][1].append(
                Value(
                    _KINDS.get(token[0], "bigint" if is_bigint else "double"), token, []
                )
            )
    return stack[0][1][0]


def iter_path_kinds(value: Value, path: Path = ()) -> Iterator[tuple[Path, str]]:
    for key, child in value.parts:
        yield (*path, key), child.kind
        yield from iter_path_kinds(child, (*path, key))


def resolve_common_type(kinds: set[str]) -> str:
    """Return the common type: bigint and double widen to double; any other mix, or only nulls, gives string."""
    kinds = kinds - {"null"}
    return (
        kinds.pop()
        if len(kinds) == 1
        else "double" if kinds == {"bigint", "double"} else "string"
    )


def conform(value: Value, shape: Shape) -> str:
    """Serialize a value as JSON matching the shape's Spark type and stored names, coercing to string where needed."""
    if value.kind == "null" or value.kind == shape.kind == "string":
        return value.text
    if shape.kind == "string":
        return json.dumps(value.text)
    children = [
        (shape.parts[key], child) for key, child in value.parts if key in shape.parts
    ]
    if shape.kind == "struct":
        return (
            "{"
            + ",".join(
                f"{json.dumps(child_shape.stored_as)}:{conform(child, child_shape)}"
                for child_shape, child in children
            )
            + "}"
        )
    return (
        "["
        + ",".join(conform(child, child_shape) for child_shape, child in children)
        + "]"
        if shape.kind == "array"
        else value.text
    )


def iter_scalars(stored_value: object, shape: Shape, path: str) -> Iterator[dict]:
    """Yield each non-null scalar in a stored value, with its path of JSON field names and array indexes."""
    if stored_value is None:
        return
    if shape.kind == "struct":
        for name, child_shape in shape.parts.items():
            yield from iter_scalars(
                stored_value.get(child_shape.stored_as), child_shape, f"{path}.{name}"
            )
    elif shape.kind == "array":
        for index, element in enumerate(stored_value):
            yield from iter_scalars(element, shape.parts[ELEMENT], f"{path}[{index}]")
    else:
        value = float(stored_value) if shape.kind == "double" else stored_value
        yield {"path": path[1:], "data_type": shape.kind, f"{shape.kind}_value": value}


# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
