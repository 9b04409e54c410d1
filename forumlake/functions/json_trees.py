"""Utilities for flattening trees stored as JSON strings."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_POSITION_FIELDS = [
    ("node_path", pa.string()),
    ("parent_path", pa.string()),
    ("node_level", pa.int32()),
    ("child_count", pa.int32()),
]

_NUMBER_TYPES = (int, float)
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}

# Field type -> (Arrow type, JSON value converter). Mistyped or out-of-range values become null.
_FIELD_CONVERTERS = {
    str: (
        pa.string(),
        lambda v: v.encode(errors="replace") if type(v) is str else None,
    ),
    float: (
        pa.float64(),
        lambda v: float(v) if type(v) in _NUMBER_TYPES and abs(v) < 1e308 else None,
    ),
    int: (
        pa.int64(),
        lambda v: int(v) if type(v) in _NUMBER_TYPES and abs(v) < 2**63 else None,
    ),
}


class NodeField(NamedTuple):
    """Maps a node's JSON ``key`` to the output field ``name``, as ``str``, ``int`` or ``float``."""

    key: str
    name: str
    kind: type


def parse_tree_nodes(
    document: Column,
    root_key: str,
    children_key: str,
    fields: Sequence[NodeField],
    where: tuple[str, Collection[str]] | None = None,
) -> Column:
    """Flatten a document into an array of nodes; null if it has none or isn't a valid JSON array.

    Each element of the document has a root object under ``root_key``, and each node lists its
    children under ``children_key``. Each output node is a struct of ``node_path`` (dot-separated
    zero-based indices), ``parent_path``, ``node_level``, ``child_count`` and the given ``fields``.
    ``where`` is an optional ``(key, allowed_values)`` filter on the returned nodes.

    Implemented as an Arrow UDF to support any depth: Spark's JSON functions would re-encode every
    subtree at each level and are limited to 500 levels.
    """
    converters = [(field.key, _FIELD_CONVERTERS[field.kind][1]) for field in fields]
    value_fields = [(field.name, _FIELD_CONVERTERS[field.kind][0]) for field in fields]
    result_type = pa.list_(pa.struct(_NODE_POSITION_FIELDS + value_fields))
    filter_key, allowed_values = (where[0], tuple(where[1])) if where else (None, ())

    def parse_roots(text: str | None) -> list[tuple]:
        try:
            elements = decode_json(text or "")
        except ValueError:
            return []
        return [
            (str(index), None, 0, element[root_key])
            for index, element in enumerate(elements if type(elements) is list else ())
            if type(element) is dict and type(element.get(root_key)) is dict
        ]

    def flatten_document(text: str | None) -> list[tuple] | None:
        stack, nodes = parse_roots(text), []
        if not stack:
            return None
        while stack:
            path, parent_path, level, node = stack.pop()
            children = (
                node[children_key] if type(node.get(children_key)) is list else ()
            )
            if filter_key is None or node.get(filter_key) in allowed_values:
                values = [convert(node.get(key)) for key, convert in converters]
                nodes.append((path, parent_path, level, len(children), *values))
            for index, child in enumerate(children):
                if type(child) is dict:
                    stack.append((f"{path}.{index}", path, level + 1, child))
        return nodes

    def flatten(documents: pa.Array) -> pa.Array:
        return pa.array(
            [flatten_document(text) for text in documents.to_pylist()], result_type
        )

    return F.arrow_udf(flatten, from_arrow_type(result_type))(document)


def decode_json(text: str) -> Any:
    """Parse strict JSON of any depth. Invalid input, including ``NaN``, raises ``ValueError``."""
    try:
        return json.loads(text, parse_constant=_raise_unexpected_token)
    except RecursionError:
        return _decode_iteratively(text)


def _raise_unexpected_token(found: str) -> None:
    raise ValueError(f"unexpected {found!r} in JSON")


def _decode_iteratively(text: str) -> Any:
    """Parse JSON with an explicit stack, using the recursive stdlib decoder only for scalars."""
    scalar_decoder, position = (
        json.JSONDecoder(parse_constant=_raise_unexpected_token),
        _WHITESPACE.match(text).end(),
    )

    def accept(symbol: str) -> bool:
        nonlocal position
        if found := text.startswith(symbol, position):
            position = _WHITESPACE.match(text, position + 1).end()
        return found

    def start_value() -> Any:
        nonlocal position
        if accept("["):
            return []
        if accept("{"):
            return {}
        value, end = scalar_decoder.raw_decode(text, position)
        position = _WHITESPACE.match(text, end).end()
        return value

    document = start_value()
    stack = [document] if type(document) in _CLOSING_BRACKETS else []
    while stack:
        container = stack[-1]
        if accept(_CLOSING_BRACKETS[type(container)]):
            stack.pop()
            continue
        if container and not accept(","):
            break
        if type(container) is list:
            container.append(member := start_value())
        elif type(key := start_value()) is str and accept(":"):
            container[key] = member = start_value()
        else:
            break
        if type(member) in _CLOSING_BRACKETS:
            stack.append(member)
    if stack or position < len(text):
        _raise_unexpected_token(text[position : position + 1])
    return document
