"""Utilities for text spans: a ``kind``, a ``start`` and an exclusive ``end`` in code points."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list_type(*flags: str) -> pa.DataType:
    """Return the Arrow type for a list of spans, with an extra boolean field for each flag."""
    base_fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    return pa.list_(pa.struct(base_fields + [(flag, pa.bool_()) for flag in flags]))


def redact(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def summary(base_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return an ``n_<kind>`` count per kind and ``base_sha256``, a hash of the formatted spans."""

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*(count_kind(kind).alias(f"n_{kind}") for kind in kinds), digest]
