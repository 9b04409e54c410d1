"""Helpers for text UDFs and for adding columns without colliding with input column names."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

INPUT_ROW = "input_row"

TEXT_BATCH_BYTES = 4 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_udf(func: Callable, result_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF for text, setting the session's batch byte limit if it is unset.

    Spark's default batch holds tens of megabytes of text, which is copied several times off-heap.
    Smaller batches are just as fast and don't affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)
    return F.arrow_udf(func, from_arrow_type(result_type))


def map_texts(
    text: Column | str,
    func: Callable[[str], Any],
    result_type: pa.DataType,
    prefilter: str | None = None,
) -> Column:
    """Apply ``func`` to each full text in an Arrow UDF that decodes one text at a time.

    ``prefilter`` is an RE2 pattern; texts that don't contain a match get the result of
    ``func("")``. Arrow evaluates it on the whole batch, so most texts skip the Python call.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        matches = (
            pc.match_substring_regex(texts, prefilter).to_pylist()
            if prefilter
            else repeat(True)
        )
        empty_result = func("")
        results = [
            func(value.as_py()) if is_match else empty_result
            for value, is_match in zip(texts, matches)
        ]
        return pa.array(results, result_type)

    return text_udf(compute_batch, result_type)(sanitize_text(text))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into an ``INPUT_ROW`` struct and add ``columns`` without name collisions."""
    return df.select(
        F.struct("*").alias(INPUT_ROW), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    input_cols = (
        name
        for name in packed_df.schema[INPUT_ROW].dataType.names
        if name.lower() not in replaced_cols
    )
    return packed_df.select(
        *(F.col(INPUT_ROW)[name].alias(name) for name in input_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it once even if filters use them."""
    expanded_df = df.select(F.struct("*").alias(INPUT_ROW), F.inline(F.array(struct)))
    return unpack_rows(expanded_df, *expanded_df.columns[1:])
