"""Conform raw data to table schemas, and load dumps and feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forumlake.functions.text import parse_strict
from forumlake.operators.integrity import require_no_violations, require_unique_keys
from forumlake.session import map_concurrently
from forumlake.sources.dump import CORRUPT_RECORD_COLUMN, read_dump
from forumlake.sources.specs import ColumnSpec, TableSpec
from forumlake.sources.store import QUARANTINE_SUFFIX, Store, TableMetadata


def conform_table(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to the schema of ``spec`` and record each row's validation errors.

    ``faults`` is a sorted, comma-separated list of ``type:<column>`` (the cast failed and the value
    became null), ``null:<column>`` and ``length:<column>``; ``is_valid`` is true when it is
    empty. The original value of each cast column is preserved as ``raw_<column>``.
    """
    missing_columns = [
        column for column in spec.columns if column.name not in df.columns
    ]
    df = df.withColumns(
        {c.name: F.lit(c.default).cast(c.data_type) for c in missing_columns}
    )
    cast_columns: dict[str, Column] = {}
    checks: dict[str, Column] = {}
    for column in spec.columns:
        name = column.name
        if df.schema[name].dataType != column.data_type:
            cast_columns[name] = _cast_column(df, column)
            checks[f"type:{name}"] = F.isnotnull(name) & cast_columns[name].isNull()
        if column.required:
            checks[f"null:{name}"] = F.isnull(name)
        if column.limit is not None:
            checks[f"length:{name}"] = F.length(name) > column.limit

    errors = F.concat_ws(
        ",", *(F.when(checks[error_code], error_code) for error_code in sorted(checks))
    )
    return df.select(
        *keep,
        *(
            cast_columns[name].alias(name) if name in cast_columns else name
            for name in spec.names
        ),
        *(F.col(name).alias(f"raw_{name}") for name in cast_columns),
        errors.alias("faults"),
    ).withColumn("is_valid", F.col("faults") == "")


def load_dump(store: Store, dump_dir: str, specs: Sequence[TableSpec]) -> None:
    """Publish the CSV dumps in ``dump_dir/<table>`` as typed tables, replacing existing ones.

    Malformed rows and rows exceeding a length limit go to ``<table>_quarantine`` with their errors.
    A missing required value or a duplicate key raises ``IntegrityError``, and nothing is published.
    """
    load_results = map_concurrently(
        store.spark, lambda spec: _load_table(store, dump_dir, spec), specs
    )
    store.publish(
        {
            name: table
            for tables in load_results.values()
            for name, table in tables.items()
        }
    )


def load_feed(
    store: Store, feed: DataFrame, spec: TableSpec, delivery: str
) -> DataFrame:
    """Deduplicate a feed, conform it to ``spec``, and publish the valid and quarantined rows.

    Returns all written rows, with the ``delivery`` key column, ``faults`` and ``is_valid``.
    """
    validated_df = conform_table(feed.distinct(), spec, keep=[delivery])
    metadata = store.write(spec.name, validated_df, ["is_valid"])
    store.publish(_split_valid_and_quarantine(spec.name, metadata, spec.names))
    return store.read(metadata)


def _cast_column(df: DataFrame, column: ColumnSpec) -> Column:
    if df.schema[column.name].dataType == StringType():
        return parse_strict(F.col(column.name), column.data_type)
    return F.col(column.name).try_cast(column.data_type)


def _load_table(
    store: Store, dump_dir: str, spec: TableSpec
) -> dict[str, TableMetadata]:
    """Write and validate one table's dump."""
    df = read_dump(store.spark, f"{dump_dir}/{spec.name}", spec)
    is_parsed = F.col(CORRUPT_RECORD_COLUMN).isNull()
    is_valid = F.col("is_valid")
    errors = F.col("faults")
    df = (
        conform_table(df, spec, keep=[CORRUPT_RECORD_COLUMN])
        .withColumn("faults", F.when(is_parsed, errors).otherwise("unreadable"))
        .withColumn("is_valid", is_parsed & is_valid)
    )
    metadata = store.write(spec.name, df, ["is_valid"])

    rejected_df = store.read(metadata.only("is_valid", "false")).where(is_parsed)
    null_violations = rejected_df.where(errors.contains("null:")).select(
        *spec.key, errors
    )
    require_no_violations(null_violations, f"missing required values in {spec.name}")
    require_unique_keys({spec.name: store.read(metadata).where(is_parsed)}, spec.key)
    return _split_valid_and_quarantine(spec.name, metadata, spec.names)


def _split_valid_and_quarantine(
    table_name: str, metadata: TableMetadata, columns: Sequence[str]
) -> dict[str, TableMetadata]:
    return {
        table_name: metadata.only("is_valid", "true").select(*columns),
        table_name + QUARANTINE_SUFFIX: metadata.only("is_valid", "false"),
    }
