"""Declarations of columns, tables and foreign keys. Parquet enforces none of them; jobs do."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class ColumnSpec:
    """``limit`` counts code points; ``default`` fills a column that the input lacks."""

    name: str
    data_type: DataType
    required: bool = False
    limit: int | None = None
    default: Any = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ("id",)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        """Every field is nullable, so that a missing required value can be read and reported."""
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def with_optional(self, name: str) -> TableSpec:
        """The same table, except that column ``name`` may be null."""
        columns = (
            replace(c, required=False) if c.name == name else c for c in self.columns
        )
        return replace(self, columns=tuple(columns))


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of ``table`` name a row of ``parent``, unless any of them is null.

    With ``positive_only``, zero and negative values name no row either.
    """

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ("id",)
    positive_only: bool = False

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.parent_columns):
            raise ValueError(
                f"{self.columns} and {self.parent_columns} differ in length"
            )

    @classmethod
    def parse(cls, text: str) -> ForeignKey:
        """A key written like ``votes.postid=posts.id`` or ``sales.land,shop=shops.land,no``."""
        (table, columns), (parent, parent_columns) = (
            side.split(".") for side in text.split("=")
        )
        return cls(
            table, tuple(columns.split(",")), parent, tuple(parent_columns.split(","))
        )

    @property
    def via(self) -> str:
        """The key's name in reports."""
        return ",".join(self.columns)
