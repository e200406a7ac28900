"""Table schema declarations: columns, length limits, primary keys and foreign keys.

Parquet enforces none of these, so the package's loads and validations read them from here.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import attrgetter
from typing import Literal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits string length in code points, excluding trailing spaces."""

    name: str
    data_type: DataType
    max_length: int | None = None

    @classmethod
    def text(cls, name: str, max_length: int | None = None) -> Field:
        return cls(name, StringType(), max_length)

    @classmethod
    def amount(cls, name: str, precision: int = 10, scale: int = 2) -> Field:
        return cls(name, DecimalType(precision, scale))

    @classmethod
    def date(cls, name: str) -> Field:
        return cls(name, DateType())


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``.

    With ``on_orphan="fail"``, nulls are allowed and an unmatched value blocks the refresh. With
    ``"drop"``, rows with a null or unmatched value are dropped. A ``loose`` key is a single string column
    that is matched ignoring case and trailing spaces, and is replaced by the parent's value on load.
    """

    columns: tuple[str, ...]
    parent: Table
    on_orphan: Literal["fail", "drop"] = "fail"
    loose: bool = False

    def __post_init__(self) -> None:
        if len(self.columns) != len(self.parent.primary_key):
            raise ValueError(
                f"{self.columns} does not fit the primary key of {self.parent.name}"
            )
        if self.on_orphan not in ("fail", "drop"):
            raise ValueError(
                f"on_orphan must be 'fail' or 'drop', not {self.on_orphan!r}"
            )

    @property
    def on(self) -> dict[str, str]:
        """The join keys, as a mapping from child column to parent column."""
        return dict(zip(self.columns, self.parent.primary_key))


@dataclass(frozen=True)
class Table:
    """A table definition. Parents are declared before their children, so foreign keys cannot form a cycle."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        if not self.primary_key:
            raise ValueError(f"{self.name} needs a primary key")
        if undeclared_columns := set(self.key_columns) - set(self.columns):
            raise ValueError(
                f"keys of {self.name} use undeclared columns: {sorted(undeclared_columns)}"
            )
        allowed_loose_keys = {
            (name,)
            for name in self.columns_of_type(StringType)
            if name not in self.primary_key
        }
        if any(
            key.loose and key.columns not in allowed_loose_keys
            for key in self.foreign_keys
        ):
            raise ValueError(
                f"a loose key of {self.name} must be one text column outside its primary key"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_columns(self) -> list[str]:
        """The distinct primary key and foreign key columns."""
        return list(
            dict.fromkeys(
                chain(self.primary_key, *(key.columns for key in self.foreign_keys))
            )
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def converted_fields(self) -> list[Field]:
        """The non-string fields, whose staged values must be cast."""
        return [
            field
            for field in self.fields
            if not isinstance(field.data_type, StringType)
        ]

    @property
    def limited_fields(self) -> list[Field]:
        return [field for field in self.fields if field.max_length is not None]

    def columns_of_type(self, type_class: type[DataType]) -> list[str]:
        return [
            field.name
            for field in self.fields
            if isinstance(field.data_type, type_class)
        ]

    def keys_that(self, on_orphan: Literal["fail", "drop"]) -> list[ForeignKey]:
        return [key for key in self.foreign_keys if key.on_orphan == on_orphan]

    def key_to(self, parent: Table) -> ForeignKey:
        """Return the foreign key that references ``parent``. There must be exactly one."""
        [key] = [key for key in self.foreign_keys if key.parent == parent]
        return key

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max((key.parent.depth + 1 for key in self.foreign_keys), default=0)


def sort_by_dependency(tables: Iterable[Table]) -> list[Table]:
    return sorted(tables, key=attrgetter("depth"))


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables by dependency level, parents first. Tables within a level are independent of each other."""
    return [
        list(group)
        for _, group in groupby(sort_by_dependency(tables), key=attrgetter("depth"))
    ]


def relations(tables: Iterable[Table]) -> list[tuple[Table, ForeignKey]]:
    """Return a (child table, foreign key) pair for every foreign key."""
    return [(table, key) for table in tables for key in table.foreign_keys]


def with_loose_keys(
    tables: Iterable[Table], columns: Collection[str] = ()
) -> list[Table]:
    """Return the tables with the foreign keys on ``columns`` (as ``table.column``; default: all) marked loose."""

    def mark_keys_loose(table: Table) -> Table:
        def rebuild_key(key: ForeignKey) -> ForeignKey:
            is_selected = not columns or f"{table.name}.{key.columns[0]}" in columns
            return replace(
                key, parent=mark_keys_loose(key.parent), loose=key.loose or is_selected
            )

        return replace(table, foreign_keys=tuple(map(rebuild_key, table.foreign_keys)))

    tables = list(tables)
    if unknown_columns := set(columns) - {
        f"{table.name}.{key.columns[0]}" for table, key in relations(tables)
    }:
        raise ValueError(f"there is no foreign key on {sorted(unknown_columns)}")
    return list(map(mark_keys_loose, tables))
