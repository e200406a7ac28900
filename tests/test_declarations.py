from __future__ import annotations

import pytest

from shelfload import Field, ForeignKey, Table
from shelfload.declarations import group_by_dependency_level
from shelfload.lending.tables import BOOKS, LIBRARY


def test_child_tables_are_ordered_after_all_parents():
    names = [
        {table.name for table in level}
        for level in group_by_dependency_level(reversed(LIBRARY))
    ]
    assert names == [
        {"branch", "books", "members"},
        {"employees"},
        {"issued_status"},
        {"return_status"},
    ]


def test_keys_must_use_declared_columns():
    with pytest.raises(ValueError, match="undeclared"):
        Table(
            "copies",
            (Field.text("copy_id"),),
            ("copy_id",),
            (ForeignKey(("isbn",), BOOKS),),
        )
    with pytest.raises(ValueError, match="needs a primary key"):
        Table("copies", (Field.text("copy_id"),), ())


def test_foreign_key_validates_column_count_and_orphan_policy():
    with pytest.raises(ValueError, match="does not fit"):
        ForeignKey(("isbn", "edition"), BOOKS)
    with pytest.raises(ValueError, match="on_orphan"):
        ForeignKey(("isbn",), BOOKS, on_orphan="ignore")
