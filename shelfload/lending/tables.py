"""Schemas for the six lending library tables, including length limits and key constraints."""

from shelfload.declarations import Field, ForeignKey, Table

BRANCH = Table(
    "branch",
    fields=(
        Field.text("branch_id", 10),
        Field.text("manager_id", 10),
        Field.text("branch_address", 100),
        Field.text("contact_no", 20),
    ),
    primary_key=("branch_id",),
)

EMPLOYEES = Table(
    "employees",
    fields=(
        Field.text("emp_id", 10),
        Field.text("emp_name", 50),
        Field.text("position", 50),
        Field.amount("salary"),
        Field.text("branch_id", 10),
    ),
    primary_key=("emp_id",),
    foreign_keys=(ForeignKey(("branch_id",), BRANCH),),
)

BOOKS = Table(
    "books",
    fields=(
        Field.text("isbn", 20),
        Field.text("book_title", 100),
        Field.text("category", 50),
        Field.amount("rental_price"),
        Field.text("status", 20),
        Field.text("author", 100),
        Field.text("publisher", 100),
    ),
    primary_key=("isbn",),
)

MEMBERS = Table(
    "members",
    fields=(
        Field.text("member_id", 10),
        Field.text("member_name", 50),
        Field.text("member_address", 100),
        Field.date("reg_date"),
    ),
    primary_key=("member_id",),
)

LOANS = Table(
    "issued_status",
    fields=(
        Field.text("issued_id", 10),
        Field.text("issued_member_id", 10),
        Field.text("issued_book_name", 100),
        Field.date("issued_date"),
        Field.text("issued_book_isbn", 20),
        Field.text("issued_emp_id", 10),
    ),
    primary_key=("issued_id",),
    foreign_keys=(
        ForeignKey(("issued_member_id",), MEMBERS),
        ForeignKey(("issued_book_isbn",), BOOKS),
        ForeignKey(("issued_emp_id",), EMPLOYEES),
    ),
)

RETURNS = Table(
    "return_status",
    fields=(
        Field.text("return_id", 10),
        Field.text("issued_id", 10),
        Field.date("return_date"),
    ),
    primary_key=("return_id",),
    foreign_keys=(ForeignKey(("issued_id",), LOANS, on_orphan="drop"),),
)

LIBRARY = (BRANCH, EMPLOYEES, BOOKS, MEMBERS, LOANS, RETURNS)
