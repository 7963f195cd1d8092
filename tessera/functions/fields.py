"""Column expressions for validating and converting delimited text fields.

All checks are JVM-side regular expressions and ``try_cast``; nothing here
runs Python per row. A field that does not convert yields null, and callers
treat null as "invalid line".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign followed by digits; leading zeros are allowed.
INTEGER_PATTERN = r"^-?[0-9]+$"
# An integer, or a decimal with digits on both sides of the point, with an
# optional exponent: 25, -3.25, 1.0E7, 2.5e-3.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
# Lines holding nothing but spaces, tabs and carriage returns.
BLANK_PATTERN = r"^[ \t\r]*$"


def is_blank(text: Column) -> Column:
    """True for empty lines and lines of only spaces, tabs and carriage returns."""
    return text.rlike(BLANK_PATTERN)


def strip_space(text: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def drop_one_carriage_return(text: Column) -> Column:
    """Remove a single trailing carriage return, keeping everything else."""
    return F.regexp_replace(text, r"\r\z", "")


def as_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null unless it is ``-?digits`` in range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def as_int(field: Column) -> Column:
    """The field as a 32-bit integer, or null unless it is ``-?digits`` in range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("int"))


def as_number(field: Column) -> Column:
    """The field as a finite double, or null unless it is an integer or decimal."""
    value = field.try_cast("double")
    return F.when(
        field.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def all_not_null(values: Column) -> Column:
    """True when an array column holds no null element (empty arrays pass)."""
    return F.forall(values, lambda x: x.isNotNull())
