"""Validate and type delimited text lines, one parser per file layout.

Every parser takes ``(file, line_no, text)`` rows and returns a
:class:`Parsed` pair: typed rows of the valid lines, and the invalid lines as
``(file, line_no, text)`` for a quarantine table. Blank lines (empty, or only
spaces, tabs and carriage returns) are neither. Repeated ``(file, line_no)``
rows are copies and count once.

Layouts, chosen by folder:

=====================  ===========================  ==========================
folder                 line                         parser
=====================  ===========================  ==========================
``matrix/M``, ``/N``   ``i,j,v``                    :func:`parse_matrix`
``partials``           ``i j<TAB>v``                :func:`parse_partials`
``graph/adjacency``    ``id,n1,n2,...``             :func:`parse_adjacency`
``graph/edges``        ``src,weight,dst``           :func:`parse_edges`
``staff/employees``    ``name,dno,address``         :func:`parse_employees`
``staff/departments``  ``name,dno``                 :func:`parse_departments`
=====================  ===========================  ==========================

Numeric layouts remove white space around the line and each field; integer
fields are ``-?digits`` within 64 bits (leading zeros allowed), number fields
integers or decimals such as ``-3.25`` or ``1.0E7``. Staff layouts keep names
and addresses exactly, removing only one trailing carriage return, and quotes
have no meaning anywhere. All checks are built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.fields import (
    all_not_null,
    as_int,
    as_long,
    as_number,
    drop_one_carriage_return,
    is_blank,
    strip_space,
)
from tessera.sources.lines import distinct_lines, folder_pattern, under

MATRIX_FOLDERS = {"M": "matrix/M", "N": "matrix/N"}
PARTIALS_FOLDER = "partials"
ADJACENCY_FOLDER = "graph/adjacency"
EDGES_FOLDER = "graph/edges"
EMPLOYEES_FOLDER = "staff/employees"
DEPARTMENTS_FOLDER = "staff/departments"


@dataclass
class Parsed:
    """Typed valid rows and the invalid lines of one read."""

    valid: DataFrame
    invalid: DataFrame


@dataclass(frozen=True)
class Layout:
    """How one file layout splits, types and validates a line.

    ``fields()`` splits the ``text`` column into an array; ``typed(f)`` and
    ``ok(f)`` are expressions over that array, so several layouts can be
    evaluated side by side in one pass.
    """

    folder: str
    fields: Callable[[], Column]
    typed: Callable[[Column], dict[str, Column]]
    ok: Callable[[Column], Column]

    def parse(self, lines: DataFrame) -> Parsed:
        kept = distinct_lines(lines).where(~is_blank(F.col("text")))
        staged = kept.withColumn("_f", self.fields())
        f = F.col("_f")
        typed = self.typed(f)
        staged = staged.select(
            "file", "line_no", "text", self.ok(f).alias("_ok"), *[c.alias(n) for n, c in typed.items()]
        )
        return Parsed(
            valid=staged.where("_ok").select("file", "line_no", *typed.keys()),
            invalid=staged.where(~F.col("_ok")).select("file", "line_no", "text"),
        )


def _numeric_fields() -> Column:
    """Fields of a numeric line: text stripped, split on ',', each field stripped."""
    return F.transform(F.split(strip_space(F.col("text")), ","), strip_space)


def _tokens() -> Column:
    """Non-empty pieces between runs of spaces, tabs and carriage returns."""
    return F.array_remove(F.split(F.col("text"), r"[ \t\r]+"), "")


def _staff_fields() -> Column:
    """Fields of a staff line: one trailing carriage return removed, split on ','."""
    return F.split(drop_one_carriage_return(F.col("text")), ",")


def _triple_ok(f: Column) -> Column:
    return (F.size(f) == 3) & as_long(F.get(f, 0)).isNotNull() & as_long(F.get(f, 1)).isNotNull() & as_number(
        F.get(f, 2)
    ).isNotNull()


def matrix_layout(matrix: str) -> Layout:
    return Layout(
        folder=MATRIX_FOLDERS[matrix],
        fields=_numeric_fields,
        typed=lambda f: {
            "matrix": F.lit(matrix),
            "i": as_long(F.get(f, 0)),
            "j": as_long(F.get(f, 1)),
            "v": as_number(F.get(f, 2)),
        },
        ok=_triple_ok,
    )


PARTIALS = Layout(
    folder=PARTIALS_FOLDER,
    fields=_tokens,
    typed=lambda f: {"i": as_long(F.get(f, 0)), "j": as_long(F.get(f, 1)), "v": as_number(F.get(f, 2))},
    ok=_triple_ok,
)

ADJACENCY = Layout(
    folder=ADJACENCY_FOLDER,
    fields=_numeric_fields,
    typed=lambda f: {
        "id": as_long(F.get(f, 0)),
        "neighbors": F.transform(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))), as_long),
    },
    ok=lambda f: (F.size(f) >= 1) & all_not_null(F.transform(f, as_long)),
)

EDGES = Layout(
    folder=EDGES_FOLDER,
    fields=_numeric_fields,
    typed=lambda f: {"src": as_long(F.get(f, 0)), "weight": as_long(F.get(f, 1)), "dst": as_long(F.get(f, 2))},
    ok=lambda f: (F.size(f) == 3) & all_not_null(F.transform(f, as_long)),
)

EMPLOYEES = Layout(
    folder=EMPLOYEES_FOLDER,
    fields=_staff_fields,
    typed=lambda f: {"name": F.get(f, 0), "dno": as_int(strip_space(F.get(f, 1))), "address": F.get(f, 2)},
    ok=lambda f: (F.size(f) == 3) & as_int(strip_space(F.get(f, 1))).isNotNull(),
)

DEPARTMENTS = Layout(
    folder=DEPARTMENTS_FOLDER,
    fields=_staff_fields,
    typed=lambda f: {"name": F.get(f, 0), "dno": as_int(strip_space(F.get(f, 1)))},
    ok=lambda f: (F.size(f) == 2) & as_int(strip_space(F.get(f, 1))).isNotNull(),
)

# Every layout, in the order folders are matched.
LAYOUTS = [matrix_layout("M"), matrix_layout("N"), PARTIALS, ADJACENCY, EDGES, EMPLOYEES, DEPARTMENTS]


def parse_matrix(lines: DataFrame) -> Parsed:
    """``i,j,v`` lines of both operands; ``matrix`` comes from the folder (M or N)."""
    m = matrix_layout("M").parse(under(lines, MATRIX_FOLDERS["M"]))
    n = matrix_layout("N").parse(under(lines, MATRIX_FOLDERS["N"]))
    return Parsed(m.valid.unionByName(n.valid), m.invalid.unionByName(n.invalid))


def parse_partials(lines: DataFrame) -> Parsed:
    """``i j<TAB>v`` lines, split on runs of white space."""
    return PARTIALS.parse(under(lines, PARTIALS_FOLDER))


def parse_adjacency(lines: DataFrame) -> Parsed:
    """``id,n1,n2,...`` lines: one or more integer fields."""
    return ADJACENCY.parse(under(lines, ADJACENCY_FOLDER))


def parse_edges(lines: DataFrame) -> Parsed:
    """``src,weight,dst`` lines: exactly three integer fields, weight in the middle."""
    return EDGES.parse(under(lines, EDGES_FOLDER))


def parse_employees(lines: DataFrame) -> Parsed:
    """``name,dno,address`` lines: three fields, dno a 32-bit integer."""
    return EMPLOYEES.parse(under(lines, EMPLOYEES_FOLDER))


def parse_departments(lines: DataFrame) -> Parsed:
    """``name,dno`` lines: two fields, dno a 32-bit integer."""
    return DEPARTMENTS.parse(under(lines, DEPARTMENTS_FOLDER))


def untyped_fields(lines: DataFrame, names: tuple[str, ...] = ("f1", "f2", "f3")) -> DataFrame:
    """Non-blank lines split on ',' with nothing trimmed; missing fields null, extras dropped."""
    kept = distinct_lines(lines).where(~is_blank(F.col("text")))
    parts = F.split(F.col("text"), ",")
    return kept.select("file", "line_no", *[F.get(parts, k).alias(n) for k, n in enumerate(names)])


def validation_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, blank, valid and invalid under the layout of its folder.

    One pass: a CASE over folders picks each line's layout check, then a single
    aggregate per file. Files under no known folder are not reported.
    """
    unique = distinct_lines(lines)
    valid = None
    known = None
    for layout in LAYOUTS:
        where = F.col("file").rlike(folder_pattern(layout.folder))
        check = layout.ok(layout.fields())
        valid = F.when(where, check) if valid is None else valid.when(where, check)
        known = where if known is None else known | where
    blank = is_blank(F.col("text"))
    flagged = unique.where(known).select("file", blank.alias("blank"), (~blank & valid).alias("valid"))
    return flagged.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if(~F.col("blank") & ~F.col("valid")).alias("invalid_lines"),
    )
