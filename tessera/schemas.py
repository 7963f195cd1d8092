"""Schemas of the data model, as DDL strings."""

from __future__ import annotations

MATRIX = "i long, j long, v double"
PRODUCTS = "i long, shared long, j long, v double"
TAGGED = "shared long, tag int, idx long, v double"
ADJACENCY = "id long, neighbors array<long>"
LABELS = "id long, component long"
EDGES = "src long, weight long, dst long"
DISTANCES = "id long, distance long"
EMPLOYEE = "name string, dno int, address string"
DEPARTMENT = "name string, dno int"
LINES = "file string, line_no long, text string"
QUARANTINE = LINES
EDGE_OBSERVATIONS = (
    "src long, weight long, dst long, observed_at timestamp, ingested_at timestamp"
)
MATRIX_ENTRIES = "matrix string, i long, j long, v double, loaded_at timestamp"


def require_columns(df, *names: str) -> None:
    """Raise ValueError if ``df`` lacks any of the named columns."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
