"""Naming conventions for source files and warehouse tables."""

from __future__ import annotations

import re

# The combined table holds events, but downstream users know it as "customers".
EVENTS_TABLE = "customers"
CATALOG_TABLE = "items"
CATALOG_FILE = "item.csv"
CSV_SUFFIX = ".csv"

TABLE_NAME_PATTERN = r"[a-z][a-z0-9_]*"
EVENT_FILE_PATTERN = r"[A-Za-z][A-Za-z0-9_]*\.csv"
MONTHLY_TABLE_PATTERN = r"(?s:data_202._...)"
MONTHLY_FILE_PATTERN = r"[Dd][Aa][Tt][Aa]_202[A-Za-z0-9_]_[A-Za-z0-9_]{3}\.csv"


def table_for_file(file_name: str) -> str | None:
    """Return the target table for an event file, or None if the file name is invalid."""
    return (
        file_name.removesuffix(CSV_SUFFIX).lower()
        if re.fullmatch(EVENT_FILE_PATTERN, file_name)
        else None
    )


def is_monthly_table(name: str) -> bool:
    """Return whether ``name`` is a monthly table name like ``data_2024_oct``. Only these tables are combined."""
    return re.fullmatch(MONTHLY_TABLE_PATTERN, name) is not None
