"""The shop's tables and reading rules in plain Python, for brute-force checks."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

import pyarrow.parquet as pq

from tests.conftest import data_dir


def raw(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def current(scale: str, table: str) -> dict[str, dict]:
    """Current rows by key: the one stored last wins."""
    rows = raw(scale, table)
    key = next(iter(rows[0]))
    return {r[key]: r for r in rows}


def money(text: str | None) -> Decimal | None:
    text = (text or "").strip(" \t\r\n")
    return Decimal(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) else None


def date(text: str | None) -> datetime.date | None:
    text = (text or "").strip(" \t\r\n")
    try:
        return datetime.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        return None
