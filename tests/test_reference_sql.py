"""Each query with reference SQL matches DuckDB over the same tables, on clean and dirty data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pharmaspend.plans import jobs

AS_OF = jobs.AS_OF.strftime("%Y-%m-%d %H:%M:%S")
B = jobs.SEARCH_BOUNDS
BOUNDS = (B["lo"], B["hi"], B["start"], B["end"], B["types"], B["vendors"])


def fill(sql: str, **params) -> str:
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


def test_as_of_is_fixed():
    assert jobs.AS_OF == dt.datetime(2026, 1, 1)
