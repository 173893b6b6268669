"""Typed views, constraint checks, profiles and exports against their DuckDB
statements, on the small tables and on the copy with odd rows."""

import pytest

from cartwheel.operators.expected import EXPECTED_SQL
from cartwheel.plans import loading
from tests.compare import check_against_sql
from tests.conftest import data_dir

NAMES = [n for n in sorted(EXPECTED_SQL) if hasattr(loading, n)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, scale):
    root = data_dir(scale)
    ok, msg = check_against_sql(getattr(loading, name)(spark, root), EXPECTED_SQL[name], root)
    assert ok, f"{name} at {scale}: {msg}"
