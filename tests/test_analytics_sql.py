"""Each analytics query against its DuckDB statement of the expected rows,
on the small tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from cartwheel.operators.expected import EXPECTED_SQL
from cartwheel.plans import reporting
from tests.compare import check_against_sql
from tests.conftest import data_dir

NAMES = [n for n in sorted(EXPECTED_SQL) if hasattr(reporting, n)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(reporting, name)
    ok, msg = check_against_sql(job(spark, root), EXPECTED_SQL[name], root)
    assert ok, f"{name} at {scale}: {msg}"
