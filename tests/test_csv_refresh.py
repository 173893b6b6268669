"""From CSV exports to a published answer."""

import csv
import os

import pytest

from cartwheel.operators.analytics import cohort_clv
from cartwheel.plans import loading
from cartwheel.schema import SHOP_TABLES
from cartwheel.sources.tables import MissingTableError
from tests.conftest import data_dir
from tests.plain_shop import raw


def write_exports(folder, scale):
    """One CSV file per table, columns reversed and one more among them."""
    os.makedirs(folder)
    for t in SHOP_TABLES:
        with open(f"{folder}/{t.name}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            names = [*reversed(t.columns), "remark"]
            out.writerow(names)
            out.writerows([r.get(c) for c in names] for r in raw(scale, t.name))


def test_absent_export(spark, scratch):
    write_exports(f"{scratch}/exports", "odd")
    os.remove(f"{scratch}/exports/payments.csv")
    with pytest.raises(MissingTableError, match="payments"):
        loading.csv_shop_refresh(spark, data_dir("odd"), f"{scratch}/exports", target=f"{scratch}/loads", out_dir=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/loads") and not os.path.exists(f"{scratch}/out")
