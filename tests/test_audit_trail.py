"""The audit trail against a replay of all records in plain Python."""

import pytest

from cartwheel.plans import uploads
from cartwheel.schema import SHOP_TABLES
from tests.conftest import data_dir
from tests.plain_csv import parse_body
from tests.plain_shop import current, raw


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_replay(spark, scale):
    state = {t.name: {k: {c: v or None for c, v in r.items()} for k, r in current(scale, t.name).items()} for t in SHOP_TABLES}
    specs = {t.name: t for t in SHOP_TABLES}
    expected = []
    for f in sorted(raw(scale, "upload_files"), key=lambda f: (f["uploaded_at"], f["file_id"])):
        header, *records = parse_body(f["body"]) or [[]]
        spec = specs[f["target_table"]]
        for number, record in enumerate(records, 1):
            value = dict(zip(header, record + [None] * len(header)))
            key = value.get(spec.key)
            if not (key or "").strip(" \t\r\n"):
                continue
            new = {c: value[c] or None for c in spec.columns[1:] if c in value}
            if key not in state[spec.name]:
                state[spec.name][key] = {}
                new = spec.defaults | new
            row = state[spec.name][key]
            for c, v in new.items():
                if row.get(c) != v:
                    expected.append((spec.name, key, c, f["file_id"], number, f["uploaded_at"].replace(tzinfo=None), row.get(c), v))
                    row[c] = v
    got = [tuple(r) for r in uploads.upload_audit_trail(spark, data_dir(scale)).collect()]
    assert len(expected) > 50 and sorted(map(str, got)) == sorted(map(str, expected))
