"""A hand-computed shop with known answers.

The rows are made up for the test: five users, three products, five orders.
Odd rows on top: an exact repeated user row, an earlier version of an order
that a later row supersedes, an order of an unknown user, and a payment
delivered twice.
"""

from decimal import Decimal

import pytest

from cartwheel.plans import loading, reporting

USERS = [
    ("U1", "Ann", "Lee", "ann@x.test", "US", "2023-01-05", "consumer", "true", "100"),
    ("U2", "Bo", "Ng", "bo@x.test", "US", "2023-01-20", "consumer", "true", "100"),
    ("U3", "Cy", "Oh", "cy@x.test", "US", "2023-01-31", "vip", "false", "100"),
    ("U3", "Cy", "Oh", "cy@x.test", "US", "2023-01-31", "vip", "false", "100"),
    ("U4", "Di", "Po", "di@x.test", "US", "2023-02-01", "business", "true", "100"),
    ("U5", "Ed", "Qi", "ed@x.test", "US", "2023-03-15", "consumer", "true", "100"),
]
PRODUCTS = [
    ("P1", "Lamp", "Home", "50.00", "USD", "5", "true"),
    ("P2", "Mug", "Home", "20.00", "USD", "5", "true"),
    ("P3", "Rug", "Home", "80.00", "USD", "5", "false"),
]
ORDERS = [
    ("O2", "U1", "2023-06-20", "completed", "standard", "10.00", "999.00", "USD"),
    ("O1", "U1", "2023-06-01", "completed", "standard", "0.00", "100.00", "USD"),
    ("O2", "U1", "2023-06-20", "completed", "standard", "10.00", "50.00", "USD"),
    ("O3", "U1", "2023-07-02", "cancelled", "standard", "0.00", "60.00", "USD"),
    ("O4", "U2", "2023-06-10", "processing", "standard", "0.00", "40.00", "USD"),
    ("O5", "U5", "2023-08-01", "completed", "standard", "45.00", "0.00", "USD"),
    ("O9", "U9", "2023-08-01", "completed", "standard", "0.00", "70.00", "USD"),
]
ITEMS = [
    ("I1", "O1", "P1", "2", "50.00", "100.00"),
    ("I2", "O2", "P2", "3", "20.00", "60.00"),
    ("I3", "O3", "P2", "3", "20.00", "60.00"),
    ("I4", "O5", "P2", "1", "20.00", "20.00"),
]
PAYMENTS = [
    ("Y1", "O1", "2023-06-01", "100.01", "succeeded", "card", "TXN1"),
    ("Y2", "O2", "2023-06-20", "20.00", "failed", "card", "TXN2"),
    ("Y3", "O2", "2023-06-21", "30.00", "succeeded", "card", "TXN3"),
    ("Y3", "O2", "2023-06-21", "30.00", "succeeded", "card", "TXN3"),
    ("Y4", "O3", "2023-07-02", "30.00", "refunded", "card", "TXN4"),
    ("Y5", "O5", "2023-08-01", "0.00", "failed", "card", "TXN5"),
]
COLUMNS = {
    "users": "user_id string, first_name string, last_name string, email string, country string, signup_date string, segment string, is_active string, loyalty_score string",
    "products": "product_id string, name string, category string, price string, currency string, inventory_count string, is_active string",
    "customer_orders": "order_id string, user_id string, order_date string, status string, shipping_method string, discount_amount string, total_amount string, currency string",
    "order_items": "order_item_id string, order_id string, product_id string, quantity string, unit_price string, line_total string",
    "payments": "payment_id string, order_id string, payment_date string, amount string, status string, payment_method string, transaction_reference string",
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand"))
    data = {"users": USERS, "products": PRODUCTS, "customer_orders": ORDERS, "order_items": ITEMS, "payments": PAYMENTS}
    for name, rows in data.items():
        spark.createDataFrame(rows, COLUMNS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], "file_id long, file_name string, target_table string, uploaded_at timestamp, body string").write.parquet(
        f"{root}/upload_files.parquet"
    )
    return root


def test_cohort_clv(spark, shop, tmp_path):
    rows = [tuple(r) for r in reporting.cohort_clv(spark, shop, str(tmp_path / "out")).collect()]
    assert rows == [
        ("2023-01", 3, 250.0, 36.67, 0.25, 0.83),
        ("2023-02", 1, 0.0, 0.0, None, 0.0),
        ("2023-03", 1, 0.0, 0.0, 0.0, 1.0),
    ]


def test_payment_health_and_order_frequency(spark, shop):
    # U1 paid O1, O2 at the second try and O3 never; an order without a payment is one failed try.
    assert {r[0]: r[1] for r in reporting.payment_health(spark, shop).collect()} == {"U1": 0.5, "U2": 0.0, "U5": 0.0, "U9": 0.0}
    # U1 ordered twice in June and once in July.
    assert {r[0]: r[1] for r in reporting.order_frequency(spark, shop).collect()} == {"U1": 1.5, "U2": 1.0, "U3": 0.0, "U4": 0.0, "U5": 1.0}


def test_report_sections(spark, shop):
    assert sorted(r.order_id for r in reporting.orders_without_items(spark, shop).collect()) == ["O4", "O9"]
    mism = {r.order_id: r.difference for r in reporting.payment_mismatches(spark, shop).collect()}
    assert mism == {"O3": Decimal("-30.00"), "O4": Decimal("-40.00"), "O9": Decimal("-70.00")}
    top = [(r.product_id, r.revenue) for r in reporting.top_products(spark, shop).orderBy("rank").collect()]
    assert top == [("P2", 140.0), ("P1", 100.0)]
    hv = [(r.user_id, r.revenue) for r in reporting.high_value_customers(spark, shop).orderBy("rank").collect()]
    assert hv == [("U1", 210.0), ("U2", 40.0), ("U3", 0.0), ("U4", 0.0), ("U5", 0.0)]
    an = [(r.order_id, r.amount) for r in reporting.payment_anomalies(spark, shop).orderBy("rank").collect()]
    assert an == [("O3", Decimal("30.00")), ("O2", Decimal("20.00")), ("O5", Decimal("0.00"))]
    ci = [tuple(r) for r in reporting.cohort_insights(spark, shop).collect()]
    assert ci == [("2023-01", 3, 250.0), ("2023-02", 1, 0.0), ("2023-03", 1, 0.0)]
    checks = {r.check: (r.status, r.details) for r in reporting.validation_summary(spark, shop).collect()}
    assert checks == {"orders_without_items": ("fail", 2), "payment_mismatches": ("warn", 3)}


def test_deletes(spark, shop, tmp_path):
    counts = {r.table_name: (r.removed, r.remaining) for r in loading.cascade_delete(spark, shop, str(tmp_path / "c")).collect()}
    assert counts == {
        "users": (1, 4),
        "products": (0, 3),
        "customer_orders": (0, 6),
        "order_items": (0, 4),
        "payments": (0, 5),
    }
    blocked = {r.product_id: r.blocked for r in reporting.restrict_delete(spark, shop).collect()}
    assert blocked == {"P3": False}


def test_load_gate_and_quarantine(spark, shop, tmp_path):
    v = {(r.table_name, r.rule, r.row_key) for r in loading.load_dataset(spark, shop, target=str(tmp_path / "l")).collect()}
    assert ("users", "primary_key", "U3") in v
    assert ("customer_orders", "primary_key", "O2") in v
    assert ("customer_orders", "foreign_key", "O9") in v
    assert ("payments", "primary_key", "Y3") in v
    summary = {r.table_name: tuple(r)[1:] for r in loading.clean_rows(spark, shop, str(tmp_path / "q")).collect()}
    assert summary["users"] == (6, 1, 5, 0)
    assert summary["customer_orders"] == (7, 0, 4, 3)
    # O2 has two distinct versions, so it and its payments are quarantined.
    assert summary["payments"] == (6, 1, 3, 2)
    assert summary["order_items"] == (4, 0, 3, 1)
    for rows_in, repeats, kept, quarantined in summary.values():
        assert rows_in == repeats + kept + quarantined
