"""Variant families on made-up catalogue names, including odd ones."""

from decimal import Decimal

from cartwheel.operators.products import variant_families


def test_families(spark):
    # Made-up catalogue rows for the test.
    rows = [
        ("P1", "Lamp", "Home", "10.00"),
        ("P2", "Lamp Plus", "Home", "12.00"),
        ("P3", "Lamp Plus XL", "Home", "15.50"),
        ("P4", "Lamp Plus XL (relisted)", "Home", "abc"),
        ("P5", "Lamp Plus\n", "Home", "9.00"),
        ("P6", "Lamp plus", "Home", "8.00"),
        ("P7", "Lamp (relisted) (relisted)", "Home", "7.00"),
        ("P8", None, None, "5.00"),
    ]
    df = spark.createDataFrame(rows, "product_id string, name string, category string, price string")
    got = {(r.category, r.family): (r.products, r.max_depth, r.min_price, r.max_price) for r in variant_families(df).collect()}
    assert got == {
        ("Home", "Lamp"): (4, 2, Decimal("10.00"), Decimal("15.50")),
        ("Home", "Lamp Plus\n"): (1, 0, Decimal("9.00"), Decimal("9.00")),
        ("Home", "Lamp plus"): (1, 0, Decimal("8.00"), Decimal("8.00")),
        ("Home", "Lamp (relisted)"): (1, 0, Decimal("7.00"), Decimal("7.00")),
        (None, None): (1, None, Decimal("5.00"), Decimal("5.00")),
    }
