"""Product and catalogue operators.

Order lines are aggregated per product before they meet the catalogue, so
the hot product (a tenth or more of all lines) is combined map-side and the
join only sees one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import parse as P
from cartwheel.operators.ranking import row_numbers
from cartwheel.operators.skew import salted_join

VARIANT_SUFFIXES = (" Plus", " Mini", " XL")  # name suffixes that mark a variant
RELISTED_SUFFIX = " (relisted)"  # appended to a relisted product's name


def line_stats(items: DataFrame) -> DataFrame:
    """Per product_id: lines, units (parseable quantities) and revenue."""
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(P.integer("quantity")).alias("units"),
        F.sum(P.money("line_total")).alias("revenue"),
    )


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product ranked by line revenue (before discounts)."""
    sold = products.select("product_id", "name", "category").join(line_stats(items), "product_id", "inner").select(
        "product_id",
        "name",
        "category",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(P.MONEY).alias("revenue"),
    )
    ranked = row_numbers(sold, [F.col("revenue").desc(), F.col("product_id").asc()], "rank")
    return ranked.select("product_id", "name", "category", "lines", "units", "revenue", F.col("rank").cast("bigint"))


def top_products(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k sold products with the highest line revenue, rounded to cents."""
    top = (
        products.select("product_id", "name")
        .join(line_stats(items), "product_id", "inner")
        .select(
            "product_id",
            "name",
            P.round_half_away(F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")), 2).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "name",
        F.col("revenue").cast("double").alias("revenue"),
    )


def unit_price_check(items: DataFrame, products: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Order lines charged at a price other than the catalogue price.
    ``hot`` may list hot product ids counted elsewhere (see ``skew``)."""
    catalog = products.select("product_id", P.money("price").alias("catalog_price")).filter(
        F.col("catalog_price").isNotNull()
    )
    lines = items.select("order_item_id", "product_id", P.money("unit_price").alias("unit_price")).filter(
        F.col("unit_price").isNotNull()
    )
    # Order lines of the hot product are spread over several tasks.
    return salted_join(lines, catalog, "product_id", hot=hot).filter(F.col("unit_price") != F.col("catalog_price")).select(
        "order_item_id", "product_id", "unit_price", "catalog_price"
    )


def _variant_family(name):
    base = F.when(
        name.endswith(F.lit(RELISTED_SUFFIX)),
        F.expr(f"substring(name, 1, char_length(name) - {len(RELISTED_SUFFIX)})"),
    ).otherwise(name)
    alternatives = "|".join(s.strip() for s in VARIANT_SUFFIXES)
    # \z, not $: in Java patterns $ also matches before a final line break.
    pattern = rf"(?s)^(.*?)((?: (?:{alternatives}))*)\z"
    family = F.regexp_extract(base, pattern, 1)
    suffixes = F.regexp_extract(base, pattern, 2)
    depth = F.regexp_count(suffixes, F.lit(rf" (?:{alternatives})"))
    return family, depth


def variant_families(products: DataFrame) -> DataFrame:
    """Group variants with their base product: the name with one trailing
    ' (relisted)' and then every trailing variant suffix removed."""
    family, depth = _variant_family(F.col("name"))
    rows = products.select(
        "category",
        F.when(F.col("name").isNotNull(), family).alias("family"),
        F.when(F.col("name").isNotNull(), depth).alias("depth"),
        P.money("price").alias("price"),
    )
    return rows.groupBy("category", "family").agg(
        F.count(F.lit(1)).alias("products"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select(
        "category", "family", F.col("products").cast("bigint"), "max_depth", "min_price", "max_price"
    )


def restrict_delete(products: DataFrame, items: DataFrame) -> DataFrame:
    """Inactive products and whether order lines still block their removal."""
    candidates = products.filter(F.col("is_active") == "false").select("product_id")
    used = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("referencing_lines"))
    return candidates.join(used, "product_id", "left").select(
        "product_id",
        F.coalesce("referencing_lines", F.lit(0)).cast("bigint").alias("referencing_lines"),
        (F.coalesce("referencing_lines", F.lit(0)) > 0).alias("blocked"),
    )
