"""Declared shape of the five shop tables.

Each table's first column is its key. Every column is required. The type
lists say which text columns must parse as money, integers, dates or
booleans; the foreign keys are the four declared parent edges.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    money: tuple[str, ...] = ()
    integer: tuple[str, ...] = ()
    date: tuple[str, ...] = ()
    boolean: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0]


USERS = TableSpec(
    "users",
    ("user_id", "first_name", "last_name", "email", "country", "signup_date", "segment", "is_active", "loyalty_score"),
    integer=("loyalty_score",),
    date=("signup_date",),
    boolean=("is_active",),
)
PRODUCTS = TableSpec(
    "products",
    ("product_id", "name", "category", "price", "currency", "inventory_count", "is_active"),
    money=("price",),
    integer=("inventory_count",),
    boolean=("is_active",),
)
ORDERS = TableSpec(
    "customer_orders",
    ("order_id", "user_id", "order_date", "status", "shipping_method", "discount_amount", "total_amount", "currency"),
    money=("discount_amount", "total_amount"),
    date=("order_date",),
    defaults={"discount_amount": "0.00"},
)
ORDER_ITEMS = TableSpec(
    "order_items",
    ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"),
    money=("unit_price", "line_total"),
    integer=("quantity",),
)
PAYMENTS = TableSpec(
    "payments",
    ("payment_id", "order_id", "payment_date", "amount", "status", "payment_method", "transaction_reference"),
    money=("amount",),
    date=("payment_date",),
)

# Parents first: a table's parents always come before it.
SHOP_TABLES: tuple[TableSpec, ...] = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
SPECS: dict[str, TableSpec] = {t.name: t for t in SHOP_TABLES}

UPLOAD_FILES = "upload_files"
ALL_TABLES: tuple[str, ...] = tuple(t.name for t in SHOP_TABLES) + (UPLOAD_FILES,)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("customer_orders", "user_id", "users", "user_id"),
    ForeignKey("order_items", "order_id", "customer_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("payments", "order_id", "customer_orders", "order_id"),
)

# Violation rows share one shape across every check.
VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "value")
