"""Load jobs: typing, constraint checks, the gated load, quarantine split,
all-or-nothing refresh, provenance, exports and ad-hoc SQL."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning as CL
from cartwheel.operators import constraints as C
from cartwheel.operators import manifest as M
from cartwheel.operators import profile as PF

from cartwheel.operators.skew import hot_keys, salted_join
from cartwheel.operators.typed import typed
from cartwheel.plans import publish as PUB
from cartwheel.plans.shop import Shop
from cartwheel.schema import ALL_TABLES, SHOP_TABLES, SPECS, VIOLATION_COLUMNS
from cartwheel.session import checkpointed, new_output_dir, stable_dir, stored
from cartwheel.sources import files
from cartwheel.sources.tables import POS, bind_columns, read_raw_csv, require_tables, table_path

SHOP_NAMES = tuple(t.name for t in SHOP_TABLES)


def _raw(spark: SparkSession, root: str, names=SHOP_NAMES) -> dict[str, DataFrame]:
    shop = Shop(spark, root)
    return {n: shop.raw(n) for n in names}


def _bound(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five raw tables, checked present, bound to declared columns."""
    require_tables(spark, root, SHOP_NAMES)
    return {n: bind_columns(df, n) for n, df in _raw(spark, root).items()}


# Typed tables -----------------------------------------------------------


def typed_users(spark: SparkSession, root: str) -> DataFrame:
    return typed(Shop(spark, root).users, "users")


def typed_products(spark: SparkSession, root: str) -> DataFrame:
    return typed(Shop(spark, root).products, "products")


def typed_orders(spark: SparkSession, root: str) -> DataFrame:
    return typed(Shop(spark, root).orders, "customer_orders")


def typed_order_items(spark: SparkSession, root: str) -> DataFrame:
    return typed(Shop(spark, root).items, "order_items")


def typed_payments(spark: SparkSession, root: str) -> DataFrame:
    return typed(Shop(spark, root).payments, "payments")


# Constraint checks ------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return C.check_not_null(_raw(spark, root))


def check_cast(spark: SparkSession, root: str) -> DataFrame:
    return C.check_cast(_raw(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return C.check_primary_key(_raw(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return C.check_unique(_raw(spark, root, ("users",)))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return C.check_domain(_raw(spark, root, ("users", "products")))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_foreign_keys(_raw(spark, root))


# Profiles ---------------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return PF.table_row_counts(_raw(spark, root, ALL_TABLES), ALL_TABLES)


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    return PF.dedupe_exact_rows(_raw(spark, root), SHOP_NAMES)


# Provenance -------------------------------------------------------------


def manifest_row(
    raw: dict[str, DataFrame], run_label: str, producer: str = M.DEFAULT_PRODUCER, seed: int | None = None
) -> DataFrame:
    """The manifest, computed once and frozen as a one-row DataFrame."""
    df = M.load_manifest(raw, SHOP_NAMES, run_label, producer, seed)
    row = df.first()
    return df.sparkSession.createDataFrame([row], df.schema)


def load_manifest(
    spark: SparkSession,
    root: str,
    run_label: str = "manual",
    producer: str = M.DEFAULT_PRODUCER,
    seed: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Provenance row of the raw tables, written to a load_manifest table."""
    out_dir = out_dir or new_output_dir(spark, "load_manifest")
    manifest = manifest_row(_bound(spark, root), run_label, producer, seed)
    manifest.write.mode("errorifexists").parquet(f"{out_dir}/load_manifest")
    return manifest


# Gated load -------------------------------------------------------------


def load_dataset(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    run_label: str = "load",
    producer: str = M.DEFAULT_PRODUCER,
) -> DataFrame:
    """Check every declared constraint; publish typed tables and a manifest
    only when there is no violation. Returns the violations (empty when the
    load was published). A failed load leaves earlier loads readable."""
    target = target or stable_dir(spark, "loads", f"checked-{_root_id(root)}")
    bound = _bound(spark, root)
    violations = checkpointed(C.all_violations(bound))
    if violations.isEmpty():
        manifest = manifest_row(bound, run_label, producer)
        load_id = manifest.first()["source_sha1"]
        tables = {n: typed(df.drop(POS), n) for n, df in bound.items()}
        PUB.publish(spark, target, load_id, tables, manifest)
    return violations.select(*VIOLATION_COLUMNS)


def _root_id(root: str) -> str:
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]


# Quarantine split -------------------------------------------------------


def classify(bound: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Classified distinct rows per table; references checked parents first
    against kept parents. Each table is stored once, so its children
    and its writes reuse the same rows."""
    shared = CL.shared_email_set(bound["users"])
    out: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    for spec in SHOP_TABLES:
        rows = CL.classify_table(bound[spec.name], spec.name, shared if spec.name == "users" else None)
        rows = stored(CL.check_references(rows, spec.name, kept, bound[spec.name]), f"classified-{spec.name}")
        out[spec.name] = rows
        kept[spec.name] = CL.kept_rows(rows)
    return out


def clean_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split each table into kept and quarantined rows, write both, and
    return per-table counts (rows_in = repeats + kept + quarantined)."""
    out_dir = out_dir or new_output_dir(spark, "clean_rows")
    classified = classify(_bound(spark, root))
    for name, rows in classified.items():
        CL.kept_rows(rows).select(*SPECS[name].columns).write.mode("errorifexists").parquet(f"{out_dir}/kept/{name}")
        _with_rules(rows, name).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{name}")
    return reduce(DataFrame.unionByName, [CL.summary(classified[n], n) for n in SHOP_NAMES])


# All-or-nothing refresh -------------------------------------------------


def refresh(
    spark: SparkSession, root: str, target: str, run_label: str = "refresh", producer: str = M.DEFAULT_PRODUCER
) -> dict:
    """Publish the kept rows of all five tables, typed, as one new load."""
    return publish_clean(spark, _bound(spark, root), target, run_label, producer)


def publish_clean(
    spark: SparkSession,
    bound: dict[str, DataFrame],
    target: str,
    run_label: str,
    producer: str = M.DEFAULT_PRODUCER,
    quarantine: bool = False,
) -> dict:
    """Publish the kept rows of five bound raw tables; with ``quarantine``, the others lie
    beside them with the rules that they broke.

    The load id is the input fingerprint: a rerun after a stop at any moment
    either finds the completed load or writes a fresh attempt; nothing is
    appended to a partial table."""
    manifest = manifest_row(bound, run_label, producer)
    load_id = manifest.first()["source_sha1"]
    if PUB.completed_load(spark, target, load_id):
        return PUB.announce(spark, target, load_id)
    classified = classify(bound)
    tables = {n: typed(CL.kept_rows(classified[n]).select(*SPECS[n].columns), n) for n in SHOP_NAMES}
    if quarantine:
        tables |= {f"quarantine/{n}": _with_rules(classified[n], n) for n in SHOP_NAMES}
    return PUB.publish(spark, target, load_id, tables, manifest)


def _with_rules(classified: DataFrame, table: str) -> DataFrame:
    """Quarantined rows as stored, their number of copies and the rules that they broke."""
    return CL.quarantined_rows(classified).select(*SPECS[table].columns, F.col(CL.COUNT).alias("copies"), F.col(CL.RULES).alias("rules"))


def published_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row counts of the load readers now see, and whether it is complete."""
    info = PUB.latest_load(spark, target)
    frames = []
    for n in SHOP_NAMES:
        if info:
            df = spark.read.parquet(f"{info['path']}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
            frames.append(df.select(F.lit(n).alias("table_name"), "row_count", F.lit(True).alias("load_complete")))
        else:
            frames.append(
                spark.range(1).select(
                    F.lit(n).alias("table_name"), F.lit(0).cast("bigint").alias("row_count"), F.lit(False).alias("load_complete")
                )
            )
    return reduce(DataFrame.unionByName, frames)


def atomic_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or stable_dir(spark, "loads", f"refresh-{_root_id(root)}")
    refresh(spark, root, target)
    return published_counts(spark, target)


# Cascading delete -------------------------------------------------------


def cascade_delete_tables(shop: Shop) -> dict[str, DataFrame]:
    """Current tables without inactive users and everything that hangs off
    them (orders, then those orders' lines and payments)."""
    deleted_users = shop.users.filter(F.col("is_active") == "false").select("user_id")
    # Hot keys are counted once on the raw tables: a scan of one column each.
    hot_users = hot_keys(shop.raw("customer_orders"), "user_id")
    hot_item_orders = hot_keys(shop.raw("order_items"), "order_id")
    hot_payment_orders = hot_keys(shop.raw("payments"), "order_id")
    marked_users = deleted_users.withColumn("_deleted", F.lit(True))
    orders = stored(salted_join(shop.orders, marked_users, "user_id", "left", hot=hot_users), "marked-orders")  # read by three tables
    deleted_orders = orders.where("_deleted").select("order_id")
    return {
        "users": shop.users.join(deleted_users, "user_id", "left_anti"),
        "products": shop.products,
        "customer_orders": orders.where("_deleted is null").drop("_deleted"),
        "order_items": salted_join(shop.items, deleted_orders, "order_id", "left_anti", hot=hot_item_orders),
        "payments": salted_join(shop.payments, deleted_orders, "order_id", "left_anti", hot=hot_payment_orders),
    }


def cascade_delete(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Remove inactive users with their orders, lines and payments; write the
    reduced tables as a new data set and report removed and remaining rows."""
    out_dir = out_dir or new_output_dir(spark, "cascade_delete")
    shop = Shop(spark, root)
    reduced = cascade_delete_tables(shop)
    for name, df in reduced.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    # There is one current row for each key, so only the keys need to be counted.
    counts = [
        shop.raw(name).select(SPECS[name].key).distinct()
        .agg(F.count(F.lit(1)).alias("before"))
        .select(F.lit(name).alias("table_name"), "before")
        .join(
            spark.read.parquet(f"{out_dir}/{name}.parquet").agg(F.count(F.lit(1)).alias("remaining")).select(
                F.lit(name).alias("table_name"), "remaining"
            ),
            "table_name",
        )
        for name in SHOP_NAMES
    ]
    return reduce(DataFrame.unionByName, counts).select(
        "table_name", (F.col("before") - F.col("remaining")).alias("removed"), "remaining"
    )


# Exports ----------------------------------------------------------------


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export current users as CSV (header, declared column order) and read
    the export back as text."""
    out_dir = out_dir or new_output_dir(spark, "csv_round_trip")
    cols = list(SPECS["users"].columns)
    files.write_csv(Shop(spark, root).users, f"{out_dir}/users", cols)
    return files.read_csv(spark, f"{out_dir}/users", cols)


def json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export current payments as JSON Lines with sorted keys and explicit
    nulls; return each payment's line."""
    out_dir = out_dir or new_output_dir(spark, "json_export")
    payments = Shop(spark, root).payments.select(*SPECS["payments"].columns)
    lines = checkpointed(payments.select("payment_id", files.json_lines(payments)))
    lines.select("json_line").write.mode("overwrite").text(f"{out_dir}/payments")
    return lines


def current_views(spark: SparkSession, root: str) -> None:
    """Register the typed current tables as temp views under their names."""
    shop = Shop(spark, root)
    for name in SHOP_NAMES:
        typed(shop.current(name), name).createOrReplaceTempView(name)




DEFAULT_STATEMENT_FILE = "cohort_lifetime_value.sql"


def default_statement() -> str:
    from pathlib import Path

    return (Path(__file__).parent / "sql" / DEFAULT_STATEMENT_FILE).read_text(encoding="utf-8")


def sql_query(
    spark: SparkSession,
    root: str,
    statement: str | None = None,
    out_dir: str | None = None,
    statement_file: str | None = None,
) -> DataFrame:
    """Run one SQL statement over the typed current tables (registered as
    temp views under their names) and export the result as CSV and JSON.
    The statement is given as text or as a file that Spark can read. Without
    either, runs the cohort lifetime value query."""
    out_dir = out_dir or new_output_dir(spark, "sql_query")
    if statement_file:
        statement = statement_text(spark, statement_file)
    current_views(spark, root)
    return exported(spark.sql(statement or default_statement()), out_dir)


def statement_text(spark: SparkSession, file: str) -> str:
    """The SQL statement in a file that Spark can read."""
    return spark.read.text(file, wholetext=True).first()["value"].strip().rstrip(";")


def exported(result: DataFrame, out_dir: str) -> DataFrame:
    """The rows, computed once and written as CSV and as JSON records."""
    result = checkpointed(result)
    files.write_csv(result, f"{out_dir}/csv")
    files.write_json(result, f"{out_dir}/json")
    return result


# From CSV exports to an answer ------------------------------------------


def export_shop(spark: SparkSession, root: str, folder: str) -> None:
    """Write the raw rows of the five tables as CSV exports."""
    for name, rows in _raw(spark, root).items():
        files.write_csv(rows.drop(POS), f"{folder}/{name}.csv", mode="errorifexists")


def csv_shop_refresh(
    spark: SparkSession,
    root: str,
    exports: str | None = None,
    statement_file: str | None = None,
    target: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the clean rows of five CSV exports and answer a question from them.

    ``exports`` holds one CSV file or folder for each table; without it, the tables of
    ``root`` are exported first. The statement in ``statement_file`` (by default
    the cohorts' lifetime value) reads the published tables under their names; its rows are
    exported as CSV and JSON and returned. Nothing is written when an export is absent."""
    out_dir = out_dir or new_output_dir(spark, "csv_shop_refresh")
    if exports is None:
        exports = f"{out_dir}/exports"
        export_shop(spark, root, exports)
    require_tables(spark, exports, SHOP_NAMES, ("csv",))
    target = target or stable_dir(spark, "loads", f"csv-{_root_id(root)}")
    # Parsed once; the checks read the rows several times.
    bound = {n: bind_columns(stored(read_raw_csv(spark, table_path(exports, n, "csv")), f"csv-{n}"), n) for n in SHOP_NAMES}
    load = publish_clean(spark, bound, target, "csv refresh", quarantine=True)
    for name in SHOP_NAMES:
        spark.read.parquet(f"{load['path']}/{name}").createOrReplaceTempView(name)
    return exported(spark.sql(statement_text(spark, statement_file) if statement_file else default_statement()), out_dir)
