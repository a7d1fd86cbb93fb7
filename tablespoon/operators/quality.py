"""Record cleaning and data-quality audits.

The edit form's per-record rules become whole-table jobs: each returns the
cleaned rows with an ``errors`` array naming the failing fields (in a fixed
order) and a ``valid`` flag. The audits check the keys, references, required
fields and lengths that the schema declares but Parquet does not enforce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablespoon.functions.expressions import blank_to_null, cooking_minutes, strip_ws
from tablespoon.operators.common import unique_lines, unique_orders, unique_requests
from tablespoon.schema import CORE_TABLES, FOREIGN_KEYS, SPECS
from tablespoon.sources.tables import Tables, empty_table

MAX_QUANTITY = 10


def _errors(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )


def _missing_text(column: Column) -> Column:
    return column.isNull() | (column == "")


def _missing_id(column: Column) -> Column:
    return column.isNull() | (column == 0)


def _with_valid(df: DataFrame) -> DataFrame:
    return df.withColumn("valid", F.size("errors") == 0)


def _strip_all(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    cleaned = df.select(key, *[strip_ws(f).alias(f) for f in fields])
    errors = _errors(*[(f, _missing_text(F.col(f))) for f in fields])
    return _with_valid(cleaned.withColumn("errors", errors))


def validate_customers(t: Tables) -> DataFrame:
    return _strip_all(t.customers, "customer_id", ["phone_number", "first_name", "last_name"])


def validate_couriers(t: Tables) -> DataFrame:
    return _strip_all(
        t.couriers, "courier_id", ["phone_number", "first_name", "last_name", "car_number"]
    )


def validate_restaurants(t: Tables) -> DataFrame:
    rating = F.col("rating")
    cleaned = t.restaurants.select(
        "restaurant_id",
        strip_ws("name").alias("name"),
        strip_ws("location").alias("location"),
        F.when(rating != 0, rating).alias("rating"),
        ((rating > 5) | (rating < 0)).alias("_bad_rating"),
    )
    errors = _errors(
        ("name", _missing_text(F.col("name"))),
        ("location", _missing_text(F.col("location"))),
        ("rating", F.col("_bad_rating")),
    )
    return _with_valid(cleaned.withColumn("errors", errors).drop("_bad_rating"))


def validate_dishes(t: Tables) -> DataFrame:
    cleaned = t.dishes.select(
        "dish_id",
        "restaurant_id",
        strip_ws("name").alias("name"),
        blank_to_null(strip_ws("description")).alias("description"),
        cooking_minutes("cooking_time").alias("cooking_minutes"),
    )
    errors = _errors(
        ("name", _missing_text(F.col("name"))),
        ("restaurant_id", _missing_id(F.col("restaurant_id"))),
    )
    return _with_valid(cleaned.withColumn("errors", errors))


def validate_orders(t: Tables, cut_to_midnight: bool = False) -> DataFrame:
    orders = unique_orders(t.food_orders, t).select(
        "order_id",
        "customer_id",
        "status_id",
        (F.date_trunc("day", "order_time") if cut_to_midnight else F.col("order_time")).alias(
            "order_time"
        ),
    )
    errors = _errors(
        ("customer_id", _missing_id(F.col("customer_id"))),
        ("status_id", _missing_id(F.col("status_id"))),
    )
    return _with_valid(orders.withColumn("errors", errors))


def request_errors(require_courier: bool = False) -> Column:
    """The order form's checks on a request row, as an errors array."""
    items = F.coalesce(F.col("items"), F.array())
    checks = [
        ("customer_id", _missing_id(F.col("customer_id"))),
        ("items", F.size(items) == 0),
        ("dish_id", F.exists(items, lambda x: _missing_id(x["dish_id"]))),
        (
            "quantity",
            F.exists(
                items,
                lambda x: x["quantity"].isNull()
                | (x["quantity"] < 1)
                | (x["quantity"] > MAX_QUANTITY),
            ),
        ),
    ]
    if require_courier:
        checks.append(("courier_id", _missing_id(F.col("courier_id"))))
    return _errors(*checks)


def validate_order_requests(t: Tables, require_courier: bool = False) -> DataFrame:
    requests = unique_requests(t.order_requests)
    return _with_valid(
        requests.select("request_id", request_errors(require_courier).alias("errors"))
    )


def normalize_cooking_time(t: Tables) -> DataFrame:
    return t.dishes.select(
        "dish_id", "cooking_time", cooking_minutes("cooking_time").alias("minutes")
    )


# Keys audited for repeats: (table, key columns), each table's own key first.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = tuple(
    (name, cols) for name in CORE_TABLES for cols in (SPECS[name].key, *SPECS[name].unique)
)


def audit_unique_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, exact copies included; NULL keys skipped."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        if not t.has(table):
            continue
        df = t[table]
        not_null = None
        for c in cols:
            cond = F.col(c).isNotNull()
            not_null = cond if not_null is None else not_null & cond
        repeats = (
            df.filter(not_null)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        parts.append(
            repeats.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "occurrences",
            )
        )
    return _union(parts, "table_name string, key_columns string, key_value string, occurrences bigint", t)


def _or_empty(t: Tables, name: str) -> DataFrame:
    return t[name] if t.has(name) else empty_table(t.spark, name)


def audit_foreign_keys(t: Tables) -> DataFrame:
    """Dangling child values per foreign key, counted per value before the anti-join.

    Every value dangles when the parent table is absent.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if not t.has(child):
            continue
        parent_key = SPECS[parent].first_column
        per_value = (
            t[child]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = _or_empty(t, parent).select(F.col(parent_key).alias("value"))
        parts.append(
            per_value.join(parents, "value", "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "rows",
            )
        )
    return _union(parts, "table_name string, column_name string, value bigint, rows bigint", t)


def breaks_field_rules(table: str) -> Column:
    """True for rows of ``table`` with a NULL required field or over-long text."""
    bad = F.lit(False)
    for c in SPECS[table].required:
        bad = bad | F.col(c).isNull()
    for c, n in SPECS[table].max_length.items():
        bad = bad | F.coalesce(F.char_length(c) > n, F.lit(False))
    return bad


def audit_schema(t: Tables) -> DataFrame:
    """Missing tables, NULL required fields and over-long text, one pass per table."""
    parts = []
    missing = [name for name in CORE_TABLES if not t.has(name)]
    if missing:
        parts.append(
            t.spark.createDataFrame(
                [("missing_table", name, None, 1) for name in missing],
                "check string, table_name string, column_name string, violations bigint",
            )
        )
    for name in CORE_TABLES:
        if name in missing:
            continue
        spec = SPECS[name]
        checks = [("null_required", c, F.col(c).isNull()) for c in spec.required]
        checks += [
            ("too_long", c, F.char_length(F.col(c)) > n) for c, n in spec.max_length.items()
        ]
        counts = t[name].agg(
            *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(check).alias("check"),
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(f"c{i}").alias("violations"),
                )
                for i, (check, col, _) in enumerate(checks)
            ]
        )
        parts.append(counts.select(F.inline(entries)).filter(F.col("violations") > 0))
    return _union(
        parts, "check string, table_name string, column_name string, violations bigint", t
    )


def data_quality_audit(t: Tables) -> DataFrame:
    """Violations per (check, table, column): the three audits folded into one table."""
    duplicates = (
        audit_unique_keys(t)
        .groupBy("table_name", F.col("key_columns").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("duplicate_key").alias("check"), "table_name", "column_name", "violations")
    )
    orphans = (
        audit_foreign_keys(t)
        .groupBy("table_name", "column_name")
        .agg(F.sum("rows").cast("bigint").alias("violations"))
        .select(F.lit("orphan").alias("check"), "table_name", "column_name", "violations")
    )
    return duplicates.unionByName(orphans).unionByName(audit_schema(t))


def offending_rows(t: Tables) -> dict[str, DataFrame]:
    """The rows behind each finding, per check and table, for writing next to the summary."""
    out: dict[str, DataFrame] = {}
    for table, cols in UNIQUE_KEYS:
        if not t.has(table):
            continue
        dup_keys = (
            t[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
        )
        out[f"duplicate_key/{table}/{'_'.join(cols)}"] = t[table].join(dup_keys, list(cols), "left_semi")
    for child, column, parent in FOREIGN_KEYS:
        if not t.has(child):
            continue
        parents = _or_empty(t, parent).select(F.col(SPECS[parent].first_column).alias(column))
        out[f"orphan/{child}/{column}"] = (
            t[child].filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
        )
    for name in CORE_TABLES:
        if not t.has(name):
            continue
        out[f"schema/{name}"] = t[name].filter(breaks_field_rules(name))
    return out


def audit_orders(t: Tables) -> DataFrame:
    """Existence flags and line count for every order id found in any table."""
    ids = (
        t.food_orders.select("order_id")
        .unionByName(t.order_items.select("order_id"))
        .unionByName(t.deliveries.select("order_id"))
        .unionByName(t.reviews.select("order_id"))
        .filter(F.col("order_id").isNotNull())
        .distinct()
    )
    customers = t.customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    statuses = t.statuses.select("status_id").distinct().withColumn("_s", F.lit(True))
    orders = (
        unique_orders(t.food_orders.select("order_id", "customer_id", "status_id"), t)
        .join(customers, "customer_id", "left")
        .join(statuses, "status_id", "left")
        .select(
            "order_id",
            F.lit(True).alias("order_exists"),
            F.coalesce("_c", F.lit(False)).alias("customer_exists"),
            F.coalesce("_s", F.lit(False)).alias("status_exists"),
        )
    )
    couriers = t.couriers.select("courier_id").distinct().withColumn("_k", F.lit(True))
    first_delivery = (
        t.deliveries.groupBy("order_id")
        .agg(F.min_by("courier_id", "delivery_id").alias("courier_id"))
        .join(couriers, "courier_id", "left")
        .select(
            "order_id",
            F.lit(True).alias("delivery_exists"),
            F.coalesce("_k", F.lit(False)).alias("courier_exists"),
        )
    )
    lines = (
        unique_lines(t.order_items, t)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return ids.join(orders, "order_id", "left").join(first_delivery, "order_id", "left").join(
        lines, "order_id", "left"
    ).select(
        "order_id",
        F.coalesce("order_exists", F.lit(False)).alias("order_exists"),
        F.coalesce("customer_exists", F.lit(False)).alias("customer_exists"),
        F.coalesce("status_exists", F.lit(False)).alias("status_exists"),
        F.coalesce("delivery_exists", F.lit(False)).alias("delivery_exists"),
        F.coalesce("courier_exists", F.lit(False)).alias("courier_exists"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def _union(parts: list[DataFrame], schema: str, t: Tables) -> DataFrame:
    if not parts:
        return t.spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB). WS is the Unicode White_Space set written for RE2.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


def _errors_sql(*checks: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


VALIDATE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, {_strip_sql('phone_number')} AS phone_number,
                  {_strip_sql('first_name')} AS first_name, {_strip_sql('last_name')} AS last_name
           FROM customers),
     e AS (SELECT *, {_errors_sql(
         ('phone_number', "phone_number IS NULL OR phone_number = ''"),
         ('first_name', "first_name IS NULL OR first_name = ''"),
         ('last_name', "last_name IS NULL OR last_name = ''"))} AS errors FROM c)
SELECT *, len(errors) = 0 AS valid FROM e
"""
VALIDATE_COURIERS_SQL = f"""
WITH c AS (SELECT courier_id, {_strip_sql('phone_number')} AS phone_number,
                  {_strip_sql('first_name')} AS first_name, {_strip_sql('last_name')} AS last_name,
                  {_strip_sql('car_number')} AS car_number
           FROM couriers),
     e AS (SELECT *, {_errors_sql(
         ('phone_number', "phone_number IS NULL OR phone_number = ''"),
         ('first_name', "first_name IS NULL OR first_name = ''"),
         ('last_name', "last_name IS NULL OR last_name = ''"),
         ('car_number', "car_number IS NULL OR car_number = ''"))} AS errors FROM c)
SELECT *, len(errors) = 0 AS valid FROM e
"""
VALIDATE_RESTAURANTS_SQL = f"""
WITH c AS (SELECT restaurant_id, {_strip_sql('name')} AS name,
                  {_strip_sql('location')} AS location,
                  CASE WHEN rating <> 0 THEN rating END AS rating,
                  rating > 5 OR rating < 0 AS bad
           FROM restaurants),
     e AS (SELECT restaurant_id, name, location, rating, {_errors_sql(
         ('name', "name IS NULL OR name = ''"),
         ('location', "location IS NULL OR location = ''"),
         ('rating', "bad"))} AS errors FROM c)
SELECT *, len(errors) = 0 AS valid FROM e
"""
_INT_RE = f"{_WS}*[+-]?[0-9]+{_WS}*"


def _int_sql(text: str) -> str:
    return f"CAST(regexp_extract({text}, '[+-]?[0-9]+') AS HUGEINT)"


_MINUTES_SQL = f"""CAST(least(greatest(CASE
    WHEN cooking_time IS NULL THEN 30
    WHEN contains(cooking_time, ':') THEN
      CASE WHEN regexp_full_match(split_part(cooking_time, ':', 1), '{_INT_RE}')
            AND regexp_full_match(split_part(cooking_time, ':', 2), '{_INT_RE}')
           THEN {_int_sql("split_part(cooking_time, ':', 1)")} * 60
                + {_int_sql("split_part(cooking_time, ':', 2)")}
           ELSE 30 END
    WHEN regexp_full_match(cooking_time, '{_INT_RE}') THEN {_int_sql('cooking_time')}
    ELSE 30 END, 1), 300) AS INTEGER)"""
NORMALIZE_COOKING_TIME_SQL = f"""
SELECT dish_id, cooking_time, {_MINUTES_SQL} AS minutes FROM dishes
"""
VALIDATE_DISHES_SQL = f"""
WITH c AS (SELECT dish_id, restaurant_id, {_strip_sql('name')} AS name,
                  nullif({_strip_sql('description')}, '') AS description,
                  {_MINUTES_SQL} AS cooking_minutes
           FROM dishes),
     e AS (SELECT *, {_errors_sql(
         ('name', "name IS NULL OR name = ''"),
         ('restaurant_id', "restaurant_id IS NULL OR restaurant_id = 0"))} AS errors FROM c)
SELECT *, len(errors) = 0 AS valid FROM e
"""
VALIDATE_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, status_id, order_time FROM food_orders)
SELECT *, {_errors_sql(
    ('customer_id', "customer_id IS NULL OR customer_id = 0"),
    ('status_id', "status_id IS NULL OR status_id = 0"))} AS errors,
       len(errors) = 0 AS valid
FROM o
"""
VALIDATE_ORDER_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, customer_id, items FROM order_requests),
     e AS (SELECT request_id, {_errors_sql(
         ('customer_id', "customer_id IS NULL OR customer_id = 0"),
         ('items', "len(coalesce(items, [])) = 0"),
         ('dish_id', "len(list_filter(items, lambda x: x.dish_id IS NULL OR x.dish_id = 0)) > 0"),
         ('quantity', "len(list_filter(items, lambda x: x.quantity IS NULL OR x.quantity < 1 "
                      "OR x.quantity > 10)) > 0"))} AS errors FROM r)
SELECT *, len(errors) = 0 AS valid FROM e
"""


def _unique_sql(table: str, cols: tuple[str, ...]) -> str:
    key = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, {key} AS key_value,"
        f" count(*)::BIGINT AS occurrences FROM {table} WHERE {not_null}"
        f" GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    )


AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(_unique_sql(t, c) for t, c in UNIQUE_KEYS)
AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS value,"
    f" count(*)::BIGINT AS rows FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN"
    f" (SELECT {SPECS[parent].first_column} FROM {parent}"
    f" WHERE {SPECS[parent].first_column} IS NOT NULL) GROUP BY {column}"
    for child, column, parent in FOREIGN_KEYS
)
AUDIT_SCHEMA_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [
        f"SELECT 'null_required' AS check, '{name}' AS table_name, '{c}' AS column_name,"
        f" count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {name}"
        for name in CORE_TABLES
        for c in SPECS[name].required
    ]
    + [
        f"SELECT 'too_long', '{name}', '{c}',"
        f" count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {name}"
        for name in CORE_TABLES
        for c, n in SPECS[name].max_length.items()
    ]
) + "\n) WHERE violations > 0"
DATA_QUALITY_AUDIT_SQL = f"""
SELECT 'duplicate_key' AS check, table_name, key_columns AS column_name,
       count(*)::BIGINT AS violations
FROM ({AUDIT_UNIQUE_KEYS_SQL}) GROUP BY table_name, key_columns
UNION ALL
SELECT 'orphan', table_name, column_name, sum(rows)::BIGINT
FROM ({AUDIT_FOREIGN_KEYS_SQL}) GROUP BY table_name, column_name
UNION ALL
SELECT * FROM ({AUDIT_SCHEMA_SQL})
"""
AUDIT_ORDERS_SQL = """
WITH ids AS (SELECT order_id FROM food_orders UNION SELECT order_id FROM order_items
             UNION SELECT order_id FROM deliveries UNION SELECT order_id FROM reviews),
     o AS (SELECT DISTINCT order_id, customer_id, status_id FROM food_orders),
     d AS (SELECT order_id, arg_min_null(courier_id, delivery_id) AS courier_id
           FROM deliveries GROUP BY order_id),
     l AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_items)
           GROUP BY order_id)
SELECT ids.order_id,
       o.order_id IS NOT NULL AS order_exists,
       coalesce(o.customer_id IN (SELECT customer_id FROM customers), false) AS customer_exists,
       coalesce(o.status_id IN (SELECT status_id FROM statuses), false) AS status_exists,
       d.order_id IS NOT NULL AS delivery_exists,
       coalesce(d.courier_id IN (SELECT courier_id FROM couriers), false) AS courier_exists,
       coalesce(l.n, 0)::BIGINT AS line_count
FROM ids LEFT JOIN o ON ids.order_id = o.order_id
         LEFT JOIN d ON ids.order_id = d.order_id
         LEFT JOIN l ON ids.order_id = l.order_id
WHERE ids.order_id IS NOT NULL
"""
