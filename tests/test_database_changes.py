"""Exported changes, applied to the old tables in their order, give the new ones."""

from collections import Counter

from tablespoon.plans import database_changes as plan
from tablespoon.schema import CORE_TABLES, FOREIGN_KEYS, SPECS
from tablespoon.session import new_run_folder
from tablespoon.sources.tables import Tables

from .tables import bundle


def as_text(df):
    return [tuple(r) for r in df.select(*(df[c].cast("string") for c in df.columns)).collect()]


def test_applied_changes_give_the_new_tables(spark, small_dir):
    out = new_run_folder(spark, "changes-test")
    counts = {r[0]: tuple(r)[1:] for r in plan.export_database_changes(spark, small_dir, out).collect()}
    assert set(counts) == set(CORE_TABLES) and counts["food_orders"][0] > 0 and counts["food_orders"][2] > 0
    before, after = (Tables.from_folder(spark, f"{out}/update/{f}") for f in ("ingested", "snapshot"))
    for table in CORE_TABLES:
        changed = {
            kind: spark.read.parquet(f"{out}/changes/{plan.set_name(kind, table)}.parquet")
            for kind in ("insert", "update", "delete")
            if (kind, table) != ("update", "order_items")
        }
        inserted = as_text(changed["insert"])
        if table == "order_items":
            rows = Counter(as_text(before[table])) - Counter(as_text(changed["delete"])) + Counter(inserted)
            assert rows == Counter(as_text(after[table]))
            assert counts[table] == (len(inserted), 0, changed["delete"].count(), 0)
            continue
        rows = {r[0]: r for r in as_text(before[table])}
        updates = changed["update"].collect()
        for key, values in updates:
            assert values
            old = dict(zip(SPECS[table].columns, rows[str(key)]))
            assert all(old[c] != v for c, v in values.items())
            rows[str(key)] = tuple((old | values).values())
        for (key,) in as_text(changed["delete"]):
            del rows[key]
        assert not rows.keys() & {r[0] for r in inserted}
        assert sorted([*rows.values(), *inserted], key=str) == sorted(as_text(after[table]), key=str), table
        assert counts[table] == (len(inserted), len(updates), changed["delete"].count(), sum(len(u[1]) for u in updates))


def test_parents_come_first_in_and_last_out():
    for child, _, parent in FOREIGN_KEYS:
        assert plan.set_name("insert", parent) < plan.set_name("insert", child)
        assert plan.set_name("delete", parent) > plan.set_name("delete", child)


def test_equal_tables_and_changes_to_null(spark):
    old = bundle(spark, couriers=[(1, "5", "A", "B", "c", None, None, True)], order_items=[(1, 1, 2, None)] * 2)
    new = bundle(spark, couriers=[(1, "5", "A", "b", None, None, None, True)], order_items=[(1, 1, 2, None)])
    out = new_run_folder(spark, "changes-test")
    counts = {r[0]: tuple(r)[1:] for r in plan.write_database_changes(old, new, out).collect()}
    assert counts.pop("couriers") == (0, 1, 0, 2) and counts.pop("order_items") == (0, 0, 1, 0)
    assert set(counts.values()) == {(0, 0, 0, 0)}
    (update,) = spark.read.parquet(f"{out}/changes/{plan.set_name('update', 'couriers')}.parquet").collect()
    assert update["new_values"] == {"last_name": "b", "car_number": None}
