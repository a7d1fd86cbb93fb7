"""Loading under relational constraints, compared with loading row by row."""

import os
from collections import Counter

import pytest

from tablespoon.operators import quality
from tablespoon.plans.constraints import LOAD_ORDER, enforce_constraints
from tablespoon.schema import CORE_TABLES, FOREIGN_KEYS, SPECS
from tablespoon.session import new_run_folder
from tablespoon.sources.tables import Tables

from .tables import bundle


def load_row_by_row(t: Tables) -> dict[str, Counter]:
    loaded, counts = {}, {}
    for name in (n for group in LOAD_ORDER for n in group):
        spec = SPECS[name]
        rows = {tuple(1 if c == "quantity" and name == "order_items" and r[c] is None else r[c] for c in spec.columns) for r in t[name].collect()}
        taken, loaded[name], counts[name] = set(), set(), Counter()
        for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
            r = dict(zip(spec.columns, row))
            keys = {(k, tuple(r[c] for c in k)) for k in (spec.key, *spec.unique)}
            if any(r[c] is None for c in spec.required) or any(len(r[c] or "") > n for c, n in spec.max_length.items()):
                counts[name]["bad_fields"] += 1
            elif any(child == name and r[column] not in loaded[parent] for child, column, parent in FOREIGN_KEYS):
                counts[name]["bad_references"] += 1
            elif keys & taken:
                counts[name]["repeated_keys"] += 1
            else:
                taken |= keys
                loaded[name].add(row[0])
                counts[name]["rows_loaded"] += 1
    return counts


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_equals_loading_row_by_row(spark, scale):
    t = Tables.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    out = new_run_folder(spark, "constraints-test")
    got = {r["table_name"]: r.asDict() for r in enforce_constraints(t, out).collect()}
    expected = load_row_by_row(t)
    assert list(got) == list(CORE_TABLES)
    for name, row in got.items():
        assert Counter({k: v for k, v in row.items() if k not in ("table_name", "rows_read") and v}) == expected[name], name
        assert row["rows_read"] == sum(expected[name].values())
        refused = spark.read.parquet(f"{out}/quarantine/{name}.parquet")
        assert refused.count() == row["rows_read"] - row["rows_loaded"]
        assert refused.where("cause is null or table_name is null").isEmpty()
    clean = Tables.from_folder(spark, f"{out}/snapshot")
    assert quality.data_quality_audit(clean).isEmpty()


def test_a_refused_row_blocks_no_other(spark):
    """Courier 2 repeats 1's phone, so its car number stays free for 3, whose phone 4 then lacks.

    Phones and car numbers are made up for the test.
    """
    def courier(key, phone, car):
        return key, phone, "Имя", "Тест", car, None, None, True

    t = bundle(
        spark,
        couriers=[courier(1, "p1", "c1"), courier(2, "p1", "c2"), courier(3, "p3", "c2"), courier(4, "p3", "c4"), courier(5, "p5", "c4")],
        deliveries=[(1, 9, 1, None, None, None, None)],
    )
    out = new_run_folder(spark, "constraints-test")
    got = {r["table_name"]: r for r in enforce_constraints(t, out).collect()}
    loaded = spark.read.parquet(f"{out}/snapshot/couriers.parquet")
    assert sorted(r["courier_id"] for r in loaded.collect()) == [1, 3, 5]
    assert got["couriers"]["repeated_keys"] == 2
    assert got["deliveries"]["bad_references"] == 1
    assert got["reviews"]["rows_read"] == 0
