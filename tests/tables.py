"""Small hand-made bundles for edge-case tests. All names, phones and amounts are made up."""

from __future__ import annotations

from tablespoon.schema import ALL_TABLES, spec
from tablespoon.sources.tables import Tables

STATUSES = [(1, "Новый"), (2, "На кухне"), (3, "Собран"), (4, "У курьера"), (5, "Вручён"), (6, "Отменён")]


def bundle(spark, **rows) -> Tables:
    """A bundle of every table; tables not given are empty (statuses default to the six)."""
    rows.setdefault("statuses", STATUSES)
    frames = {
        name: spark.createDataFrame(rows.get(name, []), spec(name).schema) for name in ALL_TABLES
    }
    return Tables(spark, frames)
