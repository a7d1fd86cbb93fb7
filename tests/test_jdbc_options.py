"""The range-partitioning options of the database reader (no database needed)."""

from tablespoon.sources.jdbc import key_range_options


def test_ranges_cover_the_keys_and_never_exceed_them():
    assert key_range_options(1, 1000, 8) == {
        "lowerBound": "1", "upperBound": "1001", "numPartitions": "8",
    }
    assert key_range_options(5, 7, 100)["numPartitions"] == "3"


def test_an_empty_table_is_read_in_one_piece():
    assert key_range_options(None, None, 8) == {}
