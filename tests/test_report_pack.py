"""Writing one report as a table and as CSV."""

import os

from tablespoon.plans.report_pack import write_report
from tablespoon.session import new_run_folder


def in_file_order(reader, folder: str) -> list:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [row["n"] for f in parts for row in reader(f"{folder}/{f}").collect()]


def test_table_and_csv_keep_the_order_and_need_no_third_copy(spark):
    out = new_run_folder(spark, "report-test")
    report = spark.range(1000).selectExpr("(id * 7) % 1000 as n").repartition(5).orderBy("n")
    assert write_report(report, out, "numbers").count() == 1000
    assert in_file_order(spark.read.parquet, f"{out}/tables/numbers.parquet") == list(range(1000))
    read_csv = spark.read.option("header", True).schema("n bigint").csv
    assert in_file_order(read_csv, f"{out}/csv/numbers") == list(range(1000))
    assert sorted(os.listdir(out)) == ["csv", "tables"]
