"""Reading some days of the quote lake."""

import datetime as dt

from tickerlake import schemas
from tickerlake.streaming.loaders import read_lake


def test_a_week_opens_only_its_months(spark, scratch_dir):
    days = [dt.date(2023, 12, 30) + dt.timedelta(days=i) for i in range(100)]
    rows = [("A", 1.0, 0.0, 0.0, str(day), f"{day:%Y}", f"{day:%m}") for day in days]
    rows.append(("A", 1.0, 0.0, 0.0, "2024-02-30", None, None))  # made up: no such day
    path = f"{scratch_dir}/lake"
    spark.createDataFrame(rows, schemas.QUOTE_LAKE).write.partitionBy("Year", "Month").parquet(path)
    first, last = dt.date(2024, 1, 29), dt.date(2024, 2, 4)
    week = read_lake(spark, path, first, last)
    assert sorted(r.Date for r in week.collect()) == [str(d) for d in days if first <= d <= last]
    files = {r.f.rsplit("/", 2)[-2] for r in week.selectExpr("input_file_name() AS f").collect()}
    assert files == {"Month=01", "Month=02"}
    scan = next(line for line in week._jdf.queryExecution().executedPlan().toString().splitlines()
                if "FileScan" in line)
    partition_filters = scan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "Month" in partition_filters and "2024-01" in partition_filters
    assert read_lake(spark, path, first=last).count() == sum(d >= last for d in days)
    assert read_lake(spark, path, last=first).count() == sum(d <= first for d in days)
    assert read_lake(spark, path).count() == len(rows)
