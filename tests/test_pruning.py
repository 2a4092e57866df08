"""Views, lookups and updates prune the files and row groups they do not need."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from taktline.jobs import incremental
from taktline.jobs.warehouse import ID_LOOKUP_WRITE_OPTIONS, Warehouse
from taktline.schema import DOWNTIME_SUMMARY
from tests.rows import at, make_df, make_reading, make_status_readings
from tests.scans import only_days_readable

MINUTES_PER_DAY = 24 * 60
ROW_GROUP_SIZE = 200

# Scatter the IDs so that each row group's min/max statistics span nearly the full ID range.
ROWS = [
    make_reading(
        machine_id,
        day * MINUTES_PER_DAY + minute,
        temperature=60.0 + minute % 3 if minute else 99.0,
        units_produced=day + 1,
    )
    for day in range(3)
    for machine_id in "ABCD"
    for minute in range(500)
]
ROWS = [{**row, "id": 2 * (index * 3701 % 6007)} for index, row in enumerate(ROWS)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            ID_LOOKUP_WRITE_OPTIONS,
            "parquet.block.row.count.limit",
            str(ROW_GROUP_SIZE),
        )
        warehouse.readings.replace(make_df(spark, ROWS))
    return warehouse


def test_retracting_longest_stoppage_reads_only_affected_partition(spark, tmp_path):
    daily_patterns = ["RDDR", "RDDDDDR", "RDDDRDDDR"]
    rows = [
        row
        for day, pattern in enumerate(daily_patterns)
        for row in make_status_readings("A", pattern, day * MINUTES_PER_DAY)
    ] + make_status_readings("B", "RDR", MINUTES_PER_DAY)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.readings.replace(make_df(spark, rows))
    incremental.update_downtime(warehouse)
    mislabeled_df = warehouse.current_readings("day").filter(
        "day = '2024-01-02' AND status = 'DOWN'"
    )
    warehouse.readings.upsert(mislabeled_df.withColumn("status", lit("RUNNING")))
    with only_days_readable(warehouse.readings, "2024-01-02"):
        with only_days_readable(incremental.stoppages_table(warehouse), "2024-01-02"):
            incremental.update_downtime(warehouse)
    summary_df = (
        incremental.downtime_summary_table(warehouse).read().select(*DOWNTIME_SUMMARY)
    )
    assert summary_df.collect() == [("A", 3, 8, 2.7, 3)]
