"""Jobs and streams run again in one session after files arrived.

The tables are small copies; the late rows are made up for the tests.
"""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import data_root, diff
from shelfcast.operators import reviews
from shelfcast.plans import scoring_jobs
from shelfcast.sources.schemas import RETAIL_TABLES


@pytest.fixture()
def shop(scratch):
    """A folder of tables whose sales and reviews are folders of one part file, with a backup beside each."""
    for name in RETAIL_TABLES:
        path = os.path.join(data_root("sf0.001"), f"{name}.parquet")
        if name in ("sales_history", "reviewer_edits"):
            os.makedirs(f"{scratch}/{name}.parquet")
            shutil.copy(path, f"{scratch}/{name}.parquet/part-0.parquet")
            shutil.copy(path, f"{scratch}/{name}_backup.parquet")
        else:
            shutil.copy(path, f"{scratch}/{name}.parquet")
    return scratch


def arrive(shop: str, name: str, part: str, change: dict, rows: int = 5) -> None:
    """Another part file: the first rows of the table, changed, the first one twice."""
    table = pq.read_table(f"{shop}/{name}.parquet/part-0.parquet")
    late = [r | change for r in table.slice(0, rows).to_pylist()]
    pq.write_table(pa.Table.from_pylist(late + late[:1], schema=table.schema), f"{shop}/{name}.parquet/{part}.parquet")


def test_outputs_follow_the_files_of_a_running_session(spark, shop):
    before = scoring_jobs.write_forecast_outputs(spark, shop).count()
    arrive(shop, "sales_history", "part-1", {"units_sold": 7777})
    after = scoring_jobs.write_forecast_outputs(spark, shop)
    assert after.count() == before + 6 and after.filter("units_sold = 7777").count() == 6


def test_an_interrupted_replacement_is_finished_on_replay(spark, scratch):
    columns = "date date, store_id bigint, product_id bigint, predicted_units double, adjusted_units double, status string, reviewer_notes string, reviewed_by string, reviewed_at timestamp, _ord bigint"
    row = lambda day, units, at: (dt.date(2024, 1, day), 1, 1, 1.0, units, "edited", "", "rv", dt.datetime(2024, 2, at), at)
    reviews.upsert_batch(spark, spark.createDataFrame([row(1, 5.0, 1), row(2, 6.0, 1)], columns), 0, scratch, "day")
    late = spark.createDataFrame([row(2, 4.0, 2)], columns)
    reviews.upsert_batch(spark, late, 1, scratch, "day")
    shutil.rmtree(f"{scratch}/current/period=2024-01-02")  # as if the run had ended between removal and replacement
    current = reviews.upsert_batch(spark, late, 1, scratch, "day")
    assert sorted((r.date.day, r.adjusted_units) for r in current.collect()) == [(1, 5.0), (2, 4.0)]
