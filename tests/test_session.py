"""Tasks over the retail tables stay bounded as the tables grow."""

from shelfcast.session import TASK_SIZES
from shelfcast.sources.tables import read_table


def _parts(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_dealt_into_many_parts_unless_the_session_says_otherwise(spark, scratch):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "4")
    sales = read_table(own, scratch, "sales_history")
    assert ", 2000)" in _parts(sales.repartition("store_id"))

    chosen = spark.newSession()
    for name, value in zip(TASK_SIZES, ("4m", "6", "5m")):
        chosen.conf.set(name, value)
    read_table(chosen, scratch, "sales_history")
    assert [chosen.conf.get(name) for name in TASK_SIZES] == ["4m", "6", "5m"]
