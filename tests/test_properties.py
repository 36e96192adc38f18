"""Laws that hold for any input: row counts, partitioning independence, idempotent merges."""

import datetime as dt

from builders import table
from compare import data_root, diff, rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfcast.operators import reviews
from shelfcast.operators.dedup import dedup_signal
from shelfcast.plans import panel_jobs, scoring, scoring_jobs
from shelfcast.sources.schemas import KEY
from shelfcast.sources.tables import load_catalog


def test_panel_keeps_every_sales_row(spark):
    root = data_root("odd")
    t = load_catalog(spark, root)
    assert panel_jobs.build_daily_panel(spark, root).count() == t["sales_history"].count()


def test_scoring_ignores_partitioning(spark):
    root = data_root("odd")
    t = load_catalog(spark, root)
    base = rows_of_spark(scoring.dashboard(scoring.stand_in_scored(t)))
    t2 = dict(t)
    t2["sales_history"] = t["sales_history"].repartition(13, "product_id")
    t2["feature_store"] = t["feature_store"].repartition(5)
    other = rows_of_spark(scoring.dashboard(scoring.stand_in_scored(t2)))
    assert diff(base, other) is None


def test_risks_never_both_and_demand_not_negative(spark):
    dash = scoring_jobs.dashboard_rows(spark, data_root("odd"))
    bad = dash.filter(
        (F.col("stockout_risk") & F.col("overstock_risk")) | (F.col("adjusted_demand") < 0) | (F.col("predicted_units") < 0)
    )
    assert bad.count() == 0


values = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2), st.one_of(st.none(), st.floats(0, 1, allow_nan=False))),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_first_arrival_matches_brute_force(spark, rows):
    data = [dict(date=dt.date(2024, 1, 1 + d), store_id=s, product_id=1, value=v) for d, s, v in rows]
    df = table(spark, "feature_store", data)
    got = {(r["date"], r["store_id"]): r["feature_store_score"] for r in dedup_signal(df, "s", KEY).withColumnRenamed("s", "feature_store_score").collect()}
    want = {}
    for r in data:
        want.setdefault((r["date"], r["store_id"]), r["value"])
    assert got == want


def _decisions(spark, rows):
    # Made-up review decisions for the test.
    data = [
        dict(date=dt.date(2024, 1, 1), store_id=k, product_id=1, predicted_units=1.0, adjusted_units=float(i),
             status="edited", reviewed_at=None if t is None else dt.datetime(2024, 1, 1, t))
        for i, (k, t) in enumerate(rows)
    ]
    return table(spark, "reviewer_edits", data), data


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=25))
def test_latest_decision_matches_brute_force(spark, rows):
    df, data = _decisions(spark, rows)
    got = {r["store_id"]: r["adjusted_units"] for r in reviews.latest_reviews(df).collect()}
    want = {}
    for i, r in enumerate(data):
        rank = (r["reviewed_at"] is not None, r["reviewed_at"] or dt.datetime.min, i)
        if r["store_id"] not in want or rank >= want[r["store_id"]][0]:
            want[r["store_id"]] = (rank, r["adjusted_units"])
    assert got == {k: v[1] for k, v in want.items()}


def test_upsert_is_idempotent(spark, scratch):
    df, _ = _decisions(spark, [(0, 1), (1, None), (0, 3), (2, 2)])
    first = rows_of_spark(reviews.upsert_batch(spark, df, 0, scratch))
    again = rows_of_spark(reviews.upsert_batch(spark, df, 1, scratch))
    assert diff(first, again) is None
    log = spark.read.parquet(f"{scratch}/decision_log")
    assert log.count() == 8
    replay = rows_of_spark(reviews.upsert_batch(spark, df, 1, scratch))
    assert diff(first, replay) is None and spark.read.parquet(f"{scratch}/decision_log").count() == 8


def test_prereduced_side_tables_give_the_same_panel(spark, scratch):
    from shelfcast.plans.panel import build_daily_panel, reduce_side_tables

    t = load_catalog(spark, data_root("sf0.001"))
    sides = {}
    for name, reduced in reduce_side_tables(t).items():
        reduced.write.parquet(f"{scratch}/{name}")
        sides[name] = spark.read.parquet(f"{scratch}/{name}")
    direct = rows_of_spark(build_daily_panel(t))
    prepared = rows_of_spark(build_daily_panel(t, sides=sides))
    assert diff(direct, prepared) is None
