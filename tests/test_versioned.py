"""Stored tables under change: moved rows, emptied parts, repeated batches and stops before the commit."""

import datetime as dt

import pytest

from tessera.plans.ingest import feature_store, merge_order_batch
from tessera.sources.versioned import VersionedTable

SCHEMA = "id long, month date, x string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, "date_format(month, 'yyyy-MM')")


def rows(spark, *given):
    return spark.createDataFrame([(i, m and dt.date(2024, m, 1), x) for i, m, x in given], SCHEMA)


def stored(table):
    return sorted((r["id"], r["month"] and r["month"].month, r["x"]) for r in table.read().collect())


def test_row_leaves_an_otherwise_empty_month(spark, table):
    table.upsert(rows(spark, (1, 1, "a"), (2, 2, "a"), (3, None, "a")), ["id"], 0)
    table.upsert(rows(spark, (1, 2, "b"), (3, 1, "b")), ["id"], 1)
    assert stored(table) == [(1, 2, "b"), (2, 2, "a"), (3, 1, "b")]
    table.upsert(rows(spark, (3, 2, "c")), ["id"], 2)
    assert stored(table) == [(1, 2, "b"), (2, 2, "a"), (3, 2, "c")]


def test_repeated_batch_and_stop_before_the_commit(spark, table):
    first = rows(spark, (1, 1, "a"), (2, 2, "a"))
    table.upsert(first, ["id"], 0)
    table.upsert(first, ["id"], 0)
    before = stored(table)
    assert before == [(1, 1, "a"), (2, 2, "a")]
    table.upsert(rows(spark, (1, 2, "lost")), ["id"], 1, commit=False)
    assert stored(table) == before and table.batches() == {0}
    again = VersionedTable(spark, table.path, SCHEMA, "date_format(month, 'yyyy-MM')")  # as after a restart
    again.upsert(rows(spark, (1, 2, "b")), ["id"], 1)
    assert stored(table) == [(1, 2, "b"), (2, 2, "a")] and table.batches() == {0, 1}


def test_replacing_the_whole_table(spark, table):
    assert stored(table) == [] and table.batches() == set()
    table.replace(rows(spark, (1, 1, "a"), (2, 2, "a")), None, 0)
    table.replace(rows(spark, (5, 3, "b")), None, 1)
    assert stored(table) == [(5, 3, "b")]
    table.replace(rows(spark), None, 2)
    assert stored(table) == [] and table.batches() == {0, 1, 2}


def test_feature_table_follows_an_order_to_another_month(spark, tmp_path):
    frame = spark.createDataFrame
    store = feature_store(spark, str(tmp_path))

    def deliver(batch, bought):
        purchases = frame([("o1", "c1", "delivered", bought, None, bought)],
                          "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                          "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
        merge_order_batch(store, batch, purchases,
                          frame([("o1", "p1", 5.0, 1.0)] * 2, "order_id string, product_id string, price double, freight_value double"),
                          frame([("p1", 300.0)], "product_id string, product_weight_g double"),
                          frame([("o1", 6.0)], "order_id string, payment_value double"),
                          frame([("o1", "r1", bought, 4)], "order_id string, review_id string, review_creation_date timestamp_ntz, review_score int"),
                          frame([("c1", "person")], "customer_id string, customer_unique_id string"))

    deliver(0, dt.datetime(2024, 1, 5))
    deliver(1, dt.datetime(2024, 3, 5))
    [row] = store.read().collect()
    assert (row["purchase_month"], row["n_items"], row["payment_value"], row["customer_unique_id"]) == (dt.date(2024, 3, 1), 1, 6.0, "person")
