import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tessera.plans import experiments
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming import jobs
from tests.oracle import rows_equal


def _split(src_root, name, parts, dest, which=None):
    """Copies one table into ``parts`` files, in reversed row order, to be read as a stream."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    t = t.take(list(reversed(range(t.num_rows))))
    step = -(-t.num_rows // parts)
    for i in which if which is not None else range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"{name}-{i:03d}.parquet"))


def test_daily_kpis_stream_equals_batch_after_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="kpi-src-")
    out = tempfile.mkdtemp(prefix="kpi-out-")
    _split(odd, "purchases", 6, src, range(3))
    jobs.daily_order_kpis_stream(spark, odd, out_dir=out, source=src, files_per_batch=2)
    # A second run resumes from the checkpoint and picks up only the files added since.
    _split(odd, "purchases", 6, src, range(3, 6))
    got = jobs.daily_order_kpis_stream(spark, odd, out_dir=out, source=src, files_per_batch=3).toPandas()
    want = jobs.daily_order_kpis(read_table(spark, odd, "purchases")).toPandas()
    rows_equal(got, want, ["purchase_date"])
    assert jobs.daily_kpis(spark, out).read().count() == len(want)  # the stored table itself has one row per date


def test_review_dedup_stream_equals_rule(spark, odd):
    src = tempfile.mkdtemp(prefix="rev-src-")
    _split(odd, "order_reviews", 3, src)
    out = tempfile.mkdtemp(prefix="rev-out-")
    got = jobs.review_stream_dedup(spark, odd, out_dir=out, source=src, files_per_batch=1).toPandas()
    assert jobs.current_reviews(spark, out).read().groupBy("review_id", "order_id").count().filter("count > 1").count() == 0
    from tests.oracle import duck
    want = duck(odd).execute(jobs.REVIEW_STREAM_DEDUP_SQL).df()
    rows_equal(got, want, ["review_id", "order_id"])


def _tables(spark, payments):
    """Purchases on three days and payments made up for the test, each table a folder of part files."""
    root = tempfile.mkdtemp(prefix="parts-")
    day = dt.datetime(2021, 3, 1)
    rows = {"purchases": [{"order_id": f"o{i}", "customer_id": f"c{i}", "order_status": "canceled" if i % 5 == 0 else "delivered",
                           "order_purchase_timestamp": day + dt.timedelta(days=i % 3)} for i in range(60)],
            "order_payments": [{"order_id": f"o{i}", "payment_sequential": 1, "payment_type": "credit_card" if i % 4 else "boleto",
                                "payment_installments": 1, "payment_value": 10.0} for i in range(payments)]}
    for name, table in rows.items():
        full = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in table]
        spark.createDataFrame(full, SCHEMAS[name]).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_tables_stored_as_folders(spark):
    root = _tables(spark, 50)
    want = experiments.sequential_ab_monitor(spark, root).toPandas()
    assert want[["conv_a", "conv_b"]].iloc[-1].sum() == 37
    rows_equal(jobs.ab_conversion_stream(spark, root).toPandas(), want, ["day"])
    rows_equal(jobs.daily_order_kpis_stream(spark, root).toPandas(), jobs.daily_order_kpis_batch(spark, root).toPandas(), ["purchase_date"])


def test_conversion_monitor_without_payments(spark):
    root = _tables(spark, 0)
    rows_equal(jobs.ab_conversion_stream(spark, root).toPandas(), experiments.sequential_ab_monitor(spark, root).toPandas(), ["day"])
