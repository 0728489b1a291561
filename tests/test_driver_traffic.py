"""Jobs that fit models keep their input table; large tables are not sent through the driver. The tables are empty."""

import pytest

from tessera.plans import segmentation
from tessera.plans.ingest import order_features
from tessera.sources.tables import SCHEMAS


class Given(Exception):
    """Carries the table that a job hands to its model."""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("purchases", "order_items", "order_payments", "order_reviews", "customers", "products"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("module", "model", "job"), [
    (segmentation, "best_kmeans", segmentation.rfm_kmeans_segments),
    (segmentation, "best_kmeans", segmentation.customer_cluster_profiles)
    ])
def test_models_do_not_read_the_stored_tables_again(spark, root, monkeypatch, module, model, job):
    def take(df, *_):
        raise Given(df)

    monkeypatch.setattr(module, model, take)
    with pytest.raises(Given) as given:
        job(spark, root)
    assert not [f for f in given.value.args[0].inputFiles() if "purchases" not in f]


def test_order_features_broadcast_nothing(spark, root):
    tables = [spark.read.parquet(f"{root}/{name}.parquet")
              for name in ("purchases", "order_items", "products", "order_payments", "order_reviews", "customers")]
    assert "Broadcast" not in order_features(*tables)._jdf.queryExecution().executedPlan().toString()
