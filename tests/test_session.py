"""The shared working folder comes from the session and is fresh per run."""

from __future__ import annotations

from ovenworks.session import RECOMMENDED_CONF, checkpoint_root, work_dir


def test_work_folders_live_under_the_checkpoint_root_and_are_fresh(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    first, second = work_dir(spark, "sales_etl"), work_dir(spark, "sales_etl")
    assert first != second
    assert first.startswith(root + "/ovenworks/sales_etl/")
    assert work_dir(spark, "sales_etl", "run-7").endswith("/sales_etl/run-7")


def test_session_uses_the_recommended_settings(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]


def test_driver_local_folders():
    from ovenworks.session import is_driver_local

    assert is_driver_local("yarn", "file:/home/me/spark-warehouse/_checkpoints")
    assert is_driver_local("spark://host:7077", "/tmp/warehouse") and is_driver_local("k8s://x", "spark-warehouse")
    assert not is_driver_local("yarn", "hdfs://store/warehouse") and not is_driver_local("local[4]", "file:/tmp/x")
