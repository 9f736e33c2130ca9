"""Session settings and shared storage locations."""

from __future__ import annotations

from chargewise import session


def test_required_settings_are_applied(spark):
    session.apply_required_conf(spark)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_shared_root_comes_from_the_checkpoint_setting(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
    assert first != second and first.startswith(root + "/chargewise/x-")


def test_package_is_shipped_once_per_context(spark):
    session.ship_package(spark)
    before = len(session._SHIPPED)
    session.ship_package(spark)
    assert len(session._SHIPPED) == before
