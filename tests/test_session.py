"""Session settings the jobs rely on are applied to sessions created elsewhere."""

from __future__ import annotations

from hitlens.session import REQUIRED_CONF, created_here, scratch_path
from hitlens.sources.tables import Tables


def test_tables_pin_required_settings(spark, sf_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    Tables(spark, sf_dir)
    for k, v in REQUIRED_CONF.items():
        assert spark.conf.get(k) == v


def test_scratch_folders_are_remembered(spark):
    p = scratch_path(spark, "x")
    assert created_here(p) and not created_here(p + "-other")
