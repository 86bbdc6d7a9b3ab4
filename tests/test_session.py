"""Cluster settings: partition sizing and applying them to a session."""

from __future__ import annotations

from rentwise.session import GIB, apply_settings, cluster_settings


def test_shuffle_partitions_follow_the_input_size():
    assert cluster_settings()["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(10 * GIB)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(5_000 * GIB + 1)["spark.sql.shuffle.partitions"] == "5001"
    assert cluster_settings(100 * 1024 * GIB)["spark.sql.shuffle.partitions"] == "102400"


def test_settings_apply_to_a_running_session(spark):
    settings = cluster_settings()
    settings.pop("spark.sql.streaming.stateStore.providerClass")
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        apply_settings(spark, settings)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
