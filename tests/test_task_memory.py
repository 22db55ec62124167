"""Steps that widen their rows keep all their shuffle partitions, so that one task holds a small share."""

from tooltally.plans import reports


def test_spend_series_keeps_its_partitions(spark, small_dir):
    assert reports.spend_anomaly_flags(spark, small_dir).rdd.getNumPartitions() == 8


def test_version_history_keeps_its_partitions(spark, small_dir):
    assert reports.daily_table_versions(spark, small_dir).rdd.getNumPartitions() == 8
