from pyspark.sql import SparkSession

from adpulse import session


def test_partitions_follow_input_size_and_cores():
    small = session.cluster_settings(10 * 2**20, executors=2, cores_per_executor=4)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = session.cluster_settings(100 * 2**40, executors=1000, cores_per_executor=8)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_settings_apply_to_a_builder():
    builder = session.apply(SparkSession.builder, {"spark.sql.adaptive.enabled": "true"})
    assert builder is not None
