"""Scale settings."""

from marketlens.session import MB, scale_settings


def test_partitions_follow_volume():
    small = scale_settings(10 * MB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    # A small aggregate of any input: a few tasks per core.
    assert scale_settings(10 * MB, cores=8000)["spark.sql.shuffle.partitions"] == "16000"
    big = scale_settings(10 * 1024**4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 40960
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
