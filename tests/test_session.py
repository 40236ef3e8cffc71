"""Sessions that the jobs derive from the caller's."""

from deskhouse.session import small_splits


def test_small_splits_keep_the_other_settings(spark):
    name, size = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    session = small_splits(spark)
    assert session.conf.get(name) == spark.conf.get(name)
    assert session.conf.get(size) == str(16 << 20) and spark.conf.get(size) == before
