from feedlake.operators.model import spread


def test_training_rows_come_in_partitions_of_limited_size(spark):
    rows = spark.range(1000, numPartitions=2)
    assert spread(rows, 1000, 100).rdd.getNumPartitions() == 10
    assert spread(rows, 1000, 500) is rows
