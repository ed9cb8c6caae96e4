import pytest

from convlab.workspace import union_in_single_scan, fixed_plans
from tests.query_plans import physical_plan


def test_union_of_parquet_tables_uses_single_scan(spark, tmp_path):
    paths = [str(tmp_path / f"part {i} é+") for i in range(3)]
    for i, path in enumerate(paths):
        spark.range(i).write.parquet(path)
    union_df = union_in_single_scan([spark.read.parquet(path) for path in paths])
    assert physical_plan(union_df).count(") Scan parquet") == 1
    assert sorted(row.id for row in union_df.collect()) == [0, 0, 1]


def test_fixed_plans_sets_shuffle_partitions_and_restores_config_on_exit(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(InterruptedError), fixed_plans(spark, 20.5):
        assert spark.range(5).repartition("id").rdd.getNumPartitions() == 21
        raise InterruptedError
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
