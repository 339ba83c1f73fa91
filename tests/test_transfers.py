"""Tests for shuffles and JVM-to-Python transfers in neighbor joins. All points are synthetic."""

import pyarrow as pa
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tallyspan.operators.blocks import map_tiles
from tallyspan.operators.joins import join_lookup_table
from tallyspan.operators.outliers import local_outlier_factors


def test_tiles_are_sent_to_python_without_null_arrays(spark, monkeypatch):
    udf_inputs = []
    apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, *args):
        udf_inputs.append(grouped._df.toArrow().flatten())
        return apply_in_arrow(grouped, *args)

    def describe_tile(tile_points, tile_targets):
        yield pa.table(
            {"seen": [repr([tile_points.to_pylist(), tile_targets.to_pylist()])]}
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    points = spark.createDataFrame(
        [([1.0], 5, 0)], "vec array<double>, id long, place long"
    )
    targets = spark.createDataFrame([(7, [2.0])], "id long, vec array<double>")
    (result,) = map_tiles(points, targets, describe_tile, "seen string", []).collect()
    assert result.seen == repr([[{"vec": [1.0], "id": 5}], [{"id": 7, "vec": [2.0]}]])
    assert [
        column.null_count for column in udf_inputs[0] if pa.types.is_list(column.type)
    ] == [0]


def test_lookup_without_skewed_keys_uses_single_join(spark, blocks_of, capsys):
    df = spark.range(6000).withColumn("key", F.col("id") % 2000)
    lookup_df = spark.range(1500).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("value")
    )
    blocks_of(1000)
    result = join_lookup_table(df, lookup_df, ["key"], "left")
    result.explain()
    assert capsys.readouterr().out.count("Join") == 1
    values = [row.value for row in result.orderBy("id").collect()]
    assert values == [2 * key if key < 1500 else None for key in range(2000)] * 3


def test_local_outlier_factor_treats_signed_zeros_as_equal(spark):
    rows = list(enumerate([[0.0, 1.0], [-0.0, 1.0], [1.0, 1.0], [3.0, 1.0]]))
    points = spark.createDataFrame(rows, "id long, vec array<double>")
    result = sorted(map(tuple, local_outlier_factors(points, 1).collect()))
    assert result == [(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0), (3, 2.0, 2.0)]
