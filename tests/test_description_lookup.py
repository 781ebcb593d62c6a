"""Test that text transformations run once per distinct description, regardless of cardinality."""

from pyspark.sql import functions as F

from shelfcast.operators.descriptions import apply_per_distinct_description
from tests.comparison import rows_of


def test_transform_runs_once_per_description_above_broadcast_threshold(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def to_lowercase(text):
        call_count.add(1)
        return text and text.lower()

    lines_df = spark.range(600).selectExpr(
        "id", "IF(id = 0, NULL, concat('MUG ', id % 3)) AS description"
    )
    result_df = apply_per_distinct_description(
        lines_df, lambda df: df.withColumn("clean", to_lowercase("description")), 0
    )
    assert rows_of(result_df, "id", "clean") == [
        (0, None),
        *((n, f"mug {n % 3}") for n in range(1, 600)),
    ]
    assert call_count.value < 10
