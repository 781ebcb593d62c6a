"""Test that the number of sort partitions scales with the size of the modelling table."""

from shelfcast.operators import series
from shelfcast.operators.demand import DateSpan
from tests.made_up import day


def test_sort_partition_count_scales_with_product_days(spark, monkeypatch):
    monkeypatch.setattr(series, "SORTED_DAYS_PER_TASK", 100)
    intervals_df = spark.range(25).selectExpr(
        "string(id) AS stock_code", "0 AS from_idx", "39 AS to_idx"
    )
    result_df = (
        series.repartition_by_date(intervals_df, DateSpan(day(0), day(39)))
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (result_df.to_idx - result_df.from_idx + 1).groupby(
        result_df.task
    ).sum().tolist() == [100] * 10
