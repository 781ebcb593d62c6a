"""Product vectors as wide CSV: ``stock_code``, then one column per dimension, named 0, 1, 2 and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import VECTOR_SIZE

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_vector_csv(vectors_df: DataFrame, path: str, dim: int = VECTOR_SIZE) -> None:
    """Write ``dim``-dimensional vectors to a new directory, with enough precision for a lossless round trip."""
    wide_df = vectors_df.selectExpr(
        "stock_code", *(f"get(embedding, {i}) AS `{i}`" for i in range(dim))
    )
    wide_df.write.options(**_CSV_OPTIONS).csv(path)


def read_vector_csv(
    spark: SparkSession,
    path: str,
    dim: int = VECTOR_SIZE,
    text_columns: Sequence[str] = ("stock_code",),
) -> DataFrame:
    """Read wide CSVs with ``text_columns`` followed by the vector columns. Numeric-looking codes stay strings."""
    vector_columns = [f"`{i}`" for i in range(dim)]
    schema = ", ".join(
        [f"{name} string" for name in text_columns]
        + [f"{name} float" for name in vector_columns]
    )
    wide_df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return wide_df.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in text_columns),
        f"array({', '.join(vector_columns)}) AS embedding",
    )
