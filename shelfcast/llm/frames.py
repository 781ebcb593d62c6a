"""DataFrame helpers shared by the corpus operators: row keys, size-checked broadcasts and bounded samples."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import collect_bounded
from shelfcast.sources.workspace import checkpoint, new_work_folder

# Row count threshold for broadcasting a fixed-width join side, equivalent to tens of megabytes.
BROADCAST_ROWS = 300_000
MAX_CLASSES = 256


def sanitize_text(column: str | Column) -> Column:
    """Convert a column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(id_column: str, *content: str | Column) -> Column:
    """Build a compact key for joining results back to their rows, even if ids are null or duplicated.

    Rows with the same id and content share a key. Keys sort by id, with nulls last.
    """
    identifier = F.col(id_column)
    return F.struct(
        identifier.isNull().alias("no_id"),
        identifier.alias("id"),
        F.xxhash64(*content).alias("digest"),
    )


def prepare_join_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint a join side of fixed-width rows, and broadcast it if it is small enough.

    In a shuffle join, the checkpoint also lets adaptive query execution split a skewed key on the other
    side, which it can't do when the join directly follows an aggregate.
    """
    df = checkpoint(df)
    return (
        F.broadcast(df)
        if df.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)
        else df
    )


def anti_join_by_key(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the ``key`` column of ``excluded_keys``, preserving all columns."""
    key_name = unique_column_name(df.columns)
    return df.join(
        prepare_join_side(excluded_keys.select(F.col("key").alias(key_name))),
        key == F.col(key_name),
        "left_anti",
    )


def unique_column_name(columns: Sequence[str]) -> str:
    """Return a column name that doesn't collide with any of ``columns``."""
    return "_" * max(map(len, columns)) + "key"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize wide rows as Parquet in the shared folder. Unlike a checkpoint, this allows column pruning."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_most_frequent(df: DataFrame, count: str, max_rows: int) -> pa.Table:
    """Collect the rows above the lowest ``count`` cutoff that yields at most ``max_rows`` rows.

    Counts are bucketed on a log scale, 16 buckets per power of two, so the histogram has at most 1,024 rows.
    """
    bucket = F.floor(16 * F.log2(count))
    total_rows, cutoff_bucket = 0, -1
    for bucket_id, n_rows in sorted(
        df.groupBy(bucket.alias("level")).agg(F.count("*")).collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows > max_rows:
            cutoff_bucket = bucket_id
            break
    return df.filter(bucket > cutoff_bucket).toArrow()


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a bounded, stratified sample of ``text`` and ``label`` for training a classifier.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Each class gets an equal
    quota of ``max_rows`` and ``max_bytes``, filled with untruncated texts ordered by id hash, so the
    sample doesn't depend on partitioning. Rows with nulls, empty texts and ids with conflicting labels
    are excluded. If an id has several texts, the one that sorts first is used.
    """
    valid_labels = checkpoint(
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )
    class_counts = collect_bounded(
        valid_labels.groupBy("label").count(), MAX_CLASSES, "classes"
    )
    n_classes = max(len(class_counts), 1)
    # Hashes are uniform, so prefiltering to twice the quota avoids running the window over all of a large class.
    class_size = F.coalesce(
        *(
            F.when(F.col("label") == label, F.lit(count))
            for label, count in class_counts
        ),
        F.lit(1),
    )
    candidates = valid_labels.filter(
        (F.col("draw") / 2.0**64 + 0.5) * class_size <= 2 * max_rows / n_classes + 100
    )
    label_window = Window.partitionBy("label").orderBy("draw", "doc_id")
    sampled = candidates.withColumn("turn", F.row_number().over(label_window)).filter(
        F.col("turn") <= max_rows // n_classes
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.min(F.nullif("text", F.lit(""))).alias("text"))
        .filter(F.octet_length("text") <= max_bytes // n_classes)
        .withColumn("bytes_so_far", F.sum(F.octet_length("text")).over(label_window))
        .filter(F.col("bytes_so_far") <= max_bytes // n_classes)
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        .select(["text", "label"])
    )
