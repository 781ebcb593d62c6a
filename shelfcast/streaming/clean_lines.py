"""Streaming job that cleans incoming order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.cleaning import CleaningRules, clean_lines, label_lines
from shelfcast.plans.parallel import run_concurrently
from shelfcast.sources.store import Table
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming.runner import start_foreach_batch


class CleanLineStream:
    """Appends valid product lines with normalized descriptions to ``kept``, and rejected lines to ``quarantine``."""

    SCHEMA = "invoice string, stock_code string, clean string, quantity int, invoice_ts timestamp_ntz, price double"

    def __init__(self, spark: SparkSession, rules: CleaningRules, out_dir: str):
        self.rules = rules
        self.out_dir = out_dir
        self.kept = Table(spark, f"{out_dir}/clean_lines", self.SCHEMA)
        self.quarantine = Table(
            spark,
            f"{out_dir}/quarantine",
            f"{SCHEMAS['invoice_lines']}, rejected_by string",
        )

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            lines_df, self._store, self.out_dir, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.kept.read_or_empty()

    def _store(self, batch_id: str, lines_df: DataFrame) -> None:
        # Rejected lines don't need text normalization, so they are written directly from the scan.
        rejected_df = label_lines(lines_df, self.rules).filter(
            "rejected_by IS NOT NULL"
        )
        labelled_df = clean_lines(lines_df, self.rules)
        valid_df = labelled_df.filter("rejected_by IS NULL").selectExpr(
            "invoice",
            "upper(stock_code) AS stock_code",
            "clean",
            "quantity",
            "invoice_ts",
            f"{nan_to_null('price')} AS price",
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.kept.apply(batch_id, valid_df),
            lambda: self.quarantine.apply(batch_id, rejected_df),
        )
