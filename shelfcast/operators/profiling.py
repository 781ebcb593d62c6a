"""Data quality profiles of raw order lines, used to justify the cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import is_finite, nan_to_null, rounded_ratio
from shelfcast.functions.sql import exprs, is_in, literal
from shelfcast.functions.text import is_lower_case
from shelfcast.operators.distributions import describe
from shelfcast.operators.partitions import bounded_scan, repartition_lines
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.tables import LINE_COLUMNS
from shelfcast.sources.workspace import checkpoint, new_work_folder

IS_RETURN_EXPR = "contains(invoice, 'C')"
# Spark normalises floating-point grouping keys, so partitioning by the raw price would cause a second shuffle.
_DUPLICATE_KEY = tuple(name for name in LINE_COLUMNS if name != "price")


def count_line_copies(lines: DataFrame) -> DataFrame:
    """Return distinct lines with their occurrence count in ``copies``. NaN prices are treated as null."""
    return (
        repartition_lines(_select_line_columns(lines), *_DUPLICATE_KEY)
        .groupBy(*LINE_COLUMNS)
        .agg(*exprs("count(*) AS copies"))
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return duplicated lines, flagging whether every line on their invoice is duplicated."""
    invoiced_lines = lines.filter("invoice IS NOT NULL")
    with bounded_scan(lines):
        duplicates = checkpoint(count_line_copies(invoiced_lines).filter("copies > 1"))
    # Count lines per invoice during the scan. After repartitioning, each task would hold nearly one group per line.
    line_counts = invoiced_lines.selectExpr(
        "invoice", "1L AS single_lines", "0L AS group_rows"
    )
    invoice_summary = checkpoint(
        line_counts.unionByName(
            duplicates.selectExpr(
                "invoice", "-copies AS single_lines", "1L AS group_rows"
            )
        )
        .groupBy("invoice")
        .agg(
            *exprs(
                "sum(single_lines) = 0 AS whole_invoice",
                "sum(group_rows) AS group_rows",
            )
        )
        .filter("group_rows > 0")
    )
    return skew_join_summary(
        duplicates, invoice_summary, ["invoice"], spread_by=LINE_COLUMNS
    ).selectExpr(
        *LINE_COLUMNS,
        "copies - 1 AS extra_copies",
        f"{IS_RETURN_EXPR} AS is_return",
        "whole_invoice",
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Summarise null and NaN counts per column, over all rows and over incomplete rows."""
    dtypes = dict(df.dtypes)
    null_flags = df.selectExpr(
        *(
            f"int({nan_to_null(name) if dtypes[name] in ('float', 'double') else name} IS NULL) AS {name}"
            for name in columns
        )
    ).selectExpr("*", f"{' + '.join(columns)} AS gaps")
    summary_exprs = [f"""struct(
            {literal(name)} AS column_name,
            count(*) - count_if({name} = 1) AS present_rows,
            count_if({name} = 1) AS missing_rows,
            try_divide(count_if({name} = 1), count(*)) AS missing_share,
            count_if(gaps > 0) - count_if({name} = 1) AS present_in_incomplete,
            count_if({name} = 1 AND gaps = 1) AS only_missing
        )""" for name in columns]
    return null_flags.selectExpr(
        f"array({', '.join(summary_exprs)}) AS summaries"
    ).selectExpr("inline_outer(summaries)")


def profile_correction_indicators(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and units for each combination of stock correction indicators."""
    indicators = {
        "description_kind": f"""CASE
            WHEN description IS NULL THEN 'missing'
            WHEN description = '?' THEN 'question_mark'
            WHEN {is_lower_case("description")} THEN 'lower_case'
            ELSE 'other'
        END""",
        "has_customer": "customer_id IS NOT NULL",
        "is_free": "price <=> 0",
    }
    # Pre-aggregate so that each invoice's window partition has at most 16 rows.
    per_invoice = lines.groupBy(
        "invoice", *exprs(*(f"{expr} AS {name}" for name, expr in indicators.items()))
    ).agg(
        *exprs(
            "count(*) AS line_count",
            "sum(greatest(quantity, 0)) AS units_in",
            "-sum(least(quantity, 0)) AS units_out",
        )
    )
    return (
        per_invoice.selectExpr(
            "*",
            f"{IS_RETURN_EXPR} AS is_return",
            "sum(line_count) OVER (PARTITION BY invoice) = 1 AS is_alone",
        )
        .groupBy(*indicators, "is_return", "is_alone")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("line_count", "units_in", "units_out")
                )
            )
        )
    )


def sale_and_return_times(lines: DataFrame) -> DataFrame:
    """Count lines per timestamp for the 'all' and 'returns' series, as ``time``, ``series`` and ``weight`` rows."""
    counts = lines.groupBy(*exprs("invoice_ts AS time")).agg(
        *exprs("count(*) AS `all`", f"count_if({IS_RETURN_EXPR}) AS returns")
    )
    return counts.unpivot("time", None, "series", "weight").filter("weight > 0")


def suspect_lines(lines: DataFrame, anomalous_codes: Sequence[str]) -> DataFrame:
    """Return the ``count_line_copies`` rows that are duplicates, returns, incomplete or sales of anomalous products."""
    flagged_lines = _add_quality_flags(
        count_line_copies(lines), anomalous_codes
    ).filter("copies > 1 OR is_return OR is_incomplete OR is_anomaly")
    # The result can be a large fraction of the input, and Parquet is far more compact than a checkpoint.
    path = new_work_folder(lines.sparkSession, "suspect-lines")
    with bounded_scan(lines):
        flagged_lines.write.parquet(path)
    return lines.sparkSession.read.schema(flagged_lines.schema).parquet(path)


def suspect_line_times(lines: DataFrame, anomalous_codes: Sequence[str]) -> DataFrame:
    """Return the ``sale_and_return_times`` series plus 'duplicates', 'incomplete' and 'anomaly'."""
    # Only duplicates are counted after repartitioning, where each task would hold nearly one timestamp per line.
    counts = (
        _add_quality_flags(_select_line_columns(lines), anomalous_codes)
        .groupBy(*exprs("invoice_ts AS time"))
        .agg(
            *exprs(
                "count(*) AS `all`",
                "count_if(is_return) AS returns",
                "count_if(is_incomplete) AS incomplete",
                "count_if(is_anomaly) AS anomaly",
            )
        )
    )
    duplicates = count_line_copies(lines).filter("copies > 1")
    duplicate_counts = duplicates.groupBy(*exprs("invoice_ts AS time")).agg(
        *exprs("sum(copies - 1) AS duplicates")
    )
    counts, duplicate_counts = (
        df.unpivot("time", None, "series", "weight")
        for df in (counts, duplicate_counts)
    )
    with bounded_scan(lines):
        return checkpoint(counts.unionByName(duplicate_counts).filter("weight > 0"))


def find_promotion_products(
    lines: DataFrame,
    bulk_threshold: int = 100,
    max_paid_quantity: int = 2,
    peak_months: int = 3,
) -> DataFrame:
    """Find products with a free bulk line and a small paid line on the same invoice.

    ``peak_share`` is the fraction of a product's sales lines in its busiest window of ``peak_months`` months.
    """
    sales = lines.filter("quantity > 0").withColumn("stock_code", F.upper("stock_code"))
    is_free_bulk = f"(price = 0 AND quantity > {bulk_threshold})"
    is_small_paid = (
        f"(quantity <= {max_paid_quantity} AND price > 0 AND {is_finite('price')})"
    )
    promotion_counts = (
        sales.filter(f"{is_free_bulk} OR {is_small_paid}")
        .groupBy("stock_code", "invoice")
        .agg(*exprs(f"bool_or({is_free_bulk}) AND bool_or({is_small_paid}) AS is_pair"))
        .filter("is_pair")
        .groupBy("stock_code")
        .agg(*exprs("count(*) AS paired_invoices"))
    )
    window_spec = (
        "PARTITION BY stock_code ORDER BY 12 * year(month_start) + month(month_start)"
        f" RANGE BETWEEN CURRENT ROW AND {peak_months - 1} FOLLOWING"
    )
    return (
        sales.groupBy(
            "stock_code",
            *exprs("trunc(CAST(invoice_ts AS DATE), 'month') AS month_start"),
        )
        .count()
        .join(promotion_counts, "stock_code")
        .selectExpr("*", f"sum(count) OVER ({window_spec}) AS in_run")
        .groupBy("stock_code", "paired_invoices")
        .agg(
            *exprs(
                "sum(count) AS line_count",
                "min(struct(-in_run, month_start)).month_start AS peak_start",
                "max(in_run) / sum(count) AS peak_share",
            )
        )
    )


def country_profile(lines: DataFrame) -> DataFrame:
    """Compute each country's share of lines, exact distinct invoice and customer counts, and share of guest lines."""
    orders = lines.groupBy("country", "invoice", "customer_id").count()
    countries = orders.groupBy("country").agg(
        *exprs(
            "sum(count) AS line_count",
            "count(DISTINCT invoice) AS invoices",
            "count(DISTINCT customer_id) AS customers",
            "sum(IF(customer_id IS NULL, count, 0)) / sum(count) AS guest_share",
        )
    )
    line_share = (F.col("line_count") / lines.selectExpr("count(*)").scalar()).alias(
        "line_share"
    )
    return countries.select(
        "country", "line_count", line_share, "invoices", "customers", "guest_share"
    )


def product_statistics(
    daily_sales: DataFrame, description_votes: DataFrame
) -> DataFrame:
    """Summarise sale days per product and, for products with several descriptions, the top one's share of units."""
    sale_days = daily_sales.groupBy("stock_code").agg(*exprs("count(*) AS sale_days"))
    top_description_shares = description_votes.groupBy("stock_code").agg(
        *exprs(
            f"IF(count(*) > 1, {rounded_ratio('max(units)', 'sum(units)')}, NULL) AS top_text_share"
        )
    )
    return describe(sale_days, "sale_days").unionByName(
        describe(top_description_shares, "top_text_share")
    )


def estimate_product_distinct_counts(
    sales: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct invoices, customers and descriptions per product with HyperLogLog (about 1% error by default)."""

    def approx_distinct_expr(column: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {sketch_bits}))"

    return sales.groupBy("stock_code").agg(
        *exprs(
            "count(*) AS line_count",
            f"{approx_distinct_expr('invoice')} AS invoices",
            f"{approx_distinct_expr('customer_id')} AS customers",
            f"{approx_distinct_expr('description')} AS descriptions",
        )
    )


def _add_quality_flags(lines: DataFrame, anomalous_codes: Sequence[str]) -> DataFrame:
    return lines.selectExpr(
        "*",
        f"{IS_RETURN_EXPR} AS is_return",
        f"{' OR '.join(f'{name} IS NULL' for name in LINE_COLUMNS)} AS is_incomplete",
        f"quantity > 0 AND {is_in('stock_code', anomalous_codes)} AS is_anomaly",
    )


def _select_line_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *(
            f"{nan_to_null(name)} AS price" if name == "price" else name
            for name in LINE_COLUMNS
        )
    )
