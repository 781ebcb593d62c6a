"""Find replacement candidates for discontinued products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import HISTORY_DAYS, SEED
from shelfcast.functions.sql import exprs
from shelfcast.operators.lifecycle import flag_dormant_products
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.tables import LEVEL_COLUMNS
from shelfcast.sources.workspace import checkpoint

_LEVELS = list(LEVEL_COLUMNS)


def sample_replacement_pairs(
    products: DataFrame, labels: DataFrame, sample_size: int = 10, seed: int = SEED
) -> DataFrame:
    """Pair ``sample_size`` discontinued products with all current products that share their four labels.

    ``products`` is the output of ``classify_lifecycle``. Sampling is hash-based, so it is deterministic across
    clusters. An unmatched product yields one row with a null replacement.
    """
    labelled = _join_labels(products, labels)
    sample = (
        labelled.filter("is_discontinued")
        .orderBy(*exprs(f"md5(concat('{seed}', stock_code))", "stock_code"))
        .limit(sample_size)
        .selectExpr("stock_code AS discontinued_code", *_LEVELS)
    )
    matches = (
        labelled.filter("NOT is_discontinued")
        .join(F.broadcast(sample), _LEVELS)
        .selectExpr("discontinued_code", "stock_code AS replacement_code")
    )
    matched_codes = F.broadcast(matches.select("discontinued_code").distinct())
    unmatched_codes = sample.select("discontinued_code").join(
        matched_codes, "discontinued_code", "left_anti"
    )
    return matches.unionByName(unmatched_codes, allowMissingColumns=True)


def with_descriptions(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Join both products' ``clean`` descriptions to the output of ``sample_replacement_pairs``."""
    sampled_codes = F.broadcast(pairs.select("discontinued_code").distinct())
    discontinued, replacement = (
        descriptions.selectExpr(
            f"stock_code AS {prefix}_code", f"clean AS {prefix}_text"
        )
        for prefix in ("discontinued", "replacement")
    )
    return (
        pairs.join(
            F.broadcast(discontinued.join(sampled_codes, "discontinued_code")),
            "discontinued_code",
            "left",
        )
        .join(replacement, "replacement_code", "left")
        .select(*discontinued.columns, *replacement.columns)
    )


def summarize_replacements(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the replacement count and best-selling replacement for each discontinued product.

    ``products`` is the output of ``classify_lifecycle``.
    """
    labelled = _join_labels(products, labels)
    group_summary = labelled.groupBy(*_LEVELS).agg(
        *exprs(
            "count_if(is_discontinued) AS group_rows",
            "count_if(NOT is_discontinued) AS offers",
            "min(IF(is_discontinued, NULL, struct(-units, stock_code))).stock_code AS best_replacement",
        )
    )
    return skew_join_summary(
        labelled.filter("is_discontinued"),
        group_summary,
        _LEVELS,
        spread_by=["stock_code"],
    ).selectExpr(
        "stock_code",
        "last_sale",
        "coalesce(offers, 0) AS replacements",
        "best_replacement",
    )


def compute_demand_shift(
    daily_sales: DataFrame, labels: DataFrame, window_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compare active peers' sales in the ``window_days`` up to and after each dormant product's last sale.

    Peers share all four labels. Their sales are aggregated per label group and day, and window totals are
    computed as differences of running totals, which avoids joining each product to its individual peers.
    """
    daily_sales = checkpoint(
        daily_sales.select("stock_code", "invoice_date", "quantity")
    )
    products = checkpoint(
        flag_dormant_products(daily_sales).join(
            labels.select("stock_code", *_LEVELS).dropna(), "stock_code"
        )
    )
    labelled_sales = daily_sales.join(products, "stock_code")
    dormant_sales = (
        labelled_sales.filter(
            f"is_dormant AND datediff(last_sale, invoice_date) < {window_days}"
        )
        .groupBy("stock_code", "last_sale", *_LEVELS)
        .agg(*exprs("sum(quantity) AS own_before"))
    )
    window_spec = f"PARTITION BY {', '.join(_LEVELS)} ORDER BY unix_date(invoice_date)"

    def running_total_expr(frame_end: str) -> str:
        return f"coalesce(sum(units) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"

    peer_sales = (
        labelled_sales.groupBy(*_LEVELS, "invoice_date")
        .agg(*exprs("sum(IF(is_dormant, 0, quantity)) AS units"))
        .selectExpr(
            *_LEVELS,
            "invoice_date AS last_sale",
            f"{running_total_expr('CURRENT ROW')} - {running_total_expr(f'{window_days} PRECEDING')} AS peers_before",
            f"{running_total_expr(f'{window_days} FOLLOWING')} - {running_total_expr('CURRENT ROW')} AS peers_after",
        )
    )
    peer_counts = (
        products.filter("NOT is_dormant")
        .groupBy(*_LEVELS)
        .agg(*exprs("count(*) AS peers"))
    )
    return dormant_sales.join(
        peer_sales.join(peer_counts, _LEVELS), [*_LEVELS, "last_sale"]
    ).selectExpr(
        "stock_code",
        "last_sale",
        "peers",
        "own_before",
        "peers_before",
        "peers_after",
        "try_divide(peers_after, peers_before) AS shift_ratio",
    )


def _join_labels(products: DataFrame, labels: DataFrame) -> DataFrame:
    flagged = products.selectExpr(
        "stock_code", "last_sale", "units", "status = 'discontinued' AS is_discontinued"
    )
    return checkpoint(
        flagged.join(labels.select("stock_code", *_LEVELS), "stock_code", "left")
    )
