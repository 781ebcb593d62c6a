"""Separate product demand from returns, fees, stock notes and special orders."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast import defaults
from shelfcast.functions.numeric import decimal_mean, decimal_sums, finite_or_null
from shelfcast.functions.sql import exprs, is_in, literal, evaluate_once
from shelfcast.functions.text import TextRule, contains_any, is_lower_case, standardize
from shelfcast.operators.demand import sale_span
from shelfcast.operators.descriptions import (
    MAX_LOOKUP_BYTES,
    apply_per_distinct_description,
    add_description_shares,
    top_descriptions_by_share,
)
from shelfcast.operators.partitions import (
    bounded_scan,
    repartition_lines,
    choose_partition_count,
)
from shelfcast.sources.rules import Exclusions
from shelfcast.sources.workspace import checkpoint

# Target number of sale days per task when aggregating clean daily sales.
SALE_DAYS_PER_TASK = 200_000

# Rule precedence: a line's rejection reason is the first of these rules that rejects it.
RULE_ORDER = (
    "no_description",
    "lower_case",
    "listed_code",
    "keyword",
    "free_negative",
    "question_mark",
    "extreme_quantity",
    "not_positive",
    "anomaly_code",
    "special_order",
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for filtering lines and products and for standardising descriptions."""

    exclusions: Exclusions = Exclusions()
    text_rules: Sequence[TextRule] = ()
    max_order_quantity: int = defaults.MAX_ORDER_QUANTITY
    max_plausible_quantity: int = defaults.MAX_PLAUSIBLE_QUANTITY
    min_sale_days: int = defaults.MIN_SALE_DAYS
    min_age_days: int = defaults.MIN_AGE_DAYS

    def __post_init__(self) -> None:
        if min(self.max_order_quantity, self.max_plausible_quantity) < 1:
            raise ValueError("quantity limits must be at least 1")
        if min(self.min_sale_days, self.min_age_days) < 0:
            raise ValueError("min_sale_days and min_age_days can't be negative")


def label_lines(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``rejected_by``: the first rule that rejects the line, or null."""
    return _assign_rejection_reason(
        _flag_texts(_flag_amounts(lines, rules), rules), rules
    )


def clean_lines(
    lines: DataFrame, rules: CleaningRules, max_lookup_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Add ``rejected_by`` as in ``label_lines``, plus the standardised description ``clean``."""

    def add_text_columns(df: DataFrame) -> DataFrame:
        return _flag_texts(df, rules).selectExpr(
            "*", f"{standardize('description', rules.text_rules)} AS clean"
        )

    return _assign_rejection_reason(
        _flag_amounts(
            apply_per_distinct_description(lines, add_text_columns, max_lookup_bytes),
            rules,
        ),
        rules,
    )


def aggregate_lines(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count lines and sum units per code, description and ``rejected_by``. Text rules run once per group."""
    groups = _flag_amounts(lines, rules).groupBy(
        "stock_code", "description", *_amount_predicates(rules)
    )
    return _assign_rejection_reason(
        _flag_texts(
            groups.agg(*exprs("count(*) AS line_count", "sum(quantity) AS units")),
            rules,
        ),
        rules,
    )


def aggregate_lines_by_day(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Aggregate as in ``aggregate_lines``, adding a ``days`` array of daily totals, bounded by the date range.

    One scan provides everything cleaning needs, and each description is stored once instead of once per day.
    """
    group_cols = ["stock_code", "description", *_amount_predicates(rules)]
    price_sums = decimal_sums(finite_or_null("price"))
    with_date = lines.selectExpr(
        "stock_code",
        "description",
        "quantity",
        "price",
        "date(invoice_ts) AS invoice_date",
    )
    # Partitioning by quarter limits skew from best sellers while keeping most of a product's days co-located.
    with_quarter = with_date.selectExpr(
        "*", "trunc(invoice_date, 'quarter') AS quarter"
    )
    groups = (
        _flag_amounts(repartition_lines(with_quarter, "stock_code", "quarter"), rules)
        .groupBy(*group_cols, "quarter", "invoice_date")
        .agg(
            *exprs(
                "count(*) AS line_count",
                "sum(quantity) AS quantity",
                f"{price_sums} AS prices",
            )
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(line_count) AS line_count",
                "sum(quantity) AS units",
                "collect_list(struct(invoice_date, quantity, prices)) AS days",
            )
        )
    )
    with bounded_scan(lines):
        return checkpoint(_assign_rejection_reason(_flag_texts(groups, rules), rules))


def rejection_funnel(aggregated_lines: DataFrame) -> DataFrame:
    """Count the lines rejected by each rule and the lines remaining after it, in rule order."""
    steps = [f"""struct(
            {step} AS step,
            '{name}' AS rule_name,
            coalesce(sum(line_count) FILTER (WHERE fails_at = {step}), 0) AS rejected,
            coalesce(sum(line_count) FILTER (WHERE fails_at > {step}), 0) AS remaining
        )""" for step, name in enumerate(RULE_ORDER, start=1)]
    failed_step_expr = f"coalesce(array_position({literal(RULE_ORDER)}, rejected_by), {len(RULE_ORDER) + 1})"
    return (
        aggregated_lines.selectExpr("line_count", f"{failed_step_expr} AS fails_at")
        .selectExpr(f"array({', '.join(steps)}) AS steps")
        .selectExpr("inline(steps)")
    )


def canonical_descriptions(
    aggregated_lines: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Select the standardised description with the largest share of each product's valid units."""
    description_units = (
        aggregated_lines.filter("rejected_by IS NULL")
        .selectExpr(
            "upper(stock_code) AS stock_code",
            f"{standardize('description', rules.text_rules)} AS clean",
            "units",
        )
        .groupBy("stock_code", "clean")
        .agg(*exprs("sum(units) AS units"))
    )
    return top_descriptions_by_share(add_description_shares(description_units)).select(
        "stock_code", "clean"
    )


def valid_daily_sales(aggregated_lines: DataFrame) -> DataFrame:
    """Aggregate valid lines into units and mean price per product and day. The mean is exact to four decimals."""
    valid = aggregated_lines.filter("rejected_by IS NULL").selectExpr(
        "upper(stock_code) AS stock_code", "days"
    )
    (num_sale_days,) = valid.selectExpr("coalesce(sum(size(days)), 0)").first()
    repartitioned = valid.repartition(
        choose_partition_count(
            aggregated_lines.sparkSession, num_sale_days, SALE_DAYS_PER_TASK
        ),
        "stock_code",
    )
    agg_exprs = "sum(quantity) AS quantity", f"{decimal_mean('prices')} AS price"
    return (
        repartitioned.selectExpr("stock_code", "inline(days)")
        .groupBy("invoice_date", "stock_code")
        .agg(*exprs(*agg_exprs))
    )


def filter_established_products(
    daily: DataFrame, rules: CleaningRules, details: DataFrame | None = None
) -> DataFrame:
    """Drop the daily rows of rare products, then of products that are new as of the last remaining sale.

    Each product's days are collected into one row for filtering and for the join with ``details``.
    """
    value_cols = ", ".join(name for name in daily.columns if name != "stock_code")
    date_bounds = "min(invoice_date) AS first_sale", "max(invoice_date) AS last_sale"
    products = daily.groupBy("stock_code").agg(
        *exprs(*date_bounds, f"collect_list(struct({value_cols})) AS days")
    )
    frequent = checkpoint(products.filter(f"size(days) >= {rules.min_sale_days}"))
    last_day = literal(sale_span(frequent.selectExpr("last_sale AS invoice_date")).end)
    established = frequent.filter(
        f"datediff({last_day}, first_sale) >= {rules.min_age_days}"
    ).select("stock_code", "days")
    if details is not None:
        # A shuffle hash join only buffers a partition's details; a sort-merge join would sort all of its daily data.
        established = established.join(details.hint("shuffle_hash"), "stock_code")
    return established.selectExpr("* EXCEPT (days)", "inline(days)").select(
        *daily.columns, *established.columns[2:]
    )


def clean_sales(
    lines: DataFrame, rules: CleaningRules, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per forecastable product and sale day, with the product's canonical description.

    Pass an existing ``aggregate_lines_by_day`` result for these lines as ``aggregated_lines`` to avoid a rescan.
    """
    if aggregated_lines is None:
        aggregated_lines = aggregate_lines_by_day(
            lines.filter(f"quantity BETWEEN 1 AND {rules.max_order_quantity}"), rules
        )
    sales = filter_established_products(
        valid_daily_sales(aggregated_lines),
        rules,
        canonical_descriptions(aggregated_lines, rules),
    )
    return sales.select("invoice_date", "stock_code", "clean", "quantity", "price")


def _amount_predicates(rules: CleaningRules) -> dict[str, str]:
    return {
        "free_negative": "price <=> 0 AND quantity < 0",
        "extreme_quantity": f"abs(bigint(quantity)) > {rules.max_plausible_quantity}",
        "not_positive": "coalesce(quantity, 0) <= 0",
        "special_order": f"quantity > {rules.max_order_quantity}",
    }


def _text_predicates(rules: CleaningRules) -> dict[str, str]:
    return {
        "no_description": "description IS NULL",
        "lower_case": is_lower_case("description"),
        "keyword": contains_any(
            "lowered", (keyword.lower() for keyword in rules.exclusions.keywords)
        ),
        "question_mark": "description = '?'",
    }


def _flag_amounts(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{predicate} AS {name}"
            for name, predicate in _amount_predicates(rules).items()
        ),
    )


def _flag_texts(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.selectExpr(
        "*", f"{evaluate_once('lower(description)')} AS lowered"
    ).selectExpr(
        "* EXCEPT (lowered)",
        *(
            f"{predicate} AS {name}"
            for name, predicate in _text_predicates(rules).items()
        ),
    )


def _assign_rejection_reason(flagged: DataFrame, rules: CleaningRules) -> DataFrame:
    """Replace the amount and text rule flag columns with ``rejected_by``."""
    flag_cols = [*_amount_predicates(rules), *_text_predicates(rules)]
    code_predicates = {
        "listed_code": is_in("stock_code", rules.exclusions.codes),
        "anomaly_code": is_in("stock_code", rules.exclusions.anomalies),
    }
    when_clauses = " ".join(
        f"WHEN {code_predicates.get(name, name)} THEN '{name}'" for name in RULE_ORDER
    )
    return flagged.selectExpr(
        f"* EXCEPT ({', '.join(flag_cols)})", f"CASE {when_clauses} END AS rejected_by"
    )
