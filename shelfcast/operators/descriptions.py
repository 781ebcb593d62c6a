"""Standardise descriptions, select a canonical one per product, and tag them by keyword."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import text
from shelfcast.functions.numeric import rounded_ratio
from shelfcast.functions.sql import exprs, literal
from shelfcast.functions.text import TextRule
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.rules import KeywordRule
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.sources.workspace import checkpoint

MAX_LOOKUP_BYTES = 64 * 2**20
_LOOKUP_ROW_OVERHEAD = 64


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` per distinct description, so text is processed per description rather than per line."""
    return (
        lines.filter("description IS NOT NULL")
        .groupBy("description")
        .agg(*exprs("count(*) AS line_count"))
    )


def standardize_distinct_descriptions(
    lines: DataFrame, rules: Sequence[TextRule]
) -> DataFrame:
    """Return each distinct description after basic cleanup (``tidied``) and full standardisation (``clean``)."""
    normalized = count_descriptions(lines).selectExpr(
        "*", f"{text.clean_text('description')} AS tidied"
    )
    return normalized.selectExpr(
        "*", f"{text.clean_text(text.apply_text_rules('tidied', rules))} AS clean"
    )


def apply_per_distinct_description(
    lines: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    max_lookup_bytes: int = MAX_LOOKUP_BYTES,
) -> DataFrame:
    """Apply ``transform`` to the distinct descriptions and join the result back to ``lines``.

    ``transform`` must only add columns derived from ``description``. The lookup table is broadcast if its
    size, including the new columns, is at most ``max_lookup_bytes``. Otherwise the lines are shuffled for
    the join, except those whose description is a hot key.
    """

    def can_broadcast(df: DataFrame) -> bool:
        row_bytes = f"octet_length(concat_ws('', {', '.join(df.columns)})) + {_LOOKUP_ROW_OVERHEAD}"
        return (
            df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
            <= max_lookup_bytes
        )

    lookup = checkpoint(
        transform(lines.groupBy("description").agg(*exprs("count(*) AS group_rows")))
    )
    if not can_broadcast(lookup.drop("group_rows")):
        joined = skew_join_summary(
            lines.filter("description IS NOT NULL"),
            lookup,
            ["description"],
            lines.columns,
        )
        return joined.unionByName(transform(lines.filter("description IS NULL")))
    lookup = F.broadcast(
        lookup.drop("group_rows").withColumnRenamed("description", "looked_up")
    )
    return lines.join(lookup, F.expr("description <=> looked_up")).drop("looked_up")


def count_rule_hits(lines: DataFrame, rules: Sequence[TextRule]) -> DataFrame:
    """Count the distinct descriptions and the lines that each rule changes."""
    applied_rules_expr = text.applied_rule_ords(text.clean_text("description"), rules)
    hits = count_descriptions(lines).selectExpr(
        f"explode({applied_rules_expr}) AS ord", "line_count"
    )
    all_rules = create_small_dataframe(
        lines.sparkSession,
        [(rule.ord, rule.kind, rule.pattern) for rule in rules],
        "ord bigint, kind string, rule_pattern string",
    )
    counts = hits.groupBy("ord").agg(
        *exprs("count(*) AS descriptions_hit", "sum(line_count) AS lines_hit")
    )
    # Safe to broadcast: counts has at most one row per rule.
    return all_rules.join(F.broadcast(counts), "ord", "left").fillna(
        0, ["descriptions_hit", "lines_hit"]
    )


def text_votes(sales: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per product and case- and whitespace-normalised description (``clean``)."""
    return (
        sales.filter("description IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(*exprs("sum(quantity) AS units"))
        .groupBy(
            "stock_code",
            *exprs(f"{text.normalize_case_and_whitespace('description')} AS clean"),
        )
        .agg(*exprs("sum(units) AS units"))
    )


def add_description_shares(description_units: DataFrame) -> DataFrame:
    """Add the product's ``total_units`` and each description's ``share`` of them, rounded to four decimals."""
    # Catalyst infers this filter on one side of the join. Applying it to both lets them reuse one shuffle.
    description_units = description_units.filter("stock_code IS NOT NULL")
    totals = description_units.groupBy("stock_code").agg(
        *exprs("sum(units) AS total_units", "count(*) AS group_rows")
    )
    share = rounded_ratio("units", "total_units")
    return skew_join_summary(
        description_units, totals, ["stock_code"], spread_by=["clean"]
    ).selectExpr("*", f"{share} AS share")


def top_descriptions_by_share(shares: DataFrame) -> DataFrame:
    """Return each product's description with the largest rounded share, and its description count (``texts``)."""
    return _top_descriptions(shares, "share")


def top_descriptions_by_units(description_units: DataFrame) -> DataFrame:
    """Return each product's description with the most units, and its description count (``texts``)."""
    return _top_descriptions(description_units, "units")


def find_description_conflicts(description_units: DataFrame) -> DataFrame:
    """Return the shares of products with multiple descriptions, flagging each product's top one as ``is_winner``."""
    shares = add_description_shares(checkpoint(description_units))
    canonical = top_descriptions_by_share(shares).selectExpr(
        "stock_code", "clean AS winner", "texts AS group_rows"
    )
    return skew_join_summary(
        shares.filter("units < total_units"),
        canonical,
        ["stock_code"],
        spread_by=["clean"],
    ).selectExpr("* EXCEPT (winner)", "clean = winner AS is_winner")


def tag_descriptions(lines: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Assign keyword ``tags`` and a ``category`` to each distinct description.

    Tags are listed in rule order. When several tags match, the last matching override, if any, sets the category.
    """
    keywords_by_category = defaultdict(list)
    override_exprs = []
    for rule in sorted(rules):
        if rule.kind == "tag":
            keywords_by_category[rule.category].append(rule.keyword)
        elif rule.kind == "override":
            override_exprs.insert(
                0, _category_match_expr(rule.category, [rule.keyword])
            )
    tag_exprs = [
        _category_match_expr(category, keywords)
        for category, keywords in keywords_by_category.items()
    ]
    return (
        count_descriptions(lines)
        .selectExpr("description", "lower(description) AS lowered")
        .selectExpr(
            "*",
            f"array_compact(array({', '.join([*tag_exprs, 'string(NULL)'])})) AS found",
        )
        .selectExpr(
            "*", "IF(size(found) = 0, 'unknown', array_join(found, ' ')) AS tags"
        )
        .selectExpr(
            "description",
            "size(found) AS tag_count",
            "tags",
            f"IF(size(found) > 1, coalesce({', '.join([*override_exprs, 'tags'])}), tags) AS category",
        )
    )


def _category_match_expr(category: str, keywords: Sequence[str]) -> str:
    return f"IF({text.contains_any('lowered', keywords)}, {literal(category)}, NULL)"


def _top_descriptions(df: DataFrame, metric_col: str) -> DataFrame:
    """Select each product's top description by ``metric_col``, breaking ties by ascending code point order.

    Uses an aggregation so that it scales to any number of descriptions per product.
    """
    return df.groupBy("stock_code").agg(
        *exprs(f"min(struct(-{metric_col}, clean)).clean AS clean", "count(*) AS texts")
    )
