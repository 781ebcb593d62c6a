"""Queries on product descriptions."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import descriptions, vocabulary
from shelfcast.queries.inputs import (
    REWRITE_CTE,
    VOTES_CTE,
    round_half_even_sql,
    load_lines,
    load_sales,
    load_text_rules,
    normalize_whitespace_sql,
)
from shelfcast.sources.rules import keyword_rules_from_table
from shelfcast.sources.tables import read_table


def standardize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw description to its standardised form by applying the rewrite rules in order."""
    return descriptions.standardize_distinct_descriptions(
        load_lines(spark, data_dir), load_text_rules(spark, data_dir)
    )


STANDARDIZE_DESCRIPTIONS_SQL = f"""
WITH RECURSIVE {REWRITE_CTE} SELECT * FROM descriptions JOIN standard USING (description)
"""


def text_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descriptions and lines changed by each rewrite rule, including rules with no hits."""
    return descriptions.count_rule_hits(
        load_lines(spark, data_dir), load_text_rules(spark, data_dir)
    )


TEXT_RULE_HITS_SQL = f"""
WITH RECURSIVE {REWRITE_CTE},
hits AS (FROM rewriting JOIN descriptions USING (description) WHERE earlier <> rewritten)
SELECT ord, kind, rule_pattern, count(description) AS descriptions_hit,
       coalesce(sum(line_count), 0)::BIGINT AS lines_hit
FROM rules LEFT JOIN hits USING (step) GROUP BY ALL
"""


def description_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """For products with conflicting descriptions, compute each description's share of units and flag the top one."""
    return descriptions.find_description_conflicts(
        descriptions.text_votes(load_sales(spark, data_dir))
    )


DESCRIPTION_VOTE_SQL = f"""
WITH {VOTES_CTE},
contested AS (
    SELECT *, (sum(units) OVER w)::BIGINT AS total_units
    FROM votes WINDOW w AS (PARTITION BY stock_code) QUALIFY count(*) OVER w > 1
)
SELECT *, {round_half_even_sql("units", "total_units")} AS share,
       row_number() OVER (PARTITION BY stock_code ORDER BY share DESC, clean) = 1 AS is_winner
FROM contested
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all descriptions, as input for the variation and spelling rules."""
    return vocabulary.count_words(load_lines(spark, data_dir))


WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT upper(stock_code)) AS products
FROM (SELECT stock_code, unnest(string_split({normalize_whitespace_sql("description")}, ' ')) AS word FROM invoice_lines)
WHERE word <> '' GROUP BY word
"""


def dominant_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unigrams and bigrams common enough across products to dominate category clustering."""
    description_units = descriptions.text_votes(load_sales(spark, data_dir))
    return vocabulary.find_common_phrases(
        descriptions.top_descriptions_by_units(description_units)
    )


DOMINANT_PHRASES_SQL = f"""
WITH {VOTES_CTE},
winners AS (SELECT stock_code, string_split(first(clean ORDER BY units DESC, clean), ' ') AS w FROM votes GROUP BY ALL),
places AS (SELECT *, generate_subscripts(w, 1) AS i FROM winners),
phrases(stock_code, phrase, word_count) AS (
    SELECT stock_code, w[i], 1 FROM places UNION SELECT stock_code, w[i] || ' ' || w[i + 1], 2 FROM places
)
SELECT phrase, word_count, count(*) AS products, count(*) / (SELECT count(*) FROM winners) AS product_share
FROM phrases WHERE phrase <> '' GROUP BY phrase, word_count HAVING 50 * count(*) >= (SELECT count(*) FROM winners)
"""


def misspelling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling rules for rare words at edit distance 1 from a much more frequent word."""
    return vocabulary.find_likely_misspellings(load_lines(spark, data_dir))


MISSPELLING_CANDIDATES_SQL = r"""
WITH words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(description), '\p{L}+')) AS word FROM invoice_lines)
    WHERE length(word) >= 5 GROUP BY word
),
shortened AS (
    SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM words)
),
edits(word, other) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
)
SELECT w.word, w.n AS occurrences, s.word AS suggestion, s.n AS suggestion_occurrences
FROM edits JOIN words w USING (word) JOIN words s ON s.word = other AND s.n >= 10 * w.n
QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY s.n DESC, s.word) = 1
"""


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag descriptions with keyword categories, using override rules to resolve multiple matches."""
    rules = keyword_rules_from_table(read_table(spark, data_dir, "category_keywords"))
    return descriptions.tag_descriptions(load_lines(spark, data_dir), rules)


KEYWORD_CATEGORIES_SQL = """
WITH rules AS (SELECT *, min(ord) OVER (PARTITION BY kind, category) AS place FROM category_keywords),
matches AS (
    SELECT description, kind, category, place, max(ord) AS ord
    FROM (SELECT DISTINCT description FROM invoice_lines WHERE description IS NOT NULL)
    LEFT JOIN rules ON contains(lower(description), keyword) GROUP BY ALL
)
SELECT description, (count(*) FILTER (kind = 'tag'))::INT AS tag_count,
       coalesce(string_agg(category, ' ' ORDER BY place) FILTER (kind = 'tag'), 'unknown') AS tags,
       coalesce(if(tag_count > 1, arg_max(category, ord) FILTER (kind = 'override'), NULL), tags) AS category
FROM matches GROUP BY description
"""
