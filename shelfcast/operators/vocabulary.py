"""Word statistics used to build the variation, spelling and dominant-phrase lists."""

from pyspark.sql import DataFrame

from shelfcast.functions.sql import exprs
from shelfcast.functions.text import words
from shelfcast.operators.descriptions import count_descriptions
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.workspace import checkpoint


def count_words(lines: DataFrame) -> DataFrame:
    """Count the occurrences and distinct products of each raw word in the order line descriptions."""
    return (
        lines.groupBy("stock_code", "description")
        .count()
        .selectExpr(
            "upper(stock_code) AS product",
            f"explode({words('description')}) AS word",
            "count",
        )
        .groupBy("word")
        .agg(*exprs("sum(count) AS occurrences", "count(DISTINCT product) AS products"))
    )


def find_common_phrases(products: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the unigrams and bigrams found in the ``clean`` text of at least ``min_percent`` of the products."""
    products = checkpoint(products.select("clean"))
    num_products = products.count()
    bigrams_expr = "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
    return (
        products.selectExpr(f"{words('clean')} AS words")
        .selectExpr(f"explode(array_union(words, {bigrams_expr})) AS phrase")
        .groupBy("phrase")
        .count()
        .filter(f"100 * count >= {min_percent * num_products}")
        .selectExpr(
            "phrase",
            "IF(contains(phrase, ' '), 2, 1) AS word_count",
            "count AS products",
            f"count / {num_products} AS product_share",
        )
    )


def find_likely_misspellings(
    lines: DataFrame, min_length: int = 5, min_ratio: int = 10
) -> DataFrame:
    """Suggest each word's most frequent neighbour at edit distance 1, if at least ``min_ratio`` times as frequent.

    Two words are one edit apart if and only if they share a pattern: the word with a wildcard (a space)
    substituted for a letter or inserted at any position. A pattern matches at most one word per letter of
    the alphabet, and only its most frequent word matters, so no pairwise comparison is needed.
    """
    vocabulary = checkpoint(
        count_descriptions(lines)
        .selectExpr(
            r"explode(regexp_extract_all(lower(description), r'\p{L}+', 0)) AS word",
            "line_count",
        )
        .filter(f"length(word) >= {min_length}")
        .groupBy("word")
        .agg(*exprs("sum(line_count) AS occurrences"))
    )
    pattern_expr = (
        "concat(left(word, int(slot / 2)), ' ', substr(word, int((slot + 1) / 2) + 1))"
    )
    most_frequent_expr = (
        "min(struct(-occurrences AS negated, word)) OVER (PARTITION BY pattern)"
    )
    return (
        _filter_candidate_words(vocabulary, min_ratio)
        .selectExpr("*", "explode(sequence(0, 2 * length(word))) AS slot")
        .selectExpr("word", "occurrences", f"{pattern_expr} AS pattern")
        .selectExpr("word", "occurrences", f"{most_frequent_expr} AS leader")
        .filter(f"-leader.negated >= {min_ratio} * occurrences")
        .groupBy("word", "occurrences")
        .agg(
            *exprs(
                "min(leader).word AS suggestion",
                "-min(leader).negated AS suggestion_occurrences",
            )
        )
    )


def _filter_candidate_words(vocabulary: DataFrame, min_ratio: int) -> DataFrame:
    """Prune words that cannot match, since generating patterns is quadratic in word length.

    A single edit leaves the first or last half of the shorter word unchanged, so these halves serve as
    blocking keys: a candidate must share one with a word at least ``min_ratio`` times more or less frequent.
    """
    blocking_keys = [
        f"xxhash64('{side}', {shorter_length}, {side}(word, int(({shorter_length}) / 2)))"
        for side in ("left", "right")
        for shorter_length in ("length(word)", "length(word) - 1")
    ]
    word_halves = vocabulary.selectExpr(
        "*", f"explode(array({', '.join(blocking_keys)})) AS half"
    )
    candidate_blocks = (
        word_halves.groupBy("half")
        .agg(
            *exprs(
                "min(occurrences) AS fewest",
                "max(occurrences) AS most",
                "count(*) AS group_rows",
            )
        )
        .filter(f"most >= {min_ratio} * fewest")
    )
    return (
        skew_join_summary(word_halves, candidate_blocks, ["half"], spread_by=["word"])
        .filter(
            f"most >= {min_ratio} * occurrences OR occurrences >= {min_ratio} * fewest"
        )
        .select("word", "occurrences")
        .distinct()
    )
