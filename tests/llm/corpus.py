"""Synthetic text and small DataFrames for tests."""

import random
from collections import Counter

from shelfcast.sources.tables import create_small_dataframe

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly wh sh".split(),
    "de": "sch ein ung ich keit ver ge zu ü ö ä ß pf tz".split(),
    "fr": "eau ou oi é è ê ç aux ment que ier elle".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row score rank words position host path label language leaks start length offset ids tag node n_links"
    " n_tokens pieces draw vector group keeper count"
).split()


def generate_text(seed, n_words: int, language: str = "en") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from texts or ``(doc_id, text, ...)`` tuples, with conflicting columns added."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [row + ("en", "web")[len(row) - 2 :] for row in rows]
    return add_conflicting_columns(
        create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
            partitions
        )
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'other' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )
