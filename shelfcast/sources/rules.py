"""Loaders for manually maintained rules in tables or JSON files. The rules are inlined into the query plan."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import TextRule
from shelfcast.sources.files import read_text
from shelfcast.sources.tables import collect_bounded

MAX_RULES = 20_000
TEXT_RULE_KINDS = ("variation", "regex", "spelling", "fixup")


@dataclass(frozen=True)
class Exclusions:
    """Stock codes and keywords that identify lines to exclude from product demand."""

    codes: tuple[str, ...] = ()
    anomalies: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()


@dataclass(frozen=True, order=True)
class KeywordRule:
    """A rule that assigns ``category`` to descriptions containing ``keyword``; ``kind`` is 'tag' or 'override'."""

    ord: int
    kind: str
    category: str
    keyword: str


def exclusions_from_table(table: DataFrame) -> Exclusions:
    """Load exclusions from a table with ``kind`` ('code', 'anomaly' or 'keyword') and ``term`` columns."""
    rows = collect_bounded(table.select("kind", "term"), MAX_RULES, "exclusion rules")

    def get_terms(kind: str) -> tuple[str, ...]:
        return tuple(sorted({row.term for row in rows if row.kind == kind}))

    return Exclusions(
        codes=get_terms("code"),
        anomalies=get_terms("anomaly"),
        keywords=get_terms("keyword"),
    )


def keyword_rules_from_table(table: DataFrame) -> list[KeywordRule]:
    """Load category keyword rules, sorted by ``ord``."""
    rows = collect_bounded(
        table.select("ord", "kind", "category", "keyword"), MAX_RULES, "keyword rules"
    )
    return sorted(KeywordRule(*row) for row in rows)


def text_rules_from_table(table: DataFrame) -> list[TextRule]:
    """Load rewrite rules in the order they are applied."""
    rows = collect_bounded(
        table.select("ord", "kind", "rule_pattern", "replacement"),
        MAX_RULES,
        "text rules",
    )
    return sorted(TextRule(*row) for row in rows)


def text_rules_from_json(
    spark: SparkSession, files: Iterable[tuple[str, str]]
) -> list[TextRule]:
    """Load rewrite rules from ``(kind, path)`` pairs, preserving file and entry order.

    Each file contains one JSON object. An entry is either ``"replacement": ["pattern", ...]``, typically for
    variations and regular expressions, or ``"pattern": "replacement"``, typically for misspellings.
    """
    entries = []
    for kind, path in files:
        if kind not in TEXT_RULE_KINDS:
            raise ValueError(f"rule kind {kind!r} is none of {TEXT_RULE_KINDS}")
        for key, value in json.loads(read_text(spark, path)).items():
            if isinstance(value, str):
                entries.append((kind, key, value))
            else:
                entries.extend((kind, pattern, key) for pattern in value)
    return [
        TextRule(position, *entry) for position, entry in enumerate(entries, start=1)
    ]
