"""Expressions that clean and standardize product descriptions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from shelfcast.defaults import DOMINANT_PHRASES
from shelfcast.functions.sql import literal

# Java's character classes match only ASCII unless the pattern starts with this flag.
_UNICODE = "(?U)"
# Nested calls compile each pattern once but deepen the plan, so above this limit patterns run in a loop.
_MAX_NESTED_PATTERNS = 24


@dataclass(frozen=True, order=True)
class TextRule:
    """Rule that replaces every match of ``pattern``: a regex if ``kind`` is 'regex', otherwise a literal string."""

    ord: int
    kind: str
    pattern: str
    replacement: str

    @property
    def is_regex(self) -> bool:
        return self.kind == "regex"

    def sql_arguments(self) -> tuple[str, str]:
        """Return the pattern and replacement as SQL literals. Group references in the replacement are not expanded."""
        if not self.is_regex:
            return literal(self.pattern), literal(self.replacement)
        escaped_replacement = self.replacement.replace("\\", "\\\\").replace("$", "\\$")
        return literal(_UNICODE + self.pattern), literal(escaped_replacement)


def collapse_whitespace(text: str) -> str:
    """Collapse each run of Unicode whitespace to a single space, and trim."""
    return rf"trim(regexp_replace({text}, r'{_UNICODE}\s+', ' '))"


def normalize_case_and_whitespace(text: str) -> str:
    """Lowercase and collapse whitespace, the minimal normalization for comparing texts."""
    return collapse_whitespace(f"lower({text})")


def clean_text(text: str) -> str:
    """Lowercase, replace commas and then ' and ' with a space in one pass each, and collapse whitespace."""
    return collapse_whitespace(
        f"replace(replace(lower({text}), ',', ' '), ' and ', ' ')"
    )


def words(text: str) -> str:
    """Split the text into words on Unicode whitespace."""
    return rf"regexp_extract_all({text}, r'{_UNICODE}\S+', 0)"


def is_lower_case(text: str) -> str:
    """Check whether the text has cased letters and all of them are lowercase."""
    return rf"(NOT {text} RLIKE r'[\p{{IsUppercase}}\p{{IsTitlecase}}]' AND {text} RLIKE r'\p{{IsLowercase}}')"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Check whether the text contains any term as a literal substring, ignoring word boundaries."""
    return (
        "("
        + (
            " OR ".join(f"contains({text}, {literal(term)})" for term in terms)
            or "false"
        )
        + ")"
    )


def strip_phrases_and_digits(
    text: str, phrases: Sequence[str] = DOMINANT_PHRASES
) -> str:
    """Remove the phrases in order, then all digits. Surrounding whitespace is preserved."""
    for phrase in phrases:
        text = f"replace({text}, {literal(phrase)}, '')"
    return rf"regexp_replace({text}, r'\p{{Nd}}+', '')"


def apply_text_rules(text: str, rules: Iterable[TextRule]) -> str:
    """Apply the rules in ascending ``ord`` order, each to the output of the previous rule."""
    active_rules = _active_rules(rules)
    can_nest = sum(rule.is_regex for rule in active_rules) <= _MAX_NESTED_PATTERNS
    for should_nest, rule_group in groupby(
        active_rules, key=lambda rule: can_nest and rule.is_regex
    ):
        if should_nest:
            for rule in rule_group:
                text = f"regexp_replace({text}, {', '.join(rule.sql_arguments())})"
        else:
            text = f"aggregate({_rule_array(rule_group)}, {text}, (so_far, rule) -> {_apply_rule('so_far')})"
    return text


def standardize(text: str, rules: Iterable[TextRule]) -> str:
    """Standardize a description: clean it, apply the rules, and clean it again."""
    return clean_text(apply_text_rules(clean_text(text), rules))


def applied_rule_ords(text: str, rules: Iterable[TextRule]) -> str:
    """Return the ``ord`` of every rule that changes the text during ``apply_text_rules``."""
    empty_array = "CAST(array() AS ARRAY<BIGINT>)"
    active_rules = _active_rules(rules)
    if not active_rules:
        return empty_array
    applied_ords = (
        "IF(changed = state.text, state.fired, array_append(state.fired, rule.ord))"
    )
    next_state = f"transform(array({_apply_rule('state.text')}), changed -> struct(changed AS text, {applied_ords} AS fired))"
    initial_state = f"struct({text} AS text, {empty_array} AS fired)"
    return f"aggregate({_rule_array(active_rules)}, {initial_state}, (state, rule) -> {next_state}[0]).fired"


def _active_rules(rules: Iterable[TextRule]) -> list[TextRule]:
    return sorted(rule for rule in rules if rule.pattern)


def _rule_array(rules: Iterable[TextRule]) -> str:
    template = (
        "named_struct('ord', {}L, 'is_regex', {}, 'pattern', {}, 'replacement', {})"
    )
    return f"array({', '.join(template.format(r.ord, r.is_regex, *r.sql_arguments()) for r in rules)})"


def _apply_rule(text: str) -> str:
    arguments = f"{text}, rule.pattern, rule.replacement"
    return f"IF(rule.is_regex, regexp_replace({arguments}), replace({arguments}))"
