"""Rule-based quality filtering: thresholds compiled into a single projection of built-in Spark functions.

The plan has no shuffle or Python UDF, and a text of n words costs at most O(n log n).
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from celltrail.functions.columns import any_of, let
from celltrail.llm.columns import WORD_PATTERN, covered_length, with_fields, words

REPEAT_WINDOW = 8

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have or not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}
DEFAULT_STOP_WORDS = tuple(" ".join(STOP_WORDS.values()).split())

# Signals a rule can check, as (numerator, denominator). A denominator of None means a raw count.
SIGNALS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a ``signal``, enforced for texts with at least ``from_words`` words."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"unknown signal {self.signal!r}; choose from {', '.join(SIGNALS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the rule. A 0/0 ratio evaluates to null."""
        numerator, denominator = SIGNALS[self.signal]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        bounds = ((operator.lt, self.at_least), (operator.gt, self.at_most))
        out_of_bounds = any_of(
            compare(value, bound) for compare, bound in bounds if bound is not None
        )
        return (counts["n_words"] >= self.from_words) & out_of_bounds


DEFAULT_RULES = (
    Rule("words", at_least=20),
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbols_per_word", at_most=0.1),
    Rule("capital_share", at_most=0.3),
    Rule("stop_word_share", at_least=0.02, from_words=50),
    Rule("repeated_word_share", at_most=0.3),
    Rule("duplicate_line_share", at_most=0.4),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Add text counts (see ``SIGNALS``), the failing signal names as ``failed_rules``, and a ``kept`` flag.

    Only lines containing a word are counted, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once in the text.
    Pass lowercase ``stop_words`` for languages other than English, German, French and Spanish.

    Each row is evaluated on its text alone, so duplicate rows are preserved. Null or empty text has all
    counts 0 and can only fail rules on ``words``. Existing columns with the same names are overwritten.
    """
    return with_fields(docs, _evaluate_rules(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass all rules (see ``apply_rules``), without adding columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    def add_rule_results(counts: Column) -> Column:
        violations = array(
            *[when(rule.is_broken(counts), rule.signal) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.filter(violations, lambda signal: signal.isNotNull())
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda x: _compute_text_counts(text, x["words"], x["lines"], stop_words),
        ),
        add_rule_results,
    )


def _compute_text_counts(
    text: Column, text_words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    counts = {
        "n_words": size(text_words),
        "word_chars": F.length(concat_ws("", text_words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": count_where(
            text_words, lambda word: word.isin(_expand_case_variants(stop_words))
        ),
        "n_repeat_words": _count_repeated_words(text_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_where(lines, lambda line: line.rlike(r"^\s*[-*•]\s")),
        "n_ellipsis_lines": count_where(
            lines, lambda line: rtrim(line).endswith("...") | line.endswith("…")
        ),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _expand_case_variants(stop_words: Sequence[str]) -> list[str]:
    """Return common case variants of each stop word, which is far cheaper than lowercasing the corpus."""
    return sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by duplicate windows. The sort is skipped for texts with no duplicates."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def matches_adjacent(entry: Column, index: Column) -> Column:
            return any_of(
                get(sorted_windows, index + offset)["window"] == entry["window"]
                for offset in (-1, 1)
            )

        return F.filter(sorted_windows, matches_adjacent)["start"]

    def count_covered_words(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        dup_starts = let(sort_array(indexed), find_duplicate_starts)
        length = let(
            dup_starts,
            lambda xs: covered_length(
                xs, transform(xs, lambda start: start + REPEAT_WINDOW)
            ),
        )
        return when(size(array_distinct(windows)) < size(windows), length).otherwise(0)

    starts = sequence(lit(1), size(text_words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(text_words, start, REPEAT_WINDOW))
    )
    return when(
        size(text_words) > REPEAT_WINDOW, let(windows, count_covered_words)
    ).otherwise(0)
