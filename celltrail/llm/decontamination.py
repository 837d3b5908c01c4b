"""Benchmark decontamination: stream a corpus through a suffix automaton of the test items.

Text is normalized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. A *window* is
a word 13-gram of an item, or the entire item if it is shorter. A word in a document is a *hit* if it
falls within an occurrence of a window.

Matching does not shuffle any text. Each automaton holds about ``AUTOMATON_TEXT_BYTES`` of items, which
bounds the task size; a larger benchmark is sharded across several automata, with one scan per shard.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    equal_null,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
)

from celltrail.llm.columns import (
    covered_length,
    document_key,
    pack_keyed_rows,
    replace_spans,
)
from celltrail.llm.suffix_automaton import SuffixAutomaton
from celltrail.llm.texts import validate_window_size, map_texts
from celltrail.operators.frames import union_all
from celltrail.operators.skew import join_lookup_to_table

WINDOW = 13
MAX_COVERAGE = Fraction(1, 20)
AUTOMATON_TEXT_BYTES = 2 * 2**20

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_SPAN_TYPE = "struct<first_word: int, end_word: int, start: int, end: int>"
_OVERLAP_SCHEMA = f"n_words long, spans array<{_SPAN_TYPE}>, items array<string>"

BenchmarkItem = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_coverage: Fraction = MAX_COVERAGE,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit``, matched ``spans`` and ``items``, and ``contaminated`` flag.

    The ``items`` input has ``item_id`` and ``text`` columns; matched ids are returned as sorted strings. Each
    span holds half-open word and UTF-8 byte ranges. A document is contaminated if it has hits and they
    cover at least ``max_coverage`` of its words.

    Null and empty texts have no words and never match. An item with a null id can match but is not
    listed. Rows with the same ``doc_id`` (including null) and text count as one document. Other columns
    are ignored.
    """
    overlaps = _find_overlaps(docs, items, window, max_coverage, automaton_bytes)
    return overlaps.select(
        "key.doc_id", "n_words", "n_hit", "spans", "items", "contaminated"
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_coverage: Fraction = MAX_COVERAGE,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    Matches are computed on the input; the cleaned text is not checked again. Rows without a match,
    including duplicates, and all other columns pass through unchanged.
    """
    matches = _find_overlaps(docs, items, window, max_coverage, automaton_bytes).filter(
        col("n_hit") > 0
    )
    joined = join_lookup_to_table(
        pack_keyed_rows(docs, document_key()),
        matches.select("key", "spans", "contaminated"),
        ["key"],
    )
    cleaned = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"), "")
    )
    return (
        joined.filter(~equal_null("contaminated", lit(True)))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


class NgramMatcher:
    """Finds every occurrence of the items' windows in a text, in one pass over its words."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        sequences = [
            (item_id, tokens) for item_id, text in items if (tokens := _tokenize(text))
        ]
        self._automaton = automaton = SuffixAutomaton(tokens for _, tokens in sequences)
        self._shortest = min([window, *(len(tokens) for _, tokens in sequences)])
        states = automaton.states_after_their_links()

        # Identify each window by its state. A longer match maps to the state of its last ``window`` words.
        window_states = list(range(len(automaton.link)))
        for state in states:
            if automaton.longest[automaton.link[state]] >= window:
                window_states[state] = window_states[automaton.link[state]]
        self._items_of = defaultdict(set)
        for item_id, tokens in sequences:
            for _, _, state in automaton.longest_matches(
                tokens, min(window, len(tokens))
            ):
                self._items_of[window_states[state]].add(item_id)

        # For each state, store the (size, state) of every window that is a suffix of its longest substring.
        self._windows = [()] * len(window_states)
        for state in states:
            own_windows = (
                ((min(window, automaton.longest[state]), state),)
                if state in self._items_of
                else ()
            )
            self._windows[state] = self._windows[automaton.link[state]] + own_windows

    def overlap(
        self, text: bytes
    ) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        """Return the text's word count, its merged match spans and the ids of the matching items."""
        tokens = _tokenize(text)
        spans, matched_states = [], set()
        for end, length, state in self._automaton.longest_matches(
            tokens, self._shortest
        ):
            for size, window_state in self._windows[state]:
                if size <= length:
                    matched_states.add(window_state)
                    start = end - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        word_offsets = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if spans else []
        )
        spans_with_offsets = [
            (start, end, word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in spans
        ]
        return (
            len(tokens),
            spans_with_offsets,
            list(
                {
                    item_id
                    for window_state in matched_states
                    for item_id in self._items_of[window_state]
                }
                - {None}
            ),
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    max_coverage: Fraction,
    automaton_bytes: int,
) -> DataFrame:
    """Compute ``find_contamination`` results by document key. Only the first scan emits unmatched documents."""
    validate_window_size(window)

    def scan_with_shard(shard_index: int, shard: Sequence[BenchmarkItem]) -> DataFrame:
        overlap = map_texts(
            NgramMatcher(shard, window).overlap, col("text"), _OVERLAP_SCHEMA
        )
        overlaps = docs.select(document_key().alias("key"), inline(array(overlap)))
        return overlaps.filter(F.size("spans") > 0) if shard_index else overlaps

    def merge_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    scans = union_all(
        scan_with_shard(*indexed_shard)
        for indexed_shard in enumerate(_shard_items(items, automaton_bytes))
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        scans.groupBy("key")
        .agg(
            F.max(n_words).alias("n_words"),
            merge_arrays("spans"),
            merge_arrays("items"),
        )
        .withColumn(
            "n_hit", covered_length(col("spans.first_word"), col("spans.end_word"))
        )
        .withColumn(
            "contaminated",
            (n_hit > 0)
            & (n_hit * max_coverage.denominator >= n_words * max_coverage.numerator),
        )
    )


def _shard_items(items: DataFrame, shard_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield the items in shards of about ``shard_bytes``, or one empty shard if there are no items."""
    shard, size = [], 0
    texts = items.filter(isnotnull("text")).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    for item_id, text in texts.toLocalIterator():
        if shard and size + len(text) > shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, bytes(text)))
        size += len(text)
    yield shard
