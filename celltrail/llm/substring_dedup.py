"""Substring deduplication using Aho-Corasick automata.

Window fingerprints identify duplicate passages (see ``recurring``). Each passage is extracted from the
earlier document and sent to the shards whose documents repeat it. Each shard compiles its passages into
automata and scans its documents with them. The cost therefore scales with corpus size, not corpus size
times passage count, and words are only removed on an exact text match, never on a fingerprint alone.
"""

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from celltrail.functions.columns import let
from celltrail.llm.columns import words
from celltrail.llm.parcels import plan_shuffle, materialize_and_free_shuffle
from celltrail.llm.recurring import find_duplicate_passages
from celltrail.llm.texts import validate_window_size, utf8_texts
from celltrail.operators.skew import join_lookup

WINDOW = 13
# Fingerprinting this much text uses about 80 MB per task, regardless of corpus size.
SHARD_TEXT_BYTES = 3 * 2**20
# An automaton uses about 60 bytes per passage character.
AUTOMATON_CHARACTERS = 2**20

_RANGE_TYPE = "struct<first_word: int, end_word: int>"
_CLEANED_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, removed array<{_RANGE_TYPE}>"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a lower id.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and the ``removed``
    half-open word ranges. Words are compared exactly, ignoring the whitespace between them, and retained
    words keep their trailing whitespace. Windows are matched on the input, not on the deduplicated text.

    Null text stays null and has no words. Duplicates within a document, or across rows sharing an id,
    are kept. Rows with a null id are neither deduplicated nor matched against. Invalid UTF-8 bytes are
    replaced with U+FFFD. Other columns are ignored.
    """
    validate_window_size(window)
    docs = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    plan = plan_shuffle(
        docs, docs.agg(F.sum(octet_length("text"))).first()[0], shard_bytes
    )
    row_type = to_arrow_type(StructType.fromDDL(_CLEANED_SCHEMA))

    def assign_shard(doc_id: Column) -> Column:
        return pmod(xxhash64(doc_id), lit(plan.shards))

    def deduplicate(shard_docs: pa.Table, passages: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(list(_clean_shard(shard_docs, passages)), row_type)
        )

    duplicates = materialize_and_free_shuffle(
        find_duplicate_passages(docs, window, plan, shard_bytes), "passages"
    )
    passages = _extract_passages(
        duplicates.withColumn("wanted_in", assign_shard(col("doc_id"))), docs, window
    )
    sharded = docs.withColumn(
        "shard", assign_shard(coalesce("doc_id", xxhash64("text")))
    )
    return (
        sharded.groupBy("shard")
        .cogroup(passages.groupBy("wanted_in"))
        .applyInArrow(deduplicate, _CLEANED_SCHEMA)
    )


def _extract_passages(duplicates: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Extract each ``passage`` from its ``origin`` document, once per target shard (``wanted_in``)."""
    spans = duplicates.groupBy("origin", "wanted_in").agg(
        collect_set(struct("start", "length")).alias("spans")
    )

    def slice_passages(all_words: Column) -> Column:
        return transform(
            "spans", lambda span: F.slice(all_words, span["start"] + 1, span["length"])
        )

    return (
        join_lookup(spans, docs.toDF("origin", "origin_text"), ["origin"], "inner")
        .select(
            "wanted_in",
            "origin",
            explode(let(words(col("origin_text")), slice_passages)).alias("words"),
        )
        .where(size("words") >= window)
        .select("wanted_in", "origin", concat_ws(" ", "words").alias("passage"))
    )


def _clean_shard(shard_docs: pa.Table, passages: pa.Table) -> Iterator[tuple]:
    doc_ids = shard_docs["doc_id"].to_pylist()
    texts = list(utf8_texts(shard_docs["text"]))
    lines = [_to_padded_line(b" ".join(text.split())) for text in texts]
    matches_by_doc = [[] for _ in lines]
    for automaton in _build_automata(passages):
        for doc_id, line, matches in zip(doc_ids, lines, matches_by_doc, strict=True):
            if doc_id is not None:
                matches.extend(
                    (end, length)
                    for end, (origin, length) in automaton.iter(line)
                    if origin < doc_id
                )

    not_null_mask = shard_docs["text"].is_valid().to_pylist()
    for doc_id, text, has_text, line, matches in zip(
        doc_ids, texts, not_null_mask, lines, matches_by_doc, strict=True
    ):
        removed = _word_ranges(line, matches)
        n_words = line.count(" ") - 1 if text.strip() else 0
        n_removed = sum(end - start for start, end in removed)
        yield doc_id, (
            _remove_word_ranges(text, removed) if has_text else None
        ), n_words, n_removed, removed


def _to_padded_line(normalized_text: bytes) -> str:
    """Decode to one character per byte and pad both ends with a space so that only whole words match."""
    return f" {normalized_text.decode('latin-1')} "


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield size-limited automata that map each passage to its lowest origin id and its word count."""
    deduped = passages.group_by("passage", use_threads=False).aggregate(
        [("origin", "min")]
    )
    automaton, n_chars = ahocorasick.Automaton(), 0
    for passage, origin in zip(
        utf8_texts(deduped["passage"]), deduped["origin_min"].to_pylist(), strict=True
    ):
        if n_chars >= AUTOMATON_CHARACTERS:
            automaton.make_automaton()
            yield automaton
            automaton.clear()
            n_chars = 0
        automaton.add_word(_to_padded_line(passage), (origin, passage.count(b" ") + 1))
        n_chars += len(passage)
    if n_chars:
        automaton.make_automaton()
        yield automaton


def _word_ranges(
    line: str, matches: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert (trailing space offset, word count) matches to word ranges, merging any that overlap or are adjacent."""
    ranges, end, prev_offset = [], 0, 0
    for end_offset, length in sorted(matches):
        end += line.count(" ", prev_offset, end_offset)
        prev_offset, start = end_offset, end - length
        while ranges and ranges[-1][1] >= start:
            start = min(start, ranges.pop()[0])
        ranges.append((start, end))
    return ranges


def _remove_word_ranges(text: bytes, word_ranges: Sequence[tuple[int, int]]) -> bytes:
    if not word_ranges:
        return text
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(word_ranges)], len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
