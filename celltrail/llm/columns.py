"""Column expressions for text, and helpers that pass a caller's columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from celltrail.functions.columns import let, pack_struct, quote_identifier

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def document_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(key.alias("key"), pack_struct(docs.columns).alias("row"))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is unpacked by a generator, so downstream filters and projections cannot recompute it.
    """
    return _select_with_struct_fields(df, [(name,) for name in df.columns], struct)


def unpack_with_fields(packed: DataFrame, struct: Column) -> DataFrame:
    """Like ``with_fields``, but unpack the columns from ``pack_keyed_rows`` and drop all temporary columns."""
    return _select_with_struct_fields(
        packed, [("row", name) for name in packed.schema["row"].dataType.names], struct
    )


def covered_length(starts: Column, ends: Column) -> Column:
    """Return the length of the union of the half-open spans given by ``starts`` and ``ends``."""
    gaps = transform(
        _span_gaps(starts, ends, lit(0)),
        lambda gap: greatest(gap["end"] - gap["start"], lit(0)),
    )
    max_end = coalesce(array_max(ends), lit(0)).cast("long")
    return aggregate(gaps, max_end, lambda acc, gap: acc - gap)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each UTF-8 byte span ``(start, end)`` with ``replacement``. A no-op if ``spans`` is null."""

    def extract_gaps(content: Column) -> Column:
        gaps = _span_gaps(spans["start"], spans["end"], F.length(content))
        return transform(
            gaps,
            lambda gap: content.substr(
                gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        )

    return when(spans.isNull(), text).otherwise(
        array_join(let(text.cast("binary"), extract_gaps), replacement)
    )


def _select_with_struct_fields(
    df: DataFrame, paths: list[tuple[str, ...]], struct: Column
) -> DataFrame:
    unpacked = inline(array(struct))
    field_names = {name.lower() for name in df.select(unpacked).columns}
    return df.select(
        *[
            quote_identifier(*path)
            for path in paths
            if path[-1].lower() not in field_names
        ],
        unpacked
    )


def _span_gaps(starts: Column, ends: Column, length: Column) -> Column:
    """Return the gaps before, between and after spans. Overlapping spans produce a negative-length gap."""
    return zip_with(
        array_prepend(sort_array(ends), 0),
        array_append(sort_array(starts), length),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
