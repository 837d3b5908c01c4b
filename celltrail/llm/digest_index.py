"""A string lookup table available to every task, stored as sorted 64-bit digests in memory-mapped files.

Each executor fetches the files once and its tasks share them through the page cache, so a large index
uses disk space rather than memory. A lookup is a binary search for the digest followed by a comparison
with the stored string, so a hash collision can never return the wrong row.
"""

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from celltrail.llm.texts import hash_words, utf8_texts
from celltrail.operators.skew import size_in_bytes
from celltrail.scratch import new_scratch_path
from celltrail.sources.files import Location

SEGMENT_BYTES = 32 * 2**20
MAX_INDEX_BYTES = 16 * 2**30


def publish_index(
    entries: DataFrame,
    segment_bytes: int = SEGMENT_BYTES,
    max_bytes: int = MAX_INDEX_BYTES,
) -> list[str] | None:
    """Index rows by their unique ``entry`` string and return the file names to pass to ``DigestIndex.open``.

    Each task sorts one segment. The files are written to the shared directory so that new executors can also
    fetch them. Return ``None`` if the entries exceed ``max_bytes``, since every executor gets a full copy.
    """
    if (total_bytes := size_in_bytes(entries)) > max_bytes:
        return None
    spark = entries.sparkSession
    num_segments = math.ceil(total_bytes / segment_bytes)

    @arrow_udf("int")
    def assign_segment(strings: pa.Array) -> pa.Array:
        return pa.array((digests(strings) >> 32) * num_segments >> 32, pa.int32())

    def serialize(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "content": [
                    write_segment(
                        table.drop_columns("segment"), digests(table["entry"])
                    )
                ]
            }
        )

    partitioned = entries.withColumn(
        "segment", assign_segment("entry")
    ).repartitionById(max(num_segments, 1), "segment")
    index_dir = Location(spark, new_scratch_path(spark, "index"))
    file_names = []
    for row in (
        partitioned.groupBy("segment")
        .applyInArrow(serialize, "content binary")
        .toLocalIterator()
    ):
        file_names.append(f"{uuid.uuid4().hex}.arrow")
        file = index_dir.child(file_names[-1])
        file.create(row.content)
        spark.sparkContext.addFile(file.absolute())
    return file_names


def digests(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the 64-bit xxhash of each string."""
    return hash_words(list(utf8_texts(strings)))


def write_segment(table: pa.Table, keys: np.ndarray) -> bytes:
    """Add ``keys`` as a ``digest`` column, sort by it and serialize the table as an uncompressed Arrow file."""
    sorted_table = (
        table.append_column("digest", pa.array(keys)).sort_by("digest").combine_chunks()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_table.schema) as writer:
        writer.write_table(sorted_table)
    return sink.getvalue().to_pybytes()


class DigestIndex:
    """An index of memory-mapped segments, range-partitioned by digest."""

    def __init__(self, paths: Sequence[str]):
        self._segments = [
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0) for path in paths
        ]

    @classmethod
    def open(cls, file_names: Sequence[str]) -> "DigestIndex":
        """Memory-map the executor's copy of a published index. Call this from within a task."""
        return cls([SparkFiles.get(name) for name in file_names])

    def find(self, strings: pa.Array, keys: np.ndarray) -> dict[int, dict]:
        """Look up ``strings`` by their digests (``keys``) and return the matching rows, keyed by input position."""
        matches = {}
        sort_order = np.argsort(keys)
        sorted_keys = keys[sort_order]
        for segment in self._segments:
            stored_keys = segment["digest"].to_numpy()
            probes = sort_order[
                np.searchsorted(sorted_keys, stored_keys[0]) : np.searchsorted(
                    sorted_keys, stored_keys[-1], "right"
                )
            ]
            positions, ends = (
                np.searchsorted(stored_keys, keys[probes], side)
                for side in ("left", "right")
            )
            # This loop repeats only when several stored strings share a digest (a hash collision).
            while (has_candidate := positions < ends).any():
                probes, positions, ends = (
                    probes[has_candidate],
                    positions[has_candidate],
                    ends[has_candidate],
                )
                rows = segment.take(positions)
                is_match = pc.equal(rows["entry"], strings.take(probes))
                matched_probes = probes[is_match.to_numpy(zero_copy_only=False)]
                matches.update(
                    zip(
                        matched_probes.tolist(),
                        rows.filter(is_match).to_pylist(),
                        strict=True,
                    )
                )
                positions = positions + 1
        return matches
