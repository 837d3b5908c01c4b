"""Classify page URLs against allow and block rules stored in a ``digest_index``.

Index lookups avoid shuffling the pages. Each URL needs one lookup per host label to get the path lengths
of that domain's rules, then one lookup per path length. Rule sets too large for an executor's disk fall
back to joins, which follow the same two steps and produce the same verdicts.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    every,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from celltrail.functions.columns import let
from celltrail.llm.columns import pack_keyed_rows, unpack_with_fields, with_fields
from celltrail.llm.digest_index import (
    MAX_INDEX_BYTES,
    SEGMENT_BYTES,
    DigestIndex,
    digests,
    publish_index,
)
from celltrail.operators.skew import join_lookup
from celltrail.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DECISION_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})

Address = tuple[str, str]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    segment_bytes: int = SEGMENT_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the parsed ``host`` and ``path``, the matching ``rule`` and the ``verdict`` for each ``url``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest rule takes
    precedence, then the longest host, then block over allow. If no rule matches the original URL, ``rule``
    is null and the URL is normalised and matched again to prevent blocklist evasion: the user name, port
    and trailing dot are stripped, and an empty path becomes ``/``. If there is still no match, the verdict
    is ``default_verdict``.

    A URL that is null or has no ``://`` gets an empty host and path. A rule's path defaults to ``/``, rules
    without a host or verdict are ignored, and any verdict other than allow is treated as block. Rows are
    classified independently, and existing columns with the output names are overwritten.
    """
    entries = materialize_to_parquet(_entries(rules), "url-rules")
    max_rule_length = entries.agg(F.max(F.length("entry"))).first()[0] or 0
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = with_fields(
        pages, struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    if (
        segment_names := publish_index(entries, segment_bytes, max_index_bytes)
    ) is None:
        return _classify_by_joins(parsed, entries, max_rule_length, default_verdict)
    return with_fields(
        parsed, _classify_by_index(segment_names, max_rule_length, default_verdict)
    )


def _classify_by_index(
    segment_names: Sequence[str], max_rule_length: int, default_verdict: str
) -> Column:
    @arrow_udf("rule string, verdict string")
    def classify_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = DigestIndex.open(segment_names)
        for hosts, paths in batches:
            addresses = list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
            matches = _find_best_rules(index, set(addresses), max_rule_length)
            normalised = {
                address: _normalise_address(*address)
                for address in addresses
                if address not in matches
            }
            normalised_matches = _find_best_rules(
                index, set(normalised.values()) - normalised.keys(), max_rule_length
            )
            verdicts = {
                address: verdict for address, (_, verdict) in normalised_matches.items()
            }
            fallbacks = {
                address: (None, verdicts.get(canonical, default_verdict))
                for address, canonical in normalised.items()
            }
            yield pa.array(map((matches | fallbacks).get, addresses), _DECISION_TYPE)

    return classify_batches("host", "path")


def _classify_by_joins(
    parsed: DataFrame, entries: DataFrame, max_rule_length: int, default_verdict: str
) -> DataFrame:
    def get_suffixes(labels: Column) -> Column:
        return transform(
            labels,
            lambda _, start: concat_ws(".", F.slice(labels, start + 1, size(labels))),
        )

    address = struct("host", "path")
    hostname = rtrim(
        substring_index(substring_index("host", "@", -1), ":", 1), lit(".")
    )
    normalised = struct(
        hostname.alias("host"),
        coalesce(nullif("path", lit("")), lit("/")).alias("path"),
    )
    lookup_keys = (
        parsed.select("host", "path")
        .distinct()
        .select(
            address.alias("key"), inline(array_distinct(array(address, normalised)))
        )
        .withColumn(
            "domain",
            explode(
                let(split(right("host", lit(max_rule_length + 1)), r"\."), get_suffixes)
            ),
        )
    )
    candidates = (
        join_lookup(
            lookup_keys,
            entries.select(col("entry").alias("domain"), "path_lengths"),
            ["domain"],
            "inner",
        )
        .withColumn("length", explode("path_lengths"))
        .filter(col("length") <= F.length("path"))
        .withColumns(
            {
                "entry": concat("domain", left("path", "length")),
                "as_written": address == col("key"),
            }
        )
    )
    priority = struct(
        "as_written", F.length("entry"), F.length("domain"), "entry", "verdict"
    )
    matches = join_lookup(
        candidates, entries.select("entry", "verdict"), ["entry"], "inner"
    )
    classified = join_lookup(
        pack_keyed_rows(parsed, address),
        matches.groupBy("key").agg(F.max(priority).alias("best")),
        ["key"],
    )
    rule = when(col("best.as_written"), col("best.entry"))
    verdict = coalesce("best.verdict", lit(default_verdict))
    return unpack_with_fields(
        classified, struct(rule.alias("rule"), verdict.alias("verdict"))
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _entries(rules: DataFrame) -> DataFrame:
    """Build the lookup entries: ``path_lengths`` for each host, and a ``verdict`` for each host and path."""
    path = regexp_replace(coalesce("path", lit("")), "^/?", "/")
    valid_rules = rules.filter((col("host") != "") & isnotnull("verdict"))
    rules = valid_rules.select(
        _ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    verdict = when(every(col("verdict") == ALLOW), ALLOW).otherwise(BLOCK)
    rule_entries = rules.groupBy(concat("host", "path").alias("entry")).agg(
        verdict.alias("verdict")
    )
    host_entries = rules.groupBy(col("host").alias("entry")).agg(
        collect_set(F.length("path")).alias("path_lengths")
    )
    return rule_entries.unionByName(host_entries, allowMissingColumns=True)


def _find_best_rules(
    index: DigestIndex, addresses: set[Address], max_rule_length: int
) -> dict[Address, tuple[str, str]]:
    """Return the highest-priority rule and its verdict for each address that has a match."""
    domains_by_host = {
        host: _domain_suffixes(host, max_rule_length)
        for host in {host for host, _ in addresses}
    }
    host_entries = _look_up(
        index, [domain for domains in domains_by_host.values() for domain in domains]
    )
    candidates = [
        (len(domain) + length, len(domain), domain + path[:length], (host, path))
        for host, path in addresses
        for domain in domains_by_host[host]
        if domain in host_entries
        for length in host_entries[domain]["path_lengths"]
        if length <= len(path)
    ]
    rule_entries = _look_up(index, [rule for _, _, rule, _ in candidates])
    # Sort by ascending priority so that higher-priority rules overwrite the others in the dict.
    matches = sorted(
        candidate for candidate in candidates if candidate[2] in rule_entries
    )
    return {
        address: (rule, rule_entries[rule]["verdict"])
        for _, _, rule, address in matches
    }


def _look_up(index: DigestIndex, keys: Sequence[str]) -> dict[str, dict]:
    unique_keys = pa.array(keys, pa.string()).unique()
    return {
        row["entry"]: row
        for row in index.find(unique_keys, digests(unique_keys)).values()
    }


def _domain_suffixes(host: str, max_rule_length: int) -> list[str]:
    """Return the host and its parent domains, truncating hosts that are too long to match a rule in full."""
    labels = host[-max_rule_length - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(len(labels))]


def _normalise_address(host: str, path: str) -> Address:
    return host.rpartition("@")[2].partition(":")[0].rstrip("."), path or "/"
