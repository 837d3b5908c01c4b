"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from celltrail.llm.digest_index import DigestIndex, write_segment
from celltrail.llm.queries import URL_RULES
from celltrail.llm.url_filter import RULE_SCHEMA, classify_urls
from celltrail.operators.frames import literal_frame
from tests.helpers import assert_same_rows, executed_plan
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns

PARAMETRIZE_LOOKUP_MODES = pytest.mark.parametrize(
    "limit", [2**30, 0], ids=["mapped", "joined"]
)


def test_index_lookup_handles_digest_collisions(tmp_path):
    rows = pa.table({"entry": ["a", "b", "c", "d"], "number": [1, 2, 3, 4]})
    (tmp_path / "segment").write_bytes(
        write_segment(rows, np.array([7, 2**63 + 1, 7, 7], np.uint64))
    )
    digests = np.array([7, 7, 7, 2**63 + 1, 2**63, 1], np.uint64)
    matches = DigestIndex([str(tmp_path / "segment")]).find(
        pa.array(["d", "stranger", "a", "b", "b", "a"]), digests
    )
    assert {index: row["number"] for index, row in matches.items()} == {
        0: 4,
        2: 1,
        3: 2,
    }


@PARAMETRIZE_LOOKUP_MODES
def test_selects_longest_matching_rule_across_index_segments(spark, limit):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "ba", "é"], repeat=size)
    ]
    paths = [
        "/" + "".join(chars)
        for size in range(4)
        for chars in product("x/ü", repeat=size)
    ]
    rules = [
        (rng.choice(["allow", "block"]), *url_parts)
        for url_parts in rng.sample(list(product(hosts, paths)), 150)
    ]

    def classify_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1])),
            default=None,
        )
        return (
            (best_match[1] + best_match[2], best_match[0])
            if best_match
            else (None, "block")
        )

    pages = literal_frame(
        spark,
        [(f"http://{host}{path}",) for host, path in product(hosts, paths)],
        "url string",
    )
    classified = classify_urls(
        pages,
        literal_frame(spark, rules, RULE_SCHEMA),
        "block",
        2000,
        max_index_bytes=limit,
    )
    assert ("Exchange" in executed_plan(classified)) == (limit == 0)
    assert_same_rows(
        classified.drop("url"),
        [
            (*url_parts, *classify_brute_force(*url_parts))
            for url_parts in product(hosts, paths)
        ],
    )


@PARAMETRIZE_LOOKUP_MODES
def test_handles_edge_case_urls_and_rules(spark, limit):
    long_host = "a." * 50_000 + "net"
    long_path = "/en/" + "x" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "HTTP://Ä.Example.NET/en/A?b/c#d",
            "Ä.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("x://a.example#://b.net/", "a.example", "", None, "allow"),
        ("http://example.net?q", "example.net", "", None, "block"),
        ("http://me@example.com.:80/de/", "me@example.com.:80", "/de/", None, "block"),
        ("http://tied.example/\n", "tied.example", "/\n", "tied.example/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/", "block"),
    ]
    edge_case_rules = [("allow", "TIED.example", None), ("block", "tied.example", "/")]
    edge_case_rules += [("block", None, "/"), (None, "com", "/")]
    pages = with_clashing_columns(
        literal_frame(spark, [row[:1] for row in expected], "url string"),
        "host",
        "Verdict",
    )
    rules = literal_frame(
        spark, [*URL_RULES, *URL_RULES, *edge_case_rules], RULE_SCHEMA
    )
    rows = classify_urls(pages, rules, max_index_bytes=limit).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
    assert_clashing_columns_survive(rows)


def test_handles_empty_inputs(spark):
    pages = literal_frame(spark, [("http://a.net/",)], "url string")
    rules = literal_frame(spark, URL_RULES, RULE_SCHEMA)
    assert_same_rows(
        classify_urls(pages, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert classify_urls(pages.limit(0), rules).isEmpty()
