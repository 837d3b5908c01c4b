"""Tests for the built-in corpus queries and the pipeline, on the test dataset and on empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from celltrail.llm import queries
from celltrail.queries import get_equivalent_sql
from celltrail.scratch import materialize_to_parquet
from tests.helpers import assert_same_rows, open_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_prose,
    with_clashing_columns,
)

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.repeated_passage_removal,
    queries.url_verdicts,
    queries.quality_rule_verdicts,
]
QUERIES_WITHOUT_SQL = [
    queries.near_duplicate_groups,
    queries.formatted_chats,
    queries.quality_scores,
    queries.secret_findings,
    queries.source_mix,
    queries.language_predictions,
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Return a DuckDB connection with the input tables and each query's result registered under the query's name."""
    data_dir = data_root / "sf0.01"
    connection = open_tables(data_dir)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), str(data_dir)).toArrow(),
            QUERIES_WITHOUT_SQL + QUERIES_WITH_SQL,
        )
        for query, result in zip(
            QUERIES_WITHOUT_SQL + QUERIES_WITH_SQL, results, strict=True
        ):
            connection.register(query.__name__, result)
    return connection


def fetch_metrics(connection, sql):
    (row,) = connection.sql(sql).fetchall()
    return row


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(tables, query):
    actual, expected = (
        tables.sql(sql).to_arrow_table()
        for sql in (f"FROM {query.__name__}", get_equivalent_sql(query))
    )
    assert actual.column_names[: expected.num_columns] == expected.column_names
    assert_same_rows(actual.select(expected.column_names), expected)


def test_predicts_held_out_quality_labels(tables):
    sql = """SELECT avg((predicted = quality)::INT)
        FROM quality_scores JOIN labels USING (doc_id) WHERE held_out GROUP BY quality"""
    assert [recall >= 0.9 for (recall,) in tables.sql(sql).fetchall()] == [True, True]


def test_predicts_held_out_languages(tables):
    sql = "SELECT avg((lang_pred = lang)::INT) FROM language_predictions JOIN documents USING (doc_id) WHERE held_out"
    assert fetch_metrics(tables, sql)[0] >= 0.98


def test_exact_duplicates_share_class_and_most_documents_are_retained(tables):
    sql = """SELECT count(DISTINCT (text, class_id)) - count(DISTINCT text), avg(kept::INT)
        FROM documents LEFT JOIN near_duplicate_groups USING (doc_id)"""
    n_split_duplicates, retention_rate = fetch_metrics(tables, sql)
    assert n_split_duplicates == 0 and 0.85 < retention_rate < 0.95


def test_secret_findings_match_documents_with_token_assignments(tables):
    flagged_ids = tables.sql(
        "SELECT DISTINCT doc_id FROM secret_findings WHERE is_secret"
    ).fetchall()
    assert flagged_ids
    assert_same_rows(
        flagged_ids,
        tables.sql(
            """SELECT doc_id FROM documents WHERE text ILIKE '%token = "%'"""
        ).fetchall(),
    )


def test_renders_every_turn_of_distinct_conversations(tables):
    rendered_turns = fetch_metrics(tables, "SELECT sum(n_turns) FROM formatted_chats")
    assert rendered_turns == fetch_metrics(tables, "SELECT count(*) FROM conversations")


def test_balanced_sources_are_not_resampled(tables):
    mixed_rows, input_rows = (
        tables.sql(f"SELECT doc_id, text FROM {name}").fetchall()
        for name in ("source_mix", "documents")
    )
    assert_same_rows(mixed_rows, input_rows)


def write_corpus(data_dir, rows, items):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        data_dir / "benchmark.parquet",
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(0)
    clean_text, item, long_text, short_text = (
        make_prose(rng, size) for size in (200, 30, 20_000, 40)
    )
    # The token is a fake credential generated for this test.
    text_with_secret = f'{short_text} token = "{rng.randbytes(20).hex()}"'
    retained_rows = [
        (1, clean_text),
        (None, make_prose(rng, 50)),
        (2, f"{long_text} {item}"),
        (3, text_with_secret),
    ]
    dropped_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, clean_text),
        (4, clean_text),
        (5, f"{clean_text} more"),
        (6, f"{item} {make_prose(rng, 100)}"),
    ]
    write_corpus(tmp_path, retained_rows + dropped_rows, [item, None])

    input_df = docs_df = with_clashing_columns(
        spark.read.parquet(str(tmp_path / "documents.parquet"))
    )
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)), name)
        row_counts.append(docs_df.count())
    assert row_counts == [8, 5, 4, 4, 4]
    expected = [
        *retained_rows[:2],
        (2, f"{long_text} "),
        (3, f'{short_text} token = "[REDACTED]"'),
    ]
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )
    assert_clashing_columns_survive(docs_df.collect())


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    write_corpus(
        tmp_path,
        [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, None)],
        [None, ""],
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    all_rows = [(1, 0), (2, 0), (3, 5), (3, 5), (None, 0)]
    expected = [[], [(1, 0), (3, 5)], all_rows, all_rows, [(3, 5), (3, 5)]]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected, strict=True):
        assert_same_rows(
            stage(spark, docs_df, str(tmp_path)).select("doc_id", "n_chars"), rows
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], ["an item"])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
