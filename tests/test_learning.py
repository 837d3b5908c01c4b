"""Tests that evaluate models against held-out labels, synthetic ground truth or a brute-force fit."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, lower, sequence, struct, xxhash64

from celltrail.feed import VERSION
from celltrail.functions.cells import differs
from celltrail.learning import clusters
from celltrail.learning import rules as rule_learning
from celltrail.learning.faults import score_newer_commits
from celltrail.learning.forecast import forecast_volume
from celltrail.learning.matching import match_rekeyed_records
from celltrail.learning.rules import (
    UNEXPLAINED,
    explain_bulk_commits,
    explain_selections,
)
from celltrail.operators.frames import literal_frame
from celltrail.operators.pairs import NEW, OLD, explode_cells
from celltrail.queries import models
from celltrail.queries.school import (
    STUDENT_VALUES,
    STUDENTS,
    student_feed,
    read_student_log,
    read_student_updates,
)
from tests.helpers import (
    assert_same_rows,
    insert,
    make_feed,
    open_tables,
    commit_time_of,
    update,
)

SCORED_FROM = 60_000_000


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_faulty_commits_score_higher_without_label_leakage(spark, data_dir, tmp_path):
    feed = student_feed(spark, data_dir)
    log = read_student_log(spark, data_dir)
    scores = dict(
        score_newer_commits(
            feed, STUDENTS, log, SCORED_FROM, str(tmp_path / "a")
        ).collect()
    )
    labels = dict(log.select("version", "is_faulty").collect())
    faulty_scores = np.array(
        [score for version, score in scores.items() if labels.get(version) is True]
    )
    normal_scores = np.array(
        [score for version, score in scores.items() if labels.get(version) is False]
    )
    assert min(len(faulty_scores), len(normal_scores)) >= 20
    assert (np.sign(faulty_scores[:, None] - normal_scores).mean() + 1) / 2 >= 0.85
    assert all(0 <= score <= 1 for score in scores.values())

    flipped_log = log.withColumn(
        "is_faulty", col("is_faulty") != (col("version") >= SCORED_FROM)
    )
    rescored = dict(
        score_newer_commits(
            feed, STUDENTS, flipped_log, SCORED_FROM, str(tmp_path / "b")
        ).collect()
    )
    assert rescored == pytest.approx(scores)


def test_single_class_labels_give_equal_scores(spark, data_dir, folder):
    normal_log = read_student_log(spark, data_dir).filter(~col("is_faulty"))
    scores = score_newer_commits(
        student_feed(spark, data_dir), STUDENTS, normal_log, SCORED_FROM, folder
    )
    assert scores.select("score").distinct().count() == 1


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    table = np.array(
        clusters.cluster_commits(
            read_student_updates(spark, data_dir), STUDENT_VALUES, 5
        ).collect()
    )
    points = table[:, 1:5]
    predicted_labels = table[:, 5]

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_reference_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return labels

    assert set(predicted_labels) == set(range(5))
    assert len(np.unique(table[:, 1:], axis=0)) == len(np.unique(points, axis=0))
    assert compute_inertia(predicted_labels) <= 1.1 * min(
        compute_inertia(run_reference_kmeans(seed)) for seed in range(40)
    )


def test_clustering_recovers_five_commit_patterns_in_large_wide_table(spark):
    columns = [f"c{n}" for n in range(16)]
    version = col("id") % 20_000
    changes = [
        (version % 5 == n // 3) | (xxhash64("id", lit(n)) % 4 == 0) for n in range(16)
    ]
    updates = spark.range(100_000).select(
        version.alias(VERSION),
        struct(*[lit(False).alias(name) for name in columns]).alias(OLD),
        struct(
            *[change.alias(name) for change, name in zip(changes, columns, strict=True)]
        ).alias(NEW),
    )
    counts = (
        clusters.cluster_commits(updates, columns, 5)
        .groupBy(col("version") % 5, "cluster")
        .count()
        .collect()
    )
    assert sorted(row.cluster for row in counts if row["count"] > 3900) == list(
        range(5)
    )


@pytest.mark.parametrize("days", [13, 14, 45])
def test_forecast_matches_least_squares_fit(spark, days):
    rng = random.Random(days)
    counts = [1, *(rng.choice([0, 0, 3, day]) for day in range(1, days - 1)), 2]
    feed = make_feed(
        spark,
        "k int",
        *[insert(24 * day, (None,)) * count for day, count in enumerate(counts)],
    )
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(days + 14)])
    predictions = (
        design_matrix[days:] @ np.linalg.lstsq(design_matrix[:days], counts)[0]
    )
    expected = {
        commit_time_of(0).date() + timedelta(days + offset): volume
        for offset, volume in enumerate(predictions)
        if days >= 14
    }
    assert dict(forecast_volume(feed).collect()) == pytest.approx(expected, abs=1e-9)


def match(spark, old, new):
    frames = [
        literal_frame(spark, rows, "k int, name string, mail string, born int")
        for rows in (old, new)
    ]
    match_fields = {"name": lower("name"), "mail": col("mail"), "born": col("born")}
    return match_rekeyed_records(
        *frames, ["k"], match_fields, min_agreeing=2, reported=["name"]
    )


def test_rekeyed_records_are_matched_one_to_one_best_match_first(spark):
    # All names and email addresses are synthetic.
    old = [
        (1, "Ada", "a@x.example", 1990),
        (2, "Ada", "a@x.example", 1991),
        (3, "Bo", None, None),
        (4, "Cy", "c@x.example", 1970),
        (None, "Di", "d@x.example", 1960),
    ]
    new = [
        (11, "ADA", "a@x.example", 1991),
        (12, "Ada", "a@x.example", 1992),
        (13, "Bo", None, None),
        (4, "Cy", "c@x.example", 1970),
        (14, "Cy", "c@x.example", 1970),
        (15, "Di", "d@x.example", 1960),
    ]
    matches = match(spark, old * 2, new).select("old_k", "new_k", "matched_on", "name")
    assert_same_rows(
        matches, [(2, 11, "name,mail,born", "Ada -> ADA"), (1, 12, "name,mail", "")]
    )


def test_identical_records_are_matched_one_to_one_and_flagged_ambiguous(spark):
    old = [(k, "same", "same", 1) for k in range(3001)]
    new = [(k, "same", "same", 1) for k in range(5000, 8000)] + [
        (9000, "same", "same", 2)
    ]
    matches = match(spark, old, new).collect()
    assert (
        len({row.old_k for row in matches})
        == len({row.new_k for row in matches})
        == len(matches)
        == 3001
    )
    assert sum(row.is_ambiguous for row in matches) >= 3000


def test_ground_truth_rules_are_recovered_despite_noise(spark):
    rng, changes = random.Random(0), []
    for k in range(1500):
        name = rng.choice("KTV") + str(k)
        grade = round(rng.uniform(1, 9), 2)
        year = rng.randint(2018, 2025)
        is_noise = rng.random() < 0.02
        new_grade = (
            grade * 10
            if name[0] == "T" and year <= 2021
            else grade + 0.5 if year > 2023 else grade
        )
        changes += update(
            1,
            (k, name, grade, year),
            (k, name, rng.uniform(1, 9) if is_noise else new_grade, year + 1),
        )
        changes += update(
            2,
            (k, name, grade, year),
            (k, name.lower(), None if year == 2020 else grade, year),
        )
    small_commit = update(3, (1, "", 1.0, 1), (1, "", 2.0, 2))
    feed = make_feed(
        spark, "k int, name string, grade double, year int", changes, small_commit
    )

    rules = (
        explain_bulk_commits(feed, ["k"]).filter(col("change") != UNEXPLAINED).collect()
    )
    assert {
        (rule.version, rule.change): set(rule.condition.split(" AND "))
        for rule in rules
    } == {
        (1, "grade = grade * 10"): {"name LIKE 'T%'", "year <= 2021"},
        (1, "grade = grade + 0.5"): {"year > 2023"},
        (1, "year = year + 1"): {"true"},
        (2, "name = lower(name)"): {"true"},
        (2, "grade = NULL"): {"year = 2020"},
    }
    assert min(rule.confidence for rule in rules) > 0.95


def test_update_statement_is_inferred_using_unchanged_rows(spark):
    rng = random.Random(0)
    rows = [(k, round(rng.uniform(2, 9), 2), 2018 + k % 8) for k in range(800)]
    updates = [
        update(5, (k, grade, year), (k, round(grade * 1.05, 2), year))
        for k, grade, year in rows
        if year == 2021
    ]
    feed = make_feed(
        spark,
        "k int, grade double, year int",
        *[insert(1, row) for row in rows],
        *updates,
    )
    expected = [
        (
            5,
            "grade",
            "year = 2021",
            "grade = round(grade * 1.05, 2)",
            100,
            100,
            1.0,
            1.0,
        )
    ]
    assert_same_rows(explain_selections(feed, ["k"], [5]), expected)


def test_condition_search_input_does_not_grow_with_equivalent_rows(spark, monkeypatch):
    original_narrow = rule_learning._narrow
    row_counts = []

    def narrow_spy(rules, rows):
        row_counts.append(rows.count())
        return original_narrow(rules, rows)

    monkeypatch.setattr(rule_learning, "_narrow", narrow_spy)
    for size in (400, 4000):
        rows = [
            (k, "Ana" if k % 5 == 0 else f"Ana {k}", 2020 + k % 4, 0)
            for k in range(size)
        ]
        updates = [update(5, row, (*row[:3], None)) for row in rows if row[1] == "Ana"]
        feed = make_feed(
            spark,
            "k int, name string, year int, v int",
            *[insert(1, row) for row in rows],
            *updates,
        )
        expected = [
            (5, "v", "name = 'Ana'", "v = NULL", size // 5, size // 5, 1.0, 1.0)
        ]
        assert_same_rows(explain_selections(feed, ["k"], [5]), expected)
    assert set(row_counts) == {8}


def test_bulk_commit_rules_are_independent_of_other_commits(spark):
    def make_commit(version):
        rows = [(k, k % 2, k // 2 % 2, k // 4 % 2) for k in range(160)]
        return [
            image
            for row in rows
            for image in update(
                version, (*row, 0), (*row, 7 * all(row[1:]) + (row[0] == 0))
            )
        ]

    single_commit = make_feed(
        spark, "k int, x int, y int, z int, v int", make_commit(0)
    )
    feed = single_commit.withColumn(
        VERSION, explode(sequence(lit(0).cast("long"), lit(299)))
    )
    baseline_rules, all_rules = (
        explain_bulk_commits(df, ["k"]).collect() for df in (single_commit, feed)
    )
    assert {
        (rule.change, rule.cells): rule.condition and rule.condition.count(" AND ")
        for rule in baseline_rules
    } == {
        ("v = v + 7", 20): 2,
        (UNEXPLAINED, 1): None,
    }
    assert_same_rows(
        all_rules,
        [(version, *rule[1:]) for version in range(300) for rule in baseline_rules],
    )


def test_bulk_change_explanation_accounts_for_every_changed_cell(
    spark, data_root, data_dir
):
    sql = "SELECT _commit_version FROM student_feed GROUP BY 1 HAVING count_if(_change_type = 'update_postimage') >= 20"
    bulk_versions = [
        version for (version,) in open_tables(data_root / "sf0.01").sql(sql).fetchall()
    ]
    changed = explode_cells(
        read_student_updates(spark, data_dir).filter(col(VERSION).isin(bulk_versions)),
        None,
        differs,
    )
    rules = models.bulk_change_explanation(spark, data_dir)
    assert len(bulk_versions) >= 5
    assert_same_rows(
        rules.groupBy("version", "variable").sum("cells"),
        changed.groupBy(VERSION, "variable").count(),
    )
    assert (
        rules.filter(col("change") == UNEXPLAINED).agg(F.sum("cells")).first()[0]
        < 0.2 * changed.count()
    )


def test_profile_matching_links_removed_ids_to_added_ids(spark, data_root, data_dir):
    tables = open_tables(data_root / "sf0.01")
    snapshots = (
        tables.sql(f"SELECT profile_id FROM profiles_{side}").fetchall()
        for side in ("old", "new")
    )
    old, new = ({key for (key,) in rows} for rows in snapshots)
    matches = models.reentered_row_matching(spark, data_dir).collect()
    old_ids = {row.old_profile_id for row in matches}
    new_ids = {row.new_profile_id for row in matches}
    assert len(matches) == len(old_ids) == len(new_ids) >= 10
    assert old_ids <= old - new and new_ids <= new - old
    assert all(row.matched_on.count(",") >= 2 for row in matches)
