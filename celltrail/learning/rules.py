"""Summarize bulk commits as rules of the form: rows matching a condition had a given change to a column.

First, candidate assignments are generated for each changed cell, and those with enough support become
rules. Each rule is then refined with conditions on the old row, selected from histograms like decision
tree splits. All commits and rules are processed together in a few passes, with rows that no condition
can distinguish aggregated into a single weighted row.

A commit's rules depend only on its own rows, regardless of the other history in the feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from celltrail.feed import POSTIMAGE, VERSION, has_change_type, value_columns
from celltrail.functions.cells import Cell, differs
from celltrail.functions.columns import pack_struct, quote_identifiers
from celltrail.learning import vocabulary
from celltrail.operators.pairs import NEW, OLD, get_cells, explode_cells
from celltrail.operators.skew import join_lookup, join_lookup_to_table
from celltrail.operators.states import reconstruct_snapshots
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.scratch import materialize, materialize_to_parquet

MIN_BULK_UPDATES = 20
# A rule must explain at least this fraction of its commit's updates, and at least this many cells.
MIN_SUPPORT = 0.05
MIN_RULE_CELLS = 5
# A condition must raise a rule's F1 score by this much, and its hit rate by this many standard errors.
MIN_F1_GAIN = 0.02
MIN_Z_SCORE = 4.0

UNEXPLAINED = "unexplained"

_RULE_KEYS = [VERSION, "variable", "change"]


def explain_bulk_commits(
    feed: DataFrame, keys: Sequence[str], min_updates: int = MIN_BULK_UPDATES
) -> DataFrame:
    """Mine a few rules per bulk commit: in rows matching ``condition``, column ``variable`` had ``change``.

    A bulk commit has at least ``min_updates`` postimages. A change is an assignment such as
    ``grade = grade * 10``, or just a direction if the cells have no assignment in common. ``matching_rows``
    counts the commit's updated rows that match the condition, and ``cells`` counts those that also had the
    change. ``confidence`` is their ratio, and ``coverage`` is the fraction of the column's changed cells
    that the rule explains.

    Every changed cell is counted exactly once: cells not covered by a rule are reported in one extra row
    per column, with change ``UNEXPLAINED`` and no condition.
    """
    update_counts = feed.filter(has_change_type(POSTIMAGE)).groupBy(VERSION).count()
    bulk_versions = update_counts.filter(col("count") >= min_updates).select(VERSION)
    updates = get_unambiguous_updates(
        join_lookup_to_table(feed, bulk_versions, [VERSION], "semi"), keys
    )
    return _mine_rules(materialize(updates.select(VERSION, OLD, NEW)))


def explain_selections(
    feed: DataFrame, keys: Sequence[str], versions: Sequence[int]
) -> DataFrame:
    """Like ``explain_bulk_commits`` for a few ``versions``, but conditions also exclude the untouched rows.

    Each rule therefore approximates the original statement, and ``matching_rows`` counts rows in the full
    pre-commit snapshot. The snapshot is reconstructed from the feed, which must go back to the initial load.
    """
    if not versions:
        return explain_bulk_commits(feed.limit(0), keys)
    updates = materialize(
        get_unambiguous_updates(feed.filter(col(VERSION).isin(*versions)), keys)
    )
    updated_keys = updates.select(
        *quote_identifiers(keys), (col(VERSION) - 1).alias("as_of_version")
    )
    snapshots = reconstruct_snapshots(
        feed, keys, [version - 1 for version in versions], without=updated_keys
    )
    untouched = snapshots.select(
        (col("as_of_version") + 1).alias(VERSION),
        pack_struct(value_columns(feed, keys)).alias(OLD),
    )
    return _mine_rules(
        updates.select(VERSION, OLD, NEW),
        materialize_to_parquet(untouched, "untouched"),
    )


def _mine_rules(updates: DataFrame, untouched: DataFrame | None = None) -> DataFrame:
    def union_untouched(df: DataFrame) -> DataFrame:
        return (
            df
            if untouched is None
            else df.unionByName(untouched, allowMissingColumns=True)
        )

    cells = get_cells(updates)
    count_aggs = [count("*").alias("_rows"), count_if("_is_update").alias("_updates")]
    old_rows = union_untouched(
        updates.select(VERSION, OLD, lit(True).alias("_is_update"))
    )
    commits = materialize(
        old_rows.groupBy(VERSION).agg(
            *count_aggs, vocabulary.quantile_thresholds(cells).alias("_cuts")
        )
    )
    annotated = materialize_to_parquet(
        _describe_updates(updates, commits.drop("_cuts")), "updates"
    )
    change_counts = materialize_to_parquet(_count_changes(annotated), "changes")

    rules = _unconditional_rules(change_counts)
    split_values = commits.select(VERSION, "_cuts").join(
        _find_frequent_values(annotated, cells, rules), VERSION
    )
    rows = _count_distinct_rows(
        union_untouched(annotated.select(VERSION, OLD, "_changes")), cells, split_values
    )
    while not rules.filter("_is_open").isEmpty():
        rules = materialize_to_parquet(_narrow(rules, rows), "rules")
    condition = when(size("_conditions") == 0, "true").otherwise(
        array_join("_conditions.text", " AND ")
    )
    return rules.unionByName(
        _count_unexplained_cells(change_counts, rules), allowMissingColumns=True
    ).select(
        col(VERSION).alias("version"),
        "variable",
        condition.alias("condition"),
        "change",
        col("_rows").alias("matching_rows"),
        col("_hits").alias("cells"),
        (col("_hits") / col("_rows")).alias("confidence"),
        (col("_hits") / col("_altered")).alias("coverage"),
    )


def _describe_updates(updates: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each update's old row and cell changes, with its commit's ``_rows`` and ``_updates`` counts.

    Explanations are expensive, so they are computed once per commit and distinct edit (the old and new
    values of the changed cells).
    """
    changed_values = [
        when(differs(cell), vocabulary.to_canonical_string(value, cell.data_type))
        for cell in get_cells(updates)
        for value in (cell.old, cell.new)
    ]
    keyed_updates = updates.withColumn("_edit", array(*changed_values))
    sample_pair = first(pack_struct([OLD, NEW])).alias("_pair")
    edits = keyed_updates.groupBy(VERSION, "_edit").agg(
        sample_pair, count("*").alias("_weight")
    )
    explanations = _explain_edits(
        materialize(edits.select(VERSION, "_edit", "_weight", "_pair.*")), commits
    )
    return join_lookup_to_table(
        keyed_updates.drop(NEW), explanations, [VERSION, "_edit"], "inner"
    ).drop("_edit")


def _explain_edits(edits: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute ``_changes`` for each distinct ``_edit``, which represents ``_weight`` updates."""
    assignments = (
        explode_cells(edits, None, differs, _options=vocabulary.assignments)
        .select(VERSION, "_weight", explode("_options").alias("change"))
        .groupBy(VERSION, "change")
        .agg(F.sum("_weight").alias("_hits"))
        .filter(col("_hits") >= MIN_RULE_CELLS)
    )
    support_maps = (
        join_lookup(assignments, commits, [VERSION], "inner")
        .filter(_has_min_support())
        .groupBy(VERSION)
        .agg(
            map_from_entries(collect_list(struct("change", "_hits"))).alias("_support")
        )
    )
    return join_lookup_to_table(
        edits, commits.join(support_maps, VERSION, "left"), [VERSION], "inner"
    ).select(
        VERSION,
        "_edit",
        "_rows",
        "_updates",
        array_compact(array(*map(_best_explanation, get_cells(edits)))).alias(
            "_changes"
        ),
    )


def _find_frequent_values(
    annotated_updates: DataFrame, cells: Sequence[Cell], rules: DataFrame
) -> DataFrame:
    """Collect the hashes of each column's frequent old values as ``_nameable``, for each commit with rules.

    A condition that keeps ``k`` of a rule's ``n`` hits has an F1 score below ``2k / n``. A value whose bound
    is less than ``MIN_F1_GAIN`` can never be selected, so pruning it does not affect the rules.
    """
    hashes = posexplode(array(*map(vocabulary.old_hash, cells))).alias(
        "_position", "_hash"
    )
    value_counts = (
        annotated_updates.select(VERSION, OLD, inline("_changes"))
        .select(*_RULE_KEYS, hashes)
        .groupBy(*_RULE_KEYS, "_position", "_hash")
        .count()
    )
    is_frequent = 2 * col("count") >= MIN_F1_GAIN * col("_all_hits")
    hash_sets = [
        collect_set(when(col("_position") == position, col("_hash")))
        for position in range(len(cells))
    ]
    return (
        join_lookup_to_table(
            value_counts, rules.select(*_RULE_KEYS, "_all_hits"), _RULE_KEYS, "inner"
        )
        .filter(is_frequent)
        .unionByName(rules.select(VERSION), allowMissingColumns=True)
        .groupBy(VERSION)
        .agg(array(*hash_sets).alias("_nameable"))
    )


def _count_distinct_rows(
    rows: DataFrame, cells: Sequence[Cell], split_values: DataFrame
) -> DataFrame:
    """Group each commit's rows by ``_changes`` and ``_facts``, with the row count as ``_weight``."""
    joined = join_lookup_to_table(rows, split_values, [VERSION], "inner")
    discretized = vocabulary.discretize_old_values(
        joined, cells, col("_cuts"), col("_nameable"), VERSION, "_changes"
    )
    weighted = discretized.groupBy(*discretized.columns).agg(
        count("*").alias("_weight")
    )
    return materialize_to_parquet(
        weighted.select(
            VERSION, "_changes", "_weight", vocabulary.facts(cells).alias("_facts")
        ),
        "facts",
    )


def _best_explanation(cell: Cell) -> Column:
    """Return a changed cell's highest-support assignment, falling back to the direction of the change."""

    def with_support(change: Column) -> Column:
        support = try_element_at("_support", change)
        return when(
            support.isNotNull(),
            struct(support.alias("support"), change.alias("change")),
        )

    best_assignment = array_max(transform(vocabulary.assignments(cell), with_support))[
        "change"
    ]
    change = coalesce(best_assignment, vocabulary.change_direction(cell))
    return when(
        differs(cell), struct(lit(cell.name).alias("variable"), change.alias("change"))
    )


def _count_changes(rows: DataFrame) -> DataFrame:
    """Count ``_hits`` per commit, column and change, with the column's total changed cells as ``_altered``."""
    return (
        rows.select(VERSION, "_rows", "_updates", inline("_changes"))
        .groupBy(*_RULE_KEYS, "_rows", "_updates")
        .agg(count("*").alias("_hits"))
        .withColumn(
            "_altered", F.sum("_hits").over(Window.partitionBy(VERSION, "variable"))
        )
    )


def _unconditional_rules(change_counts: DataFrame) -> DataFrame:
    """Create one initial rule per change with minimum support, matching all rows of its commit."""
    no_conditions = array().cast(f"array<{vocabulary.CONDITION_TYPE}>")
    initial_state = {
        "_all_hits": col("_hits"),
        "_conditions": no_conditions,
        "_is_open": lit(True),
    }
    return (
        change_counts.filter(_has_min_support())
        .withColumns(initial_state)
        .drop("_updates")
    )


def _count_unexplained_cells(change_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the changed cells not covered by any rule, as ``_hits`` per commit and column."""
    group_keys = [VERSION, "variable", "_altered"]
    return (
        change_counts.select(*group_keys, "_hits")
        .union(rules.select(*group_keys, -col("_hits")))
        .groupBy(*group_keys)
        .agg(F.sum("_hits").alias("_hits"), lit(UNEXPLAINED).alias("change"))
        .filter(col("_hits") > 0)
    )


def _narrow(rules: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the best condition to each open rule, or close the rule if none improves it significantly."""
    matching_rows = col("_rows")
    hits = col("_hits")
    all_hits = col("_all_hits")
    kept_rows = col("_kept_rows")
    kept_hits = col("_kept_hits")
    f1_before = 2 * hits / (matching_rows + all_hits)
    f1_after = 2 * kept_hits / (kept_rows + all_hits)
    # Z-score of the retained hits against a random sample of the same number of rows.
    hit_rate = hits / matching_rows
    variance = kept_rows * hit_rate * (1 - hit_rate) * (1 - kept_rows / matching_rows)
    z_score = try_divide(kept_hits - kept_rows * hit_rate, sqrt(variance))
    best_conditions = (
        join_lookup(
            _candidate_conditions(rules.filter("_is_open"), rows),
            rules,
            _RULE_KEYS,
            "inner",
        )
        .filter((f1_after - f1_before >= MIN_F1_GAIN) & (z_score >= MIN_Z_SCORE))
        .groupBy(*_RULE_KEYS)
        .agg(F.max(struct(f1_after, "_condition", kept_rows, kept_hits)).alias("_best"))
    )
    next_state = {
        "_conditions": array_compact(
            array_append("_conditions", col("_best._condition"))
        ),
        "_rows": coalesce("_best._kept_rows", matching_rows),
        "_hits": coalesce("_best._kept_hits", hits),
        "_is_open": isnotnull("_best"),
    }
    return (
        rules.join(best_conditions, _RULE_KEYS, "left")
        .withColumns(next_state)
        .drop("_best")
    )


def _candidate_conditions(rules: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each candidate ``_condition`` per rule, with the number of rows and hits it would retain."""
    histogram = (
        join_lookup_to_table(
            rows, rules.select(*_RULE_KEYS, "_conditions"), [VERSION], "inner"
        )
        .filter(
            forall(
                "_conditions",
                lambda condition: vocabulary.matches_condition(
                    condition, col("_facts")
                ),
            )
        )
        .select(
            *_RULE_KEYS,
            array_contains("_changes.change", col("change")).alias("_hit"),
            "_weight",
            "_facts",
        )
        .select(*_RULE_KEYS, "_hit", "_weight", inline("_facts"))
        .filter(isnotnull("feature"))
        .groupBy(*_RULE_KEYS, "feature", "test", "edge")
        .agg(
            F.sum("_weight").alias("_kept_rows"),
            F.sum(when(col("_hit"), col("_weight")).otherwise(0)).alias("_kept_hits"),
        )
    )
    feature, edge = col("feature"), col("edge")
    up_to_edge = Window.partitionBy(*_RULE_KEYS, feature, "test").orderBy(edge)
    above_edge = up_to_edge.rowsBetween(1, Window.unboundedFollowing)

    def build_candidate(text: Column, bounds: tuple, window: WindowSpec) -> Column:
        totals = [
            F.sum(name).over(window).alias(name)
            for name in ("_kept_rows", "_kept_hits")
        ]
        return struct(
            vocabulary.condition(text, feature, *bounds).alias("_condition"), *totals
        )

    threshold = vocabulary.format_double(edge)
    at_most = when(edge == vocabulary.INFINITY, " IS NOT NULL").otherwise(
        concat(lit(" <= "), threshold)
    )
    candidates = array(
        build_candidate(col("test"), (None, None), up_to_edge),
        build_candidate(
            concat(feature, at_most), (-vocabulary.INFINITY, edge), up_to_edge
        ),
        build_candidate(
            concat(feature, lit(" > "), threshold),
            (edge, vocabulary.INFINITY),
            above_edge,
        ),
    )
    return (
        histogram.select(*_RULE_KEYS, candidates.alias("_candidates"))
        .select(*_RULE_KEYS, inline("_candidates"))
        .filter(isnotnull("_condition.text"))
    )


def _has_min_support() -> Column:
    return col("_hits") >= greatest(col("_updates") * MIN_SUPPORT, lit(MIN_RULE_CELLS))
