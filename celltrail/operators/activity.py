"""Statistics on a table's update activity. Every function takes the output of ``get_unambiguous_updates``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.cells import (
    changed,
    changed_finitely,
    cleared,
    difference,
    filled,
)
from celltrail.functions.columns import any_of, count_true, quote_identifiers
from celltrail.functions.times import utc_month
from celltrail.operators.commits import with_author
from celltrail.operators.layouts import changed_cells
from celltrail.operators.pairs import (
    get_cells,
    concat_changed_column_names,
    explode_cells,
    split_changes,
)
from celltrail.operators.skew import join_lookup
from celltrail.spec import TableSpec

SAMPLE_BUCKETS = 16


def column_change_stats(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the total ``updates`` per UTC month, and how many changed, filled or cleared each column."""
    column_stats = [
        struct(
            lit(cell.name).alias("variable"),
            count("*").alias("updates"),
            count_if(changed(cell)).alias("changed"),
            count_if(filled(cell)).alias("filled"),
            count_if(cleared(cell)).alias("cleared"),
        )
        for cell in get_cells(updates, columns)
    ]
    return (
        updates.groupBy(utc_month(COMMIT_TIME).alias("month"))
        .agg(array(*column_stats).alias("_columns"))
        .select("month", inline("_columns"))
    )


def changed_column_sets(updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total and reportable updates for each set of columns that changed together."""
    is_reportable = any_of(changed(cell) for cell in get_cells(updates, spec.tracked))
    return updates.groupBy(
        concat_changed_column_names(get_cells(updates)).alias("changed_columns")
    ).agg(count("*").alias("updates"), count_if(is_reportable).alias("reportable"))


def value_transitions(
    updates: DataFrame, keys: Sequence[str], column_name: str
) -> DataFrame:
    """Count the ``updates`` and distinct ``keys`` for each old-to-new value transition of a column.

    ``share`` is the fraction of all transitions from the same old value.
    """
    (cell,) = get_cells(updates, [column_name])
    old_col = f"old_{column_name}"
    new_col = f"new_{column_name}"
    transitions = (
        updates.filter(changed(cell))
        .groupBy(cell.old.alias(old_col), cell.new.alias(new_col))
        .agg(
            count("*").alias("updates"),
            count_distinct(*quote_identifiers(keys)).alias("keys"),
        )
    )
    totals = transitions.groupBy(*quote_identifiers([old_col])).agg(
        F.sum("updates").alias("_total")
    )
    return (
        join_lookup(transitions, totals, [old_col])
        .withColumn("share", col("updates") / col("_total"))
        .drop("_total")
    )


def most_changed_rows(updates: DataFrame, spec: TableSpec, top: int) -> DataFrame:
    """Return the ``top`` keys by changed cell count, with their ``rank``. Ties are broken by ascending key."""
    sort_order = [desc("changed_cells"), *quote_identifiers(spec.keys)]
    return (
        updates.withColumn(
            "_cells",
            count_true(changed(cell) for cell in get_cells(updates, spec.tracked)),
        )
        .filter(col("_cells") > 0)
        .groupBy(*quote_identifiers(spec.keys))
        .agg(
            F.sum("_cells").alias("changed_cells"),
            count("*").alias("changing_updates"),
            F.max(VERSION).alias("last_version"),
        )
        .orderBy(*sort_order)
        .limit(top)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*")
    )


def changes_by_user(
    updates: DataFrame, spec: TableSpec, commit_log: DataFrame
) -> DataFrame:
    """Count changed cells, distinct keys and commits per author and column, with an ``all`` subtotal per author."""
    cells = explode_cells(with_author(updates, commit_log), spec.tracked, changed)
    return (
        cells.groupingSets(
            [["user_name", "variable"], ["user_name"]], "user_name", "variable"
        )
        .agg(
            count("*").alias("changed_cells"),
            count_distinct(*quote_identifiers(spec.keys)).alias("changed_ids"),
            count_distinct(VERSION).alias("commits"),
        )
        .fillna({"variable": "all"})
    )


def numeric_outliers(
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    threshold: float = 3.0,
) -> DataFrame:
    """Return the numeric changes whose absolute ``z_score``, computed per column, exceeds ``threshold``."""
    changes = explode_cells(updates, columns, changed_finitely, difference=difference)
    # One row per column, so it is safe to broadcast.
    column_stats = changes.groupBy("variable").agg(
        avg("difference").alias("_mean"),
        when(F.min("difference") < F.max("difference"), stddev_pop("difference")).alias(
            "_spread"
        ),
    )
    z_score = try_divide(col("difference") - col("_mean"), "_spread")
    return (
        changes.join(broadcast(column_stats), "variable")
        .select(
            *quote_identifiers(keys),
            col(VERSION).alias("version"),
            "variable",
            "difference",
            z_score.alias("z_score"),
        )
        .filter((F.abs("z_score") > threshold) & ~isnan("z_score"))
    )


def sample_changes(
    updates: DataFrame, spec: TableSpec, size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``size`` changes per column, with the column's ``population`` count.

    The changes with the lowest hashes are selected, so the sample depends on ``seed`` but not on row
    order or partitioning. Changes are ranked within buckets first, so no task has to sort a whole column.
    """
    change_keys = [*quote_identifiers(spec.keys), VERSION]
    changes = split_changes(updates, spec.tracked).withColumn(
        "_draw", xxhash64(lit(seed), "variable", *change_keys)
    )
    bucket_window = Window.partitionBy(
        "variable", pmod("_draw", lit(SAMPLE_BUCKETS))
    ).orderBy("_draw", *change_keys)
    column_window = Window.partitionBy("variable").orderBy("_draw", *change_keys)
    # One row per column, so it is safe to broadcast.
    population_counts = changes.groupBy("variable").agg(count("*").alias("population"))
    for window in (bucket_window, column_window):
        changes = changes.withColumn("_place", row_number().over(window)).filter(
            col("_place") <= size
        )
    sampled = changes.join(broadcast(population_counts), "variable").drop("variable")
    return changed_cells(sampled).select(
        "variable",
        *quote_identifiers(spec.keys),
        col(VERSION).alias("version"),
        "value",
        "population",
    )
