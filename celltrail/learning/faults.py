"""Train a fault classifier on the cell changes of labelled commits, and use it to score other commits."""

from collections.abc import Iterator

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bround,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sqrt,
)
from pyspark.sql.types import NumericType

from celltrail.feed import VERSION
from celltrail.functions.cells import Cell, changed, cleared, filled
from celltrail.functions.columns import any_of
from celltrail.operators.pairs import get_cells
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.scratch import materialize
from celltrail.spec import TableSpec

# A value that grows or shrinks by more than this factor is treated as an anomaly rather than drift.
MAGNITUDE_CHANGE_FACTOR = 4.0
DEFAULT_SCORE = 0.5
# Digits beyond this precision are nondeterministic because they depend on task completion order.
SCORE_DECIMALS = 6


def commit_features(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a ``features`` vector per ``version`` from the rate of each kind of change in each tracked column.

    Each feature is the square root of a fraction of the commit's updates. Fractions normalize for
    commit size, and the square root amplifies the signal from a few corrupted rows in a large commit.
    """
    updates_df = get_unambiguous_updates(feed_df, spec.keys)
    cells = get_cells(updates_df, spec.tracked)
    anomalies = [indicator for cell in cells for indicator in _anomaly_indicators(cell)]
    indicators = [
        *anomalies,
        any_of(anomalies),
        *map(changed, cells),
        *map(filled, cells),
    ]
    sqrt_shares = array(
        *[sqrt(count_if(indicator) / count("*")) for indicator in indicators]
    )
    features = array_to_vector(
        coalesce("shares", array_repeat(lit(0.0), len(indicators)))
    )
    return (
        feed_df.select(VERSION)
        .distinct()
        .join(
            updates_df.groupBy(VERSION).agg(sqrt_shares.alias("shares")),
            VERSION,
            "left",
        )
        .select(col(VERSION).alias("version"), features.alias("features"))
    )


def train_model(features_df: DataFrame, labels_df: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression to the non-null ``is_faulty`` labels and save it to a new path.

    Return False without saving a model unless the training data contains both classes.
    """
    label = col("is_faulty").cast("double").alias("label")
    training_df = materialize(
        features_df.join(labels_df.filter(isnotnull("is_faulty")), "version").select(
            "features", label
        )
    )
    if training_df.select("label").distinct().count() < 2:
        return False
    LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df).save(
        model_path
    )
    return True


def score_commits(features_df: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and return each version's fault probability as ``score``."""
    predictions_df = LogisticRegressionModel.load(model_path).transform(features_df)
    return predictions_df.select(
        "version",
        bround(vector_to_array("probability")[1], SCORE_DECIMALS).alias("score"),
    )


def score_newer_commits(
    feed_df: DataFrame,
    spec: TableSpec,
    log_df: DataFrame,
    start_version: int,
    model_path: str,
) -> DataFrame:
    """Train on the log's labels before ``start_version`` and score all feed versions from it onward."""
    features_df = materialize(commit_features(feed_df, spec))
    scoring_df = features_df.filter(col("version") >= start_version)
    if train_model(
        features_df, log_df.filter(col("version") < start_version), model_path
    ):
        return score_commits(scoring_df, model_path)
    return scoring_df.select("version", lit(DEFAULT_SCORE).alias("score"))


def _anomaly_indicators(cell: Cell) -> Iterator[Column]:
    yield cleared(cell)
    if isinstance(cell.data_type, NumericType):
        old = F.abs(cell.old.cast("double"))
        new = F.abs(cell.new.cast("double"))
        yield (old > 0) & (new == 0)
        yield (old > 0) & (new > old * MAGNITUDE_CHANGE_FACTOR)
        yield (new > 0) & (old > new * MAGNITUDE_CHANGE_FACTOR)
