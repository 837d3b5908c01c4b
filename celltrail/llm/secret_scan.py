"""Secret scanning: broad patterns generate candidates, and a random forest filters out false positives.

The forest is trained on findings with a boolean ``label``. Labels can come from manual review of a scan
or from ``add_heuristic_labels``, which labels the clear cases in any corpus and leaves the rest null.
Findings contain the raw secrets, so the checkpoint directory needs the same protection as the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from celltrail.llm import secret_candidates as candidates
from celltrail.llm.columns import document_key, pack_keyed_rows, replace_spans
from celltrail.llm.sampling import sample_by_hash
from celltrail.llm.texts import map_texts
from celltrail.operators.frames import union_all
from celltrail.operators.skew import join_lookup_to_table
from celltrail.scratch import materialize

REDACTED = "[REDACTED]"
MAX_FINDINGS_PER_LABEL = 5000
DICTIONARY_WORDS = 5000
TREES, TREE_DEPTH = 60, 8

# Published access key formats: AWS, GitHub, GitLab, Slack, Stripe, Google, and JSON Web Tokens.
KNOWN_FORMATS = (
    r"(AKIA|ASIA)[0-9A-Z]{16}",
    r"gh[pousr]_[0-9A-Za-z]{36}",
    r"glpat-[\w-]{20}",
    r"xox[abprs]-[0-9A-Za-z-]{10}",
    r"[rs]k_live_[0-9A-Za-z]{16}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+",
)

_FINDINGS_TYPE = "array<struct<start: int, end: int, kind: string, value: string, before: string, after: string>>"
_FEATURE_INPUT_COLUMNS = ("kind", "value", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    """A random forest and its feature dictionary. ``forest`` is None unless the training data had both classes."""

    dictionary: list[str]
    forest: RandomForestClassificationModel | None


def find_secret_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Return one row per candidate with its document key, ``path``, byte range, ``kind``, ``value`` and context.

    ``path`` is the document's source path; null is treated as empty. Null or empty text produces no findings,
    and duplicate rows produce duplicate findings. Other columns are ignored.
    """
    source_path = lit("") if path is None else coalesce(path.cast("string"), lit(""))
    findings = inline(
        map_texts(candidates.find_candidates, col("text"), _FINDINGS_TYPE)
    )
    return (
        docs.select(document_key().alias("key"), source_path.alias("path"), findings)
        .select("key.*", "*")
        .drop("key")
    )


def add_heuristic_labels(findings: DataFrame) -> DataFrame:
    """Add a rule-based ``label`` for unambiguous findings, leaving it null for the rest."""
    value = col("value")
    is_bare_token = col("kind") == candidates.LONG_TOKEN
    is_word_or_number = value.rlike(r"^(?:[A-Z]?[a-z_/-]*+|[A-Z_/-]*+|[\d+/-]*+)$")
    has_non_secret_name = lower("before").rlike(
        rf"\b(?:{candidates.NON_SECRET_NAME_PATTERN})\W*$"
    )
    is_complex_value = (
        (length(value) >= 12) & value.rlike(r"\d") & value.rlike("[A-Za-z]")
    )
    label = (
        when(_has_known_format(), True)
        .when(
            _is_placeholder()
            | (is_bare_token & (is_word_or_number | has_non_secret_name)),
            False,
        )
        .when(~is_bare_token & is_complex_value, True)
    )
    return findings.withColumn("label", label)


def train_secret_model(
    labelled: DataFrame, max_per_label: int = MAX_FINDINGS_PER_LABEL, seed: int = 0
) -> SecretModel:
    """Train a random forest on at most ``max_per_label`` distinct findings per label, sampled by hash.

    The dictionary holds the most frequent context words in the sample, so it matches the corpus's languages.
    Findings with a null label are ignored.
    """
    row_hash = xxhash64(lit(seed), *_FEATURE_INPUT_COLUMNS)
    deduped = materialize(
        labelled.filter(isnotnull("label"))
        .select(*_FEATURE_INPUT_COLUMNS, "label")
        .distinct()
    )
    class_samples = [
        sample_by_hash(deduped.filter(col("label") == label), row_hash, max_per_label)
        for label in (False, True)
    ]
    sample = materialize(union_all(class_samples))

    context = lower(concat_ws(" ", "before", "after"))
    words = regexp_extract_all(context, lit(r"\b\p{L}{3,12}\b"), 0)
    word_counts = sample.select(explode(words).alias("word")).groupBy("word").count()
    dictionary = [
        word
        for word, _ in word_counts.orderBy(desc("count"), "word").take(DICTIONARY_WORDS)
    ]
    if sample.agg(count_distinct("label")).first()[0] < 2:
        return SecretModel(dictionary, None)
    train_df = materialize(
        sample.select(
            _build_feature_vector(dictionary).alias("features"),
            col("label").cast("double"),
        )
    )
    return SecretModel(
        dictionary,
        RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed).fit(
            train_df
        ),
    )


def classify_findings(
    findings: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return each finding's location, ``kind``, ``score`` and ``is_secret`` flag, omitting the raw value.

    Keys in a known format are always flagged, regardless of score. If the model has no forest, scoring is
    conservative: 0 for findings the heuristics label as non-secret, and 1 for everything else.
    """
    location_cols = ["doc_id", "text_hash", "start", "end"]
    findings = findings.select(*location_cols, *_FEATURE_INPUT_COLUMNS)
    if model.forest is None:
        scored = add_heuristic_labels(findings).withColumn(
            "score", coalesce(col("label").cast("double"), lit(1.0))
        )
    else:
        predictions = model.forest.transform(
            findings.withColumn("features", _build_feature_vector(model.dictionary))
        )
        scored = predictions.withColumn("score", vector_to_array(col("probability"))[1])
    is_secret = (col("score") >= threshold) | _has_known_format()
    return scored.select(*location_cols, "kind", "score", is_secret.alias("is_secret"))


def scan_secrets(
    docs: DataFrame, path: Column | None = None, model: SecretModel | None = None
) -> DataFrame:
    """Find and classify candidate secrets. If no ``model`` is given, train one on the corpus's heuristic labels."""
    findings = find_secret_candidates(docs, path)
    if model is None:
        findings = materialize(findings)
        model = train_secret_model(add_heuristic_labels(findings))
    return classify_findings(findings, model)


def redact_secrets(
    docs: DataFrame, classified: DataFrame, replacement: str = REDACTED
) -> DataFrame:
    """Replace each secret with ``replacement``, preserving nulls, duplicate rows, and all other text and columns."""
    secrets = classified.filter("is_secret").groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    spans = secrets.agg(collect_set(struct("start", "end")).alias("spans"))
    redacted = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"), replacement)
    )
    joined = join_lookup_to_table(pack_keyed_rows(docs, document_key()), spans, ["key"])
    return joined.select(redacted.alias("row")).select("row.*")


def _is_placeholder() -> Column:
    return lower("value").rlike(candidates.PLACEHOLDER_PATTERN)


def _has_known_format() -> Column:
    is_access_key = (
        col("value").rlike(f"^(?:{'|'.join(KNOWN_FORMATS)})") & ~_is_placeholder()
    )
    return is_access_key | (col("kind") == candidates.PRIVATE_KEY)


def _build_feature_vector(words: list[str]) -> Column:
    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dictionary = candidates.compile_dictionary(words)
        for findings in batches:
            features = [
                candidates.describe(**finding, dictionary=dictionary)
                for finding in findings.to_pylist()
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    return array_to_vector(
        extract_features(
            struct(
                *[
                    coalesce(name, lit("")).alias(name)
                    for name in _FEATURE_INPUT_COLUMNS
                ]
            )
        )
    )
