"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit

from celltrail.llm.secret_candidates import find_candidates
from celltrail.llm.secret_scan import (
    find_secret_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from celltrail.operators.frames import literal_frame
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    make_prose,
    with_clashing_columns,
)

WORDS = [
    "request",
    "handler",
    "default",
    "account",
    "manager",
    "session",
    "timeout",
    "service",
]


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def make_reviewed_findings(rng, count):
    """Yield labelled texts with one finding each. False positives differ from secrets only in context, path or characters."""
    for doc_id in range(count):
        digest = random_string(rng, "0123456789abcdef", 40)
        key = random_string(rng, string.ascii_letters + string.digits, 30)
        identifier = "".join(word.capitalize() for word in rng.sample(WORDS, 4))
        is_secret, path, text = rng.choice(
            [
                (True, "src/settings.py", f'token = "{digest}"'),
                (True, "src/client.py", f"api_key: {key}"),
                (True, "notes/todo.txt", f"log in with {key}"),
                (False, "src/settings.py", f"fixed in commit {digest}"),
                (False, "tests/fixtures.py", f"api_key: {key}"),
                (False, "src/client.py", f"api_key: {identifier}"),
            ]
        )
        yield doc_id, f"{' '.join(rng.sample(WORDS, 3))} {text} {rng.choice(WORDS)}", path, is_secret


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é "password": "made-up",', [("assigned", "made-up")]),
        (
            "DB_TOKEN=abcdefghij0123456789xyz; x = y",
            [("assigned", "abcdefghij0123456789xyz")],
        ),
        ("https://me:made.up@host.example/", [("url_password", "made.up")]),
        (
            "see 0123456789abcdefABCDEF== here",
            [("long_token", "0123456789abcdefABCDEF==")],
        ),
        ("time: 10:30, colour = yellow", []),
    ],
)
def test_finds_candidates(text, expected):
    candidates = find_candidates(text.encode())
    assert [(kind, value) for _, _, kind, value, _, _ in candidates] == expected
    assert [text.encode()[start:end].decode() for start, end, *_ in candidates] == [
        value for _, value in expected
    ]


def test_classifier_filters_false_positives_from_held_out_findings(spark):
    rows = make_reviewed_findings(random.Random(0), 900)
    docs_df = literal_frame(
        spark, rows, "doc_id long, text string, file string, label boolean"
    )
    labels_df = docs_df.select("doc_id", "label")
    is_train = col("doc_id") < 600
    train_df = find_secret_candidates(docs_df.filter(is_train), col("file")).join(
        labels_df, "doc_id"
    )
    model = train_secret_model(train_df, max_per_label=250)
    predictions = (
        scan_secrets(docs_df.filter(~is_train), col("file"), model)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) == 300
    assert sum(row.is_secret == row.label for row in predictions) >= 294


def test_self_trained_scan_redacts_only_secrets(spark):
    rng = random.Random(0)
    templates = [
        f'{make_prose(rng, 10)} é token = "{{}}" {make_prose(rng, 10)}'
        for _ in range(20)
    ]
    templates += ["{} and {}", f"{make_prose(rng, 50_000)} secret: {{}}"]
    pem = f"-----BEGIN PRIVATE KEY-----\n{random_string(rng, string.ascii_letters, 64)}\n-----END PRIVATE KEY-----"
    secrets = [[random_string(rng, "0123456789abcdef", 40)] for _ in templates]
    secrets[20] = [pem, "AKIA" + random_string(rng, string.ascii_uppercase, 16)]
    clean_texts = [
        f"{make_prose(rng, 10)} {''.join(rng.sample(WORDS, 4))}" for _ in range(20)
    ]
    clean_texts += [
        *EDGE_CASE_TEXTS,
        *(f'api_key = "your_{word}_key"' for word in WORDS),
    ]

    def build_corpus(texts):
        rows = list(enumerate([*texts, *clean_texts]))
        return [*rows, rows[0], (None, texts[1])]

    texts_with_secrets = [
        template.format(*values)
        for template, values in zip(templates, secrets, strict=True)
    ]
    docs_df = with_clashing_columns(documents(spark, build_corpus(texts_with_secrets)))
    redacted_rows = redact_secrets(docs_df, scan_secrets(docs_df, lit(None))).collect()
    assert_same_rows(
        [row[:2] for row in redacted_rows],
        build_corpus([template.replace("{}", "[REDACTED]") for template in templates]),
    )
    assert_clashing_columns_survive(redacted_rows)


def test_ambiguous_findings_default_to_secret_when_a_label_class_is_missing(spark):
    docs_df = documents(spark, [(1, "password: hunter2"), (2, "internationalisations")])
    assert_same_rows(
        scan_secrets(docs_df).select("doc_id", "is_secret"), [(1, True), (2, False)]
    )
    assert scan_secrets(docs_df.limit(0)).isEmpty()
