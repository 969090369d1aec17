"""Tests that secrets are redacted and similar non-secrets are not. All credentials are fake."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import avg, col

from shoptide.llm.forest import Forest
from shoptide.llm.secret_examples import starter_findings
from shoptide.llm.secret_scan import (
    extract_candidates_for_labeling,
    redact_secrets,
    train_secret_model,
    with_secrets,
)
from tests.helpers import create_df, get_physical_plan
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = make_random_string(40, "0123456789abcdef")
PASSWORD = "Xk29!vmQp4"
PRIVATE_KEY = "\n".join(
    [
        "-----BEGIN {0}-----",
        make_random_string(64),
        make_random_string(30),
        "-----END {0}-----",
    ]
)
SECRET_CASES = [
    (
        "use {} to log in",
        "AKIA" + make_random_string(16, string.ascii_uppercase + string.digits),
    ),
    ("pushed with {} today", "ghp_" + make_random_string(36)),
    ('then token = "{}" and so on', HEX),
    ("é🙂 password={} more", HEX[:18]),
    ("export STORAGE_SECRET_ACCESS_KEY={}\n", make_random_string(40)),
    ('{{"api_key": "{}", "retries": 3}}', make_random_string(32)),
    ("connect to postgres://admin:{}@db.example.org/shop", make_random_string(14)),
    (
        "Authorization: Bearer {}",
        ".".join(
            [
                "eyJ" + make_random_string(30),
                make_random_string(50),
                make_random_string(43),
            ]
        ),
    ),
    ("Authorization: Bearer {}", make_random_string(33)),
    ('curl -H "Authorization: Bearer {}" https://api.example.org', HEX),
    ("Authorization: Basic {}", make_random_string(30) + "=="),
    ('"awsSecretAccessKey": "{}"', make_random_string(41)),
    ("os.environ['SERVICE_ACCESS_TOKEN'] = '{}'", HEX),
    ("ENV SERVICE_ACCESS_TOKEN {}", make_random_string(34)),
    ("note: password={}", HEX),
    (
        "url: https://api.example.org/items?access_token={}&page=2",
        make_random_string(35),
    ),
    ("DATABASE_URL=postgres://admin:{}@db.example.org/shop", make_random_string(15)),
    ('api_key   =   "{}"', HEX),
    ("env: DB_PASSWORD={}", PASSWORD),
    ("password:\t{}", PASSWORD),
    ("<password>{}</password>", PASSWORD),
    ("mysql --password {} -u root", PASSWORD),
    ("define('DB_PASSWORD', '{}');", PASSWORD),
    ('setPassword("{}");', PASSWORD),
    ('<add key="ApiSecret" value="{}" />', make_random_string(37)),
    ("my password is {} for now", PASSWORD),
    ("curl -u admin:{} https://api.example.org", PASSWORD),
    ('password = "{}"', "Xk2&9(vm,Qp;4>z"),
    ("{{'secret': '{}'}}", make_random_string(20) + "&" + make_random_string(9)),
    ("log in with password: `{}`.", PASSWORD),
    ("Passwort: {}", PASSWORD),
    ("mot de passe : {}", PASSWORD),
    ("contraseña={}", PASSWORD),
    ("key file:\n{}\nend", PRIVATE_KEY.format("RSA PRIVATE KEY")),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX} last week",
    f'sha256 = "{HEX}"',
    "request_id: 123e4567-e89b-12d3-a456-426614174000",
    'api_key = "your_api_key_here"',
    "password=${DB_PASSWORD}",
    "token = os.environ.get('TOKEN')",
    "password: ********",
    'token = "<your-token>"',
    "curl -u admin:$ADMIN_PASSWORD https://api.example.org",
    "docker run -u nobody:nogroup image",
    "Authorization: Bearer YOUR_TOKEN_HERE",
    f'"lastCommitChecksum": "{HEX}"',
    f"password: required, checksum {HEX}",
    "the key is 100000 times longer",
    "call createDefaultConnectionFactory2 first",
    "order 4041894974608795 by ann.42@mail8.example.com from 42.144.35.254",
    "see https://example.org/static/images/2024/logo-large.png",
    "Note: UNCHARACTERISTICALLY long words",
    generate_text(0, 2000, "de"),
]


def test_locates_and_redacts_secrets(spark, secret_model):
    texts = [template.format(secret) for template, secret in SECRET_CASES]
    scanned_df = with_secrets(documents(spark, texts), secret_model)
    assert collect_by_doc_id(scanned_df, "redacted") == [
        template.format("[REDACTED]") for template, _ in SECRET_CASES
    ]
    spans = [
        ([text.index(secret)], [len(secret)])
        for text, (_, secret) in zip(texts, SECRET_CASES, strict=True)
    ]
    assert collect_by_doc_id(scanned_df, "secrets.start", "secrets.length") == spans


def test_classifier_rejects_false_positives(spark, secret_model):
    scanned_df = with_secrets(documents(spark, [*NON_SECRET_TEXTS, None]), secret_model)
    assert collect_by_doc_id(scanned_df, "redacted") == [*NON_SECRET_TEXTS, None]
    assert all(collect_by_doc_id(scanned_df, "n_candidates")[:-2])


def test_ignores_ordinary_words_ending_in_credential_keywords(spark):
    df = documents(spark, ["monkey 42times over", "bypass 3rd-party checks"])
    assert extract_candidates_for_labeling(df).isEmpty()


def test_finds_all_secrets_in_long_text(spark, secret_model):
    line = f"commit {HEX} sets token={HEX}\n"
    row = with_secrets(documents(spark, [line * 3000]), secret_model, mask="?").first()
    assert row["redacted"] == f"commit {HEX} sets token=?\n" * 3000
    expected_starts = list(range(line.rindex(HEX), 3000 * len(line), len(line)))
    assert [secret["start"] for secret in row["secrets"]] == expected_starts


def test_recall_and_false_positive_rate_on_held_out_findings(spark, secret_model):
    held_out_df = starter_findings(spark, 1400, first=10**6).selectExpr(
        "concat(before, value, after) AS text", "path", "is_secret"
    )
    scanned_df = with_secrets(held_out_df, secret_model, path="path")
    rates_df = scanned_df.groupBy("is_secret").agg(
        avg((col("n_secrets") > 0).cast("int"))
    )
    detection_rates = dict(rates_df.collect())
    assert detection_rates[True] > 0.95
    assert detection_rates[False] < 0.05


def test_model_learns_path_features_from_labels(spark):
    df = documents(
        spark, [f"token={HEX}"] * 40, source=["deploy/.env", "tests/data.py"] * 20
    )
    labelled_df = extract_candidates_for_labeling(df).withColumn(
        "is_secret", col("path") == "deploy/.env"
    )
    model = train_secret_model(labelled_df, most_examples=30)
    assert collect_by_doc_id(with_secrets(df, model), "n_secrets") == [1, 0] * 20


def test_training_requires_both_classes(spark):
    findings = [("a", None, None, None, True), (None, "b", "c", "d", None)]
    with pytest.raises(ValueError, match="both"):
        train_secret_model(create_df(spark, FINDINGS_SCHEMA, findings))


def test_vote_share_expression_matches_mllib_tree_predictions(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "array(sin(id), cos(3 * id) / 1e5, id % 4) AS features",
        "CAST(sin(id) > cos(3 * id) AS INT) AS label",
    )
    forest = Forest.fit(df, trees=3, depth=4, seed=1)
    classifier = RandomForestClassifier(numTrees=3, maxDepth=4, seed=1)
    trees = classifier.fit(df.withColumn("features", array_to_vector("features"))).trees
    for features, vote_share in df.selectExpr("features", forest.vote_share).take(40):
        assert (
            vote_share
            == sum(tree.predict(Vectors.dense(features)) for tree in trees) / 3
        )


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, secret_model, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    redacted_df = redact_secrets(df, secret_model)
    assert redacted_df.columns == df.columns
    assert not any(
        keyword in get_physical_plan(redacted_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
