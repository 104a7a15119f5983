"""Test secret scanning on held-out findings. All credentials in this module are fake."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from payvigil.llm.forest import Forest
from payvigil.llm.secret_scan import (
    build_corpus_dictionary,
    dictionary_coverage,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
)

WORDS = "river stone window garden yellow market bridge winter".split()
FILE_SCHEMA = (
    "doc_id bigint, source string, text string, planted string, is_secret boolean"
)


def made_up_file(number: int) -> tuple:
    rng = random.Random(number)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    digest = rng.randbytes(rng.randint(10, 20)).hex()
    path, prefix, value, is_secret = [
        ("deploy/.env", "API_KEY=", key, True),
        ("src/app.py", 'token = "', digest, True),
        ("src/app.py", "", "AKIA" + key[:16].upper(), True),
        ("tests/test_app.py", "API_KEY=", key, False),
        ("src/app.py", "commit ", digest, False),
        ("src/app.py", 'token = "', "".join(rng.sample(WORDS, 4)), False),
    ][number % 6]
    return (
        number,
        path,
        f'{generate_text(number)} {prefix}{value}" {generate_text(-number)}',
        value,
        is_secret,
    )


def get_match_context(text: str, row) -> tuple[str, str]:
    return text[: row.start][-40:], text[row.end :][:40]


@pytest.fixture(scope="module")
def model(spark):
    files = table(spark, FILE_SCHEMA, map(made_up_file, range(300)))
    labelled = find_candidates(files).join(
        files.select("doc_id", "is_secret"), "doc_id"
    )
    return train_secret_model(labelled, WORDS, trees=12, depth=6)


def test_detects_held_out_secrets_and_filters_false_positives(spark, model):
    files = [made_up_file(doc_id) for doc_id in range(1_000, 1_180)]
    detected = set(
        collect_tuples(
            scan_secrets(table(spark, FILE_SCHEMA, files), model), "doc_id", "value"
        )
    )
    expected = {
        (doc_id, value) for doc_id, _, _, value, is_secret in files if is_secret
    }
    assert len(detected ^ expected) <= 0.02 * len(files)


def test_candidates_include_spans_and_context(spark):
    key = "Zx81" * 5
    text = f"🙂 {key} é password=hunter22; again {key}\n{generate_text('far', 20_000)} pin: '12345678'"
    candidates = (
        find_candidates(documents(spark, [(1, text), (1, text)]))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == [key, "hunter22", key, "12345678"]
    assert all(text[row.start : row.end] == row.value for row in candidates)
    assert len({row.start for row in candidates}) == 4
    assert candidates[1].before == f"🙂 {key} é password="
    assert all(
        (row.before, row.after) == get_match_context(text, row) for row in candidates
    )


def test_context_spans_multiple_short_candidates(spark):
    text = ":12345678" * 3 + "".join(f' ="{n:08}' for n in range(14))
    candidates = find_candidates(documents(spark, [(1, text)])).collect()
    assert len(candidates) == 15
    assert all(
        (row.before, row.after) == get_match_context(text, row) for row in candidates
    )


def test_context_preserves_long_variable_names(spark, model):
    # Both credentials are fake.
    token = random.Random(5).randbytes(20).hex()
    prefixes = {"Summer123!": "DATABASE_PASSWORD=", token: 'GITHUB_ACCESS_TOKEN = "'}
    rows = [
        (1, "src/app.py", prefix + value, value, True)
        for value, prefix in prefixes.items()
    ]
    files = table(spark, FILE_SCHEMA, rows)
    assert set(prefixes.items()) <= set(
        collect_tuples(find_candidates(files), "value", "before")
    )
    assert (token,) in collect_tuples(scan_secrets(files, model), "value")


def test_scans_edge_case_rows_without_python_udfs(spark, model, capsys):
    _, _, text, value, _ = made_up_file(2)
    corpus = documents(spark, [*EDGE_CASE_ROWS, (None, text)])
    findings = scan_secrets(
        corpus.withColumn("source", lit(None).cast("string")), model
    )
    assert collect_tuples(findings, "doc_id", "path", "value") == [(None, None, value)]
    findings.explain()
    assert not re.search("Python|Pandas|InArrow|UDF", capsys.readouterr().out)
    assert scan_secrets(documents(spark, []), model).isEmpty()


def test_model_trained_without_labels_keeps_all_candidates(spark):
    corpus = documents(spark, EDGE_CASE_ROWS)
    unlabelled = find_candidates(corpus).withColumn(
        "is_secret", lit(None).cast("boolean")
    )
    model = train_secret_model(
        unlabelled, build_corpus_dictionary(documents(spark, []))
    )
    assert collect_tuples(scan_secrets(corpus, model), "doc_id", "start", "end") == [
        (909, 0, 70_000)
    ]


def test_coverage_counts_each_character_of_overlapping_words_once(spark):
    expected = {"RiverStone": 1.0, "xstoneover": 0.9, "st0ne": 0.0, "stonever": 1.0}
    values = table(spark, "value string", [(value,) for value in expected])
    coverage = dictionary_coverage("value", ["river", "stone", "never", "Over", "it's"])
    assert collect_tuples(values.withColumn("share", coverage), "*") == sort_rows(
        expected.items()
    )


def test_dictionary_selects_words_by_document_frequency(spark):
    corpus = documents(
        spark, [(1, "aaa aaa aaa bbb"), (2, "bbb c4t"), (3, "c4t"), (4, None)]
    )
    assert {"aaa", "bbb", "c4t"} & set(build_corpus_dictionary(corpus, size=1)) == {
        "bbb"
    }


def test_forest_expression_matches_spark_ml_predictions(spark):
    examples = spark.range(200).selectExpr(
        "sin(id) AS a", "1e-7 * cos(3 * id) AS b", "double(hash(id) % 3 = 0) AS label"
    )
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        examples
    )
    regressor = RandomForestRegressor(numTrees=5, maxDepth=4, seed=1)
    reference_model = regressor.fit(vectors.repartition(1).sortWithinPartitions("a"))
    probability = Forest.fit(examples, trees=5, depth=4, seed=1).probability(
        array("a", "b")
    )
    assert (
        reference_model.transform(vectors)
        .where(F.abs(col("prediction") - probability) < 1e-12)
        .count()
        == 200
    )
