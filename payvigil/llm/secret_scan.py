"""Detect credentials in documents using only built-in Spark functions.

A high-recall regex extracts candidates. A random forest trained on reviewed findings then filters
out false positives such as hashes, identifiers, long words and placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    left,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    rlike,
    split,
    when,
)

from payvigil.llm.forest import Forest
from payvigil.llm.frames import bounded_sample, document_key
from payvigil.workspace import materialize

# Match the right-hand side of an assignment, or any long run of characters used in keys.
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:][ "']|[=:]|[=:] ["'])(?!//)[!#-&*-+\--:=?-~]{8,}+"""
)
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_ASSIGNED_VALUE_PATTERN}|[\w+/-]{{16,}}+(?:={{1,2}}(?![\w\"']))?)"
_CONTEXT_CHARACTERS = 40
# A candidate has at least eight characters, so this many neighbours fill the context.
_NEIGHBOURS = _CONTEXT_CHARACTERS // 8
_SHORTEST_WORD, _LONGEST_WORD = 3, 10

# Keyword and prefix patterns used as features. The forest learns their importance.
_SECRET_WORDS = "passw|pwd|secret|token|key|auth|bearer|credential"
_CHECKSUM_WORDS = (
    r"commit|\bsha\d*\b|md5|checksum|hash|digest|etag|uuid|(?:\b|_)id\b|version"
)
_PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|your|change.?me|redacted|xxxx"
)
_ISSUER_PREFIXES = (
    "^(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ)"
)
_TEST_PATHS = r"test|example|sample|fixture|mock|docs?/|\.md$|\.lock$"
_SETTINGS_PATHS = (
    r"\.env|config|settings|secret|credential|\.ya?ml$|\.properties$|\.pem$"
)

# Common source code words that may be missing from a prose corpus.
_CODE_WORDS = """access account address application client config connection context create default
error factory file get handler index manager message name number object password request response
result secret server service set string token type update user value""".split()


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the :func:`find_candidates` rows whose ``secret_probability`` meets ``threshold``."""
    probability = model.forest.probability(array(*_feature_columns(model.dictionary)))
    scored = find_candidates(documents, path_col).withColumn(
        "secret_probability", probability
    )
    return scored.where(col("secret_probability") >= threshold)


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract all candidate secrets, in the schema used to review findings.

    Each row has ``doc_id``, ``path``, the ``value``, its half-open character span from ``start`` to
    ``end``, and the 40 characters ``before`` and ``after`` it, including other candidates. Texts
    are searched in full; null or empty texts produce no rows. Null IDs and paths stay null.
    Duplicate rows are reported once, and other columns are ignored.
    """

    def get_segment(offset: int) -> Column:
        """Index the alternating gaps and values: 0 is the gap before the candidate, 2 the gap after."""
        return get("values" if offset % 2 else "gaps", col("number") + offset // 2)

    def build_context(truncate: Callable[..., Column], offsets: range) -> Column:
        # Concatenate neighbouring segments, because substring would scan the text from its start.
        size = lit(_CONTEXT_CHARACTERS)
        segments = (truncate(get_segment(offset), size) for offset in offsets)
        return truncate(concat_ws("", *segments), size)

    values = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    gaps = when(F.size("values") > 0, split("text", _CANDIDATE_PATTERN))
    gap = col("gaps")[col("number")]
    value = col("value")
    candidates = (
        documents.select(document_key(), path_col, "text", values)
        .toDF("document", "path", "text", "values")
        .withColumn("gaps", gaps)
        # A non-outer explode would push down a filter that runs the regex a second time.
        .select("*", posexplode_outer("values").alias("number", "value"))
        .where(value.isNotNull())
        .select(
            *("document", "path", "number", "value"),
            build_context(right, range(1 - 2 * _NEIGHBOURS, 1)).alias("before"),
            build_context(left, range(2, 2 + 2 * _NEIGHBOURS)).alias("after"),
            (F.length(gap) + F.length(value)).alias("advance"),
        )
        .distinct()
    )
    running_window = Window.partitionBy("document", "path").orderBy("number")
    return candidates.withColumn("end", F.sum("advance").over(running_window)).select(
        col("document.id").alias("doc_id"),
        *("path", "value", (col("end") - F.length(value)).alias("start"), "end"),
        *("before", "after"),
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 9,
    seed: int = 1,
) -> SecretModel:
    """Fit the random forest on at most ``max_examples`` candidates labelled with ``is_secret``.

    Findings without a label or value are dropped. If none remain, the model classifies every
    candidate as a secret.
    """
    labelled = findings.select("path", "value", "before", "after", "is_secret")
    sample = bounded_sample(
        labelled.where("is_secret IS NOT NULL AND value != ''"), max_examples
    )
    label = col("is_secret").cast("double").alias("label")
    examples = materialize(sample.select(*_feature_columns(dictionary), label))
    if examples.isEmpty():
        return SecretModel(Forest.constant(1.0), dictionary)
    return SecretModel(Forest.fit(examples, trees, depth, seed), dictionary)


def build_corpus_dictionary(documents: DataFrame, size: int = 4_000) -> list[str]:
    """Return the top lower-case words by document frequency, plus common source code words."""
    words = documents.select(explode(array_distinct(split("text", " "))).alias("word"))
    pattern = rf"\A[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}\z"
    counts = words.where(col("word").rlike(pattern)).groupBy("word").count()
    top_words = counts.orderBy(desc("count"), "word").limit(size)
    return sorted({row.word for row in top_words.collect()}.union(_CODE_WORDS))


def _feature_columns(dictionary: Sequence[str]) -> list[Column]:
    value, length = col("value"), F.length("value")
    preceding_word = regexp_extract("before", r"(\w+)\W*$", 1)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def has_match(text: Column | str, pattern: str) -> Column:
        return coalesce(rlike(text, lit(f"(?i){pattern}")), lit(False))

    features = {
        "length": length,
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[^A-Za-z0-9]"),
        "dictionary_coverage": dictionary_coverage("value", dictionary),
        "issuer_prefix": value.rlike(_ISSUER_PREFIXES),
        "placeholder_value": has_match(value, _PLACEHOLDER_WORDS),
        "test_path": has_match("path", _TEST_PATHS),
        "settings_path": has_match("path", _SETTINGS_PATHS),
        "assigned": has_match("before", r"""[=:] ?["']?$"""),
        "named_as_secret": has_match(preceding_word, _SECRET_WORDS),
        "named_as_checksum": has_match(preceding_word, _CHECKSUM_WORDS),
        "secret_word_before": has_match("before", _SECRET_WORDS),
        "placeholder_nearby": has_match(
            concat_ws(" ", "before", "after"), _PLACEHOLDER_WORDS
        ),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def dictionary_coverage(column: str, dictionary: Sequence[str]) -> Column:
    """Return the fraction of a column's bytes covered by ASCII dictionary words, ignoring case."""
    word_pattern = re.compile(f"[a-z]{{{_SHORTEST_WORD},}}")
    words = sorted(
        filter(word_pattern.fullmatch, map(str.lower, dictionary)),
        key=len,
        reverse=True,
    )
    longest_match_sql = " ".join(
        f"WHEN string(substring(bytes, at, {size})) IN ({str(list(group))[1:-1]}) THEN {size}"
        for size, group in groupby(words, len)
    )
    # While scanning the bytes, "ahead" counts the upcoming bytes covered by words already matched.
    return expr(f"""
        transform(array(binary(lower(`{column}`))), bytes -> aggregate(
            transform(sequence(1, length(bytes)), at -> CASE {longest_match_sql} WHEN true THEN 0 END),
            named_struct('covered', 0, 'ahead', 0),
            (so_far, size) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.ahead, size) > 0),
                'ahead', greatest(so_far.ahead, size) - 1),
            so_far -> so_far.covered / length(bytes)))[0]""")
