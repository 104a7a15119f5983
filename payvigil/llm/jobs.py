"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    inline,
    left,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from payvigil.llm.decontamination import find_contamination
from payvigil.llm.embedding_dedup import group_similar_embeddings
from payvigil.llm.license_scan import scan_licenses
from payvigil.llm.line_dedup import dedup_lines
from payvigil.llm.packing import pack_documents
from payvigil.llm.quality import score_quality, train_quality
from payvigil.llm.secret_scan import (
    build_corpus_dictionary,
    scan_secrets,
    train_secret_model,
)
from payvigil.llm.sharding import assign_shards, text_size
from payvigil.llm.simhash_dedup import group_by_simhash
from payvigil.llm.tokenizer import ByteTokenizer
from payvigil.llm.toxicity import (
    derive_severity_grades,
    sample_labelled_examples,
    score_toxicity,
    train_toxicity,
)
from payvigil.sources.datasets import read_table
from payvigil.workspace import materialize

_VOCABULARY = "byte_bpe_50k.json"
_PREVIEW_CHARACTERS = 4


def secret_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Report secret locations and redacted previews, using a model trained on reviewed findings."""
    model = train_secret_model(findings, build_corpus_dictionary(documents))
    preview = concat(left("value", lit(_PREVIEW_CHARACTERS)), lit("...")).alias(
        "preview"
    )
    secrets = scan_secrets(documents, model)
    return secrets.select(
        "doc_id", "path", "start", "end", preview, "secret_probability"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings by cosine similarity and pick one representative per group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate from each document by removing lines seen earlier in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document chunk, with a checksum instead of its token ids.

    The vocabulary directory defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY)
    chunks = pack_documents(documents, ByteTokenizer(vocab_path))
    checksummed = chunks.withColumn("token_ids", crc32("token_ids"))
    return checksummed.withColumnRenamed("token_ids", "ids_crc32")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a model trained on annotator labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = with_toxicity(documents, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "expected_severity", "toxic_probability", "toxic")


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model on the labelled documents and use it to score all documents."""
    examples = derive_severity_grades(
        sample_labelled_examples(documents, labels, "toxic")
    )
    return score_toxicity(documents, train_toxicity(examples))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "passages"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license texts and notices in all documents, with their coverage and spans."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", inline("licenses"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Split the documents, ordered by id, into shards of roughly equal byte size.

    Only sizes and checksums are shuffled. ``law`` names the metric used to balance the shards.
    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(
        materialize(metadata), num_shards, col("size"), metadata.columns
    ).select(
        *metadata.columns,
        *(lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text quality of every document with a model that needs no manual labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality(documents))
    return scored.select("doc_id", "quality_score", "kept")
