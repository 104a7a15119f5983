"""Near-duplicate document detection by comparing SimHash fingerprints in bit slices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from payvigil.llm.arrays import counts_to_offsets, concat_ranges
from payvigil.llm.fingerprints import (
    BUCKET_LIMIT,
    link_hamming_neighbours,
    majority_bits,
)
from payvigil.llm.frames import document_key, unique_column_name
from payvigil.llm.tasks import annotate
from payvigil.llm.words import TOKENS, Words, hash_ranges
from payvigil.operators.components import connected_components
from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize


def group_by_simhash(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, its 64-bit ``fingerprint``, the group's smallest id
    as ``component_id``, its ``document`` key, and ``leads``, which flags the canonical document.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_size`` words forms a single shingle. Null and blank texts have fingerprint 0 and are
    grouped like any other. Null ids sort last, ties on id are broken by a hash of the text, and
    duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = annotate(
        documents.select(document_key().alias("document"), "text"),
        lambda texts: [compute_shingle_fingerprints(texts, shingle_size)],
        "fingerprint long",
    )
    fingerprinted = materialize(fingerprinted.drop("text"))
    # Deduplicate fingerprints first, so exact duplicates add no comparisons.
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            struct(F.min("document").alias("document"), "fingerprint").alias("node"),
            count("*").alias("copies"),
        )
    )
    components = connected_components(
        materialize(link_hamming_neighbours(nodes, radius, bucket_limit))
    )
    canonical_docs = (
        components.union(nodes.where("copies > 1").select("node", "node"))
        .groupBy("node.fingerprint")
        .agg(F.min("component.document").alias("leader"))
    )
    canonical_key = coalesce("leader", "document")
    return lookup_join(fingerprinted, canonical_docs, ["fingerprint"]).select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        canonical_key["id"].alias("component_id"),
        "document",
        (canonical_key == col("document")).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the canonical row of each :func:`group_by_simhash` group, with all its columns.

    Duplicates are identified by key alone, so the texts pass through a single join. Only canonical
    rows that have exact duplicates (same id and text) are read a second time.
    """
    key = unique_column_name(documents, "key")
    groups = group_by_simhash(documents, shingle_size, radius)
    key_counts = groups.groupBy(col("document").alias(key), "leads").count()
    duplicates = materialize(key_counts.where("NOT leads OR count > 1"))
    keyed = documents.withColumn(key, document_key())
    repeated_keys = duplicates.where("leads").select(key)
    deduped = keyed.join(duplicates.select(key), key, "left_anti")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed.dropDuplicates([key]).join(repeated_keys, key, "left_semi")
        )
    return deduped.drop(key)


def compute_shingle_fingerprints(texts: list[bytes], shingle_size: int) -> np.ndarray:
    """Compute the SimHash of each text's space-joined word shingles, including duplicates."""
    words = Words(texts, TOKENS)
    data, word_starts = words.joined
    sizes = np.minimum(words.counts, shingle_size)
    counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(sizes, counts)] - 1
    return majority_bits(
        hash_ranges(data, starts, ends - starts), counts_to_offsets(counts)
    )
