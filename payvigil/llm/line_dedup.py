"""Corpus-wide removal of exact and near-duplicate lines.

Candidate search uses only hashes. Text is fetched only for lines that have a candidate match, and
each line is identified throughout by the position of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from payvigil.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    iter_weighted_slices,
    argsort_by_high_bits,
)
from payvigil.llm.fingerprints import link_hamming_neighbours, majority_bits
from payvigil.llm.frames import document_key
from payvigil.llm.line_candidates import (
    batch_blocking_keys,
    group_by_blocking_keys,
    group_by_lsh_bands,
    sketches,
)
from payvigil.llm.line_groups import find_near_duplicate_lines
from payvigil.llm.tasks import (
    Columns,
    annotate,
    map_partitions,
    limit_arrow_batch_size,
    iter_text_batches,
)
from payvigil.llm.words import Words, fold_case
from payvigil.operators.joins import lookup_join
from payvigil.session import conf_set
from payvigil.workspace import IterationState, working_tables

_LINES_AT_ONCE, _ROWS_AT_ONCE = 1 << 14, 1 << 15
# Large text batches supply enough lines per n-gram size; small word batches fit in the CPU cache.
_TEXT_BYTES_AT_ONCE = 1 << 21
_WORD_BYTES_AT_ONCE = 1 << 17
_LINE_CACHE_SIZE = 1 << 18
_BYTES_PER_IGNORED_BYTE = 5
_BYTES_PER_NARROW_BYTE = 4
_LINES_PER_MARK_WORD = 16
_MOST_MARK_WORDS = 1 << 19
_CODEC = "spark.sql.parquet.compression.codec"
_NO_LIMIT = (1 << 31) - 1


def dedup_lines(
    documents: DataFrame,
    radius: int = 3,
    min_similarity: float = 0.8,
    tile_rows: int = 512,
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each connected component of similar lines.

    Each line is normalised to lower-cased words without ASCII punctuation. Two lines are similar if
    their edit similarity is at least ``min_similarity``. This is checked for candidate pairs from
    :mod:`~payvigil.llm.line_candidates` and for pairs whose :func:`compute_line_fingerprints`
    differ in at most ``radius`` bits. Numeric-only lines are data, where one digit changes the
    meaning, so they become candidates only by fingerprint. Occurrences are ordered by ``doc_id``
    and then by line number.

    Returns every input row and column, with the deduplicated ``text`` and a ``lines_removed`` count
    that replaces any existing column of that name. Null texts stay null, and lines with no words
    are always kept. Null ids sort last, and ties on id are broken by a hash of the text. Rows with
    the same id and text count as one document and get the same result. Empty input returns no rows.
    """
    spark = documents.sparkSession
    state = IterationState(documents.sparkSession)
    text_conf = {_CODEC: spark.conf.get(_CODEC)}
    with _hash_storage_conf(spark), working_tables(spark) as store:
        with limit_arrow_batch_size(spark):
            occurrences = state.advance(
                _extract_line_occurrences(documents, min_similarity)
            )
        pruned = _drop_sketches(occurrences)
        groups = group_by_blocking_keys(pruned).union(
            group_by_lsh_bands(occurrences, tile_rows)
        )
        groups = store(groups.groupBy("digest").agg(collect_set("hub").alias("hubs")))
        fingerprints = store(_distinct_fingerprints(pruned))
        clusters = store(_build_candidate_clusters(fingerprints, radius))
        occurrences = state.advance(
            _drop_singleton_lines(pruned, fingerprints, clusters, groups)
        )
        lines = store(
            occurrences.groupBy("digest", "fingerprint").agg(
                F.min("place").alias("first"), count("*").alias("copies")
            )
        )
        exact_duplicates = lookup_join(
            occurrences, lines.where("copies > 1"), ["digest", "fingerprint"], "inner"
        )
        candidates = store(_select_candidate_lines(lines, clusters, groups))
        with limit_arrow_batch_size(spark), conf_set(spark, text_conf):
            texts = store(_with_text(candidates, documents))
            near_duplicate_ids = find_near_duplicate_lines(
                texts, clusters, radius, min_similarity, tile_rows
            )
        near_duplicates = candidates.join(
            near_duplicate_ids, "first", "left_semi"
        ).select("place")
        positions_to_remove = state.advance(
            exact_duplicates.where("place != first")
            .select("place")
            .union(near_duplicates)
        )
    return _remove_lines(documents, positions_to_remove)


def _hash_storage_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for many narrow rows of hashes, without overriding explicit settings.

    Hashes gain little from dictionary encoding or compression, and statistics allow no data
    skipping. Capping Arrow batches by row count avoids a size check after each row. Shuffled hash
    joins avoid a sort when one side's partitions turn out to be small.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    defaults = {
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
        "parquet.size.statistics.enabled": "false",
        _CODEC: "uncompressed",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(_ROWS_AT_ONCE),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_NO_LIMIT),
    }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return conf_set(spark, unset)


def _extract_line_occurrences(documents: DataFrame, min_similarity: float) -> DataFrame:
    """Return the position (``place``), ``digest`` and search hashes of every line with a word.

    Candidate search needs only one occurrence, so each task omits keys and sketches for duplicates.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen = set()
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], _TEXT_BYTES_AT_ONCE):
                for doc_indices, *line_columns in _compute_line_hashes(
                    texts, min_similarity, seen
                ):
                    yield batch["document"][rows].take(doc_indices), *line_columns

    keyed = documents.select(
        document_key().alias("document"), col("text").cast("binary")
    )
    key_type = keyed.schema["document"].dataType.simpleString()
    hash_schema = (
        "fingerprint long, digest long, keys array<long>, sketches array<binary>"
    )
    hashed = map_partitions(
        keyed, hash_partition, f"document {key_type}, number int, {hash_schema}"
    )
    return hashed.withColumn("place", struct("document", "number")).drop(
        "document", "number"
    )


def _compute_line_hashes(
    texts: list[bytes], min_similarity: float, seen: set[int]
) -> Iterator[Columns]:
    doc_lines = [text.split(b"\n") for text in texts]
    counts = np.array([*map(len, doc_lines)])
    lines = np.fromiter(chain.from_iterable(doc_lines), object)
    doc_indices = parent_indices(counts)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    line_numbers = np.arange(len(lines)) - counts_to_offsets(counts)[doc_indices]
    non_empty_rows = np.flatnonzero(sizes)
    for start in range(0, len(non_empty_rows), _LINES_AT_ONCE):
        rows = non_empty_rows[start : start + _LINES_AT_ONCE]
        normalised = []
        fingerprints = []
        for chunk in iter_weighted_slices(sizes[rows], _WORD_BYTES_AT_ONCE):
            words = _tokenize_lines(lines[rows[chunk]].tolist())
            normalised += words.normalised()
            fingerprints.append(compute_line_fingerprints(words)[words.counts > 0])
        rows = rows[[*map(bool, normalised)]]
        normalised = [*filter(None, normalised)]
        digests = [*map(xxhash.xxh3_64_intdigest, normalised)]
        lines_to_index = []
        if len(seen) > _LINE_CACHE_SIZE:
            seen.clear()
        for line, digest in zip(normalised, digests):
            should_index = digest not in seen and line.lstrip(b"0123456789 ")
            lines_to_index.append(line if should_index else b"")
            seen.add(digest)
        lines_to_index = pa.array(lines_to_index, pa.large_binary()).view(
            pa.large_string()
        )
        yield (
            doc_indices[rows],
            line_numbers[rows],
            np.concatenate(fingerprints),
            np.array(digests, np.uint64).view(np.int64),
            batch_blocking_keys(lines_to_index, min_similarity),
            sketches(lines_to_index, min_similarity),
        )


def _tokenize_lines(lines: list[bytes]) -> Words:
    return Words([line if line.isascii() else fold_case(line) for line in lines])


def compute_line_fingerprints(words: Words) -> np.ndarray:
    """Compute each line's SimHash over distinct words, so that words like "the" do not dominate.

    Words containing digits are ignored when they are a small part of the line, so even short
    boilerplate with a changing date or counter keeps the same fingerprint.
    """
    digit_positions = np.flatnonzero(
        (words.data >= ord("0")) & (words.data <= ord("9"))
    )
    numeric_words = np.unique(words.starts.searchsorted(digit_positions, "right") - 1)
    numeric_bytes = np.bincount(
        words.rows[numeric_words], words.lengths[numeric_words], len(words.counts)
    )
    total_bytes = np.diff(counts_to_offsets(words.lengths)[words.offsets])
    ignored = numeric_words[
        (numeric_bytes * _BYTES_PER_IGNORED_BYTE <= total_bytes)[
            words.rows[numeric_words]
        ]
    ]
    word_indices = _distinct_hash_indices(words.rows, words.hashes)
    is_included = np.ones(len(words.rows), bool)
    is_included[ignored] = False
    word_indices = word_indices[is_included.take(word_indices)]
    offsets = words.rows.take(word_indices).searchsorted(np.arange(len(words.offsets)))
    return majority_bits(words.hashes.take(word_indices), offsets)


def _distinct_hash_indices(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return one index per distinct (row, hash) pair, ordered by row."""
    row_bits = max(int(rows.max(initial=0)).bit_length(), 1)
    order, is_tied = argsort_by_high_bits(
        rows.view(np.uint64) << 64 - row_bits | hashes >> row_bits
    )
    sorted_hashes = hashes.take(order)
    if (is_tied & (sorted_hashes[1:] != sorted_hashes[:-1])).any():
        order = np.lexsort((hashes, rows))
        is_tied = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    return np.concatenate([order[:1], order[1:].compress(~is_tied)])


def _drop_sketches(occurrences: DataFrame) -> DataFrame:
    """Drop ``sketches`` and coalesce, as the much smaller remaining columns need fewer tasks."""
    num_partitions = occurrences.rdd.getNumPartitions() // _BYTES_PER_NARROW_BYTE
    parallelism = occurrences.sparkSession.sparkContext.defaultParallelism
    return occurrences.drop("sketches").coalesce(max(num_partitions, parallelism))


def _distinct_fingerprints(occurrences: DataFrame) -> DataFrame:
    """Return each ``fingerprint``, its min ``digest`` and flags for repeats and multiple digests."""
    return occurrences.groupBy("fingerprint").agg(
        F.min("digest").alias("digest"),
        (count("*") > 1).alias("is_repeated"),
        (F.min("digest") != F.max("digest")).alias("is_shared"),
    )


def _drop_singleton_lines(
    occurrences: DataFrame,
    fingerprints: DataFrame,
    clusters: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """Filter out unique lines with no candidate match. They are kept and affect no other line."""
    grouped = fingerprints.where("NOT is_repeated").join(groups, "digest", "left_semi")
    sources = fingerprints.where("is_repeated"), grouped, clusters
    candidates = reduce(DataFrame.union, (df.select("fingerprint") for df in sources))
    positions = occurrences.select("fingerprint", "digest", "place")
    return lookup_join(positions, candidates, ["fingerprint"], "left_semi")


def _build_candidate_clusters(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build fingerprint clusters, keyed by ``hub``, so every candidate pair shares a cluster."""
    edges = link_hamming_neighbours(
        fingerprints.withColumn("node", col("fingerprint")), radius
    )
    self_loops = fingerprints.where("is_shared").select("fingerprint", "fingerprint")
    endpoints = explode(array("hub", "node")).alias("fingerprint")
    return edges.union(self_loops).select("hub", endpoints).distinct()


def _select_candidate_lines(
    lines: DataFrame, clusters: DataFrame, groups: DataFrame
) -> DataFrame:
    """Select lines with a candidate match. ``first`` becomes an id that increases with ``place``."""
    clustered = clusters.select("fingerprint", lit(True).alias("is_circled")).distinct()
    return (
        lookup_join(lookup_join(lines, clustered, ["fingerprint"]), groups, ["digest"])
        .where("is_circled OR hubs IS NOT NULL")
        .select(col("first").alias("place"), "fingerprint", "hubs")
        .orderBy("place")
        .withColumn("first", monotonically_increasing_id())
    )


def _with_text(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace each line's ``place`` with the normalised ``text`` at that position."""
    lines_by_document = _group_by_document(lines).agg(
        collect_list(struct("place.number", "first", "fingerprint", "hubs")).alias(
            "wanted"
        )
    )
    keyed = documents.select(document_key().alias("document"), "text")
    raw_lines = (
        _join_by_document(
            _prefilter_documents(keyed, lines), lines_by_document, "inner"
        )
        .select(split("text", "\n").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .select(
            "first", "fingerprint", "hubs", col("lines")[col("number")].alias("text")
        )
    )
    return annotate(
        raw_lines.distinct(),
        lambda texts: [_tokenize_lines(texts).normalised()],
        "text string",
    )


def _prefilter_documents(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter out most documents that contain none of the lines, before their text is shuffled.

    Uses a size-capped, single-hash Bloom filter on document ids. A saturated filter passes all rows.
    """
    num_words = min(lines.count() // _LINES_PER_MARK_WORD + 1, _MOST_MARK_WORDS)
    word_index = pmod(shiftright(xxhash64("document.id"), 6), lit(num_words))
    bit_mask = expr("shiftleft(1L, int(xxhash64(document.id) & 63))")
    document_keys = lines.select("place.document")
    bitmap = document_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("marks")
    )
    is_bit_set = (word_index == col("word")) & (col("marks").bitwiseAND(bit_mask) != 0)
    return documents.join(broadcast(bitmap), is_bit_set, "left_semi")


def _group_by_document(positions: DataFrame) -> GroupedData:
    """Group by ``document``, leading with its digest because numbers sort faster than structs."""
    return positions.groupBy(
        col("place.document.digest").alias("digest"), "place.document"
    )


def _join_by_document(documents: DataFrame, grouped: DataFrame, how: str) -> DataFrame:
    keyed = documents.withColumn("digest", col("document.digest"))
    return lookup_join(keyed, grouped, ["digest", "document"], how)


def _remove_lines(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Remove the lines at the given positions."""
    removals = _group_by_document(positions).agg(
        collect_list("place.number").alias("gone")
    )
    keyed = documents.select(struct("*").alias("row"), document_key().alias("document"))

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), "gone")
        return array_join(
            transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the split lines to a lambda variable. If they were a column, a downstream filter on the
    # text would inline the expression and re-split the whole text once per line.
    deduplicated = transform(array(split("row.text", "\n")), join_remaining_lines)[0]
    text = when(col("gone").isNotNull(), deduplicated).otherwise(col("row.text"))
    row = col("row").withField("text", text)
    row = row.withField("lines_removed", zeroifnull(array_size("gone")))
    return (
        _join_by_document(keyed, removals, "left")
        .select(row.alias("row"))
        .select("row.*")
    )
