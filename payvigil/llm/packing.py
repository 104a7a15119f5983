"""Pack tokenised documents into training windows using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_distinct,
    lit,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from payvigil.llm.tasks import Columns, map_partitions

_CHUNK_SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
_WINDOW_NUMBER_BITS = 36


class SumOfSquaresPacker:
    """Online bin packer that balances the number of open windows across fill levels.

    With an open window at most fill levels, most chunks can fill a window exactly.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity, self._numbers = capacity, count()
        self._open_at: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """Assign a chunk to a window and return the window ID and the offset within it."""
        level = self._best_level(size) if size < self._capacity else 0
        window = self._open_at[level].pop() if level else next(self._numbers)
        self._counts[level] -= level > 0
        if level + size < self._capacity:
            self._open_at[level + size].append(window)
            self._counts[level + size] += 1
        return window, level

    def _best_level(self, size: int) -> int:
        """Return the highest fill level that minimises the sum of squares (0 for a new window)."""
        source_counts = self._counts[: self._capacity - size + 1]
        target_counts = self._counts[size:]
        costs = 2 * (target_counts - source_counts + 1)
        # New and full windows do not count towards the sum of squares.
        costs[[0, -1]] -= 1
        costs[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(costs) - 1 - int(costs[::-1].argmin())


class _Chunk(NamedTuple):
    doc_id: object
    start: int
    length: int
    token_ids: bytes
    doc_tokens: int
    lane: int


def pack_documents(
    documents: DataFrame,
    tokenize: Callable[[str], ArrayLike],
    window: int = 1_024,
    eos_id: int = 0,
    min_lane_documents: int = 8_192,
    lookahead: int = 4_096,
    min_lane_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each, and pack them into windows.

    A document longer than a window is split into full windows plus one remainder chunk. Returns
    one row per chunk: ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``token_ids`` as little-endian 32-bit integers, and its ``sequence_id`` and ``offset``.

    Each input partition (``lane``) is packed independently. Small partitions are coalesced to about
    ``min_lane_documents`` or ``min_lane_bytes``, because each leaves some windows partly filled.
    Texts are shuffled only if they occupy so few partitions that most cores would be idle. Each
    batch of ``lookahead`` chunks is packed longest first to reduce padding.

    Null and empty texts produce only the EOS token. Duplicate rows and rows with a null ID are
    packed like any other. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenize)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for row in zip(*batch.columns):
                doc_id, text, partition_id = (value.as_py() for value in row)
                ids = tokenizer.value((text or b"").decode(errors="replace"))
                ids = np.append(ids, eos_id).astype("<u4")
                for start in range(0, len(ids), window):
                    chunk = ids[start : start + window]
                    yield _Chunk(
                        doc_id,
                        start,
                        len(chunk),
                        chunk.tobytes(),
                        len(ids),
                        partition_id,
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = SumOfSquaresPacker(window)
        for buffer in batched(iter_chunks(batches), lookahead):
            chunks = sorted(buffer, key=lambda chunk: -chunk.length)
            window_ids, offsets = np.array(
                [packer.place(chunk.length) for chunk in chunks]
            ).T
            *columns, partition_ids = zip(*chunks)
            yield *columns, np.array(
                partition_ids
            ) << _WINDOW_NUMBER_BITS | window_ids, offsets

    texts = documents.select("doc_id", col("text").cast("binary"))
    # Sort by content so that a retried task produces the same windows regardless of read order.
    partitioned = (
        _partition_texts(texts, min_lane_documents, min_lane_bytes)
        .sortWithinPartitions(xxhash64("doc_id", "text"), "doc_id")
        .withColumn("lane", spark_partition_id())
    )
    return map_partitions(
        partitioned,
        pack_partition,
        f"{partitioned.select('doc_id').schema.toDDL()}, {_CHUNK_SCHEMA}",
    )


def _partition_texts(texts: DataFrame, min_documents: int, min_bytes: int) -> DataFrame:
    """Size partitions by row count or total bytes, whichever gives more partitions."""
    sizes = texts.select(
        F.length("text").alias("size"), spark_partition_id().alias("part")
    )
    totals = F.count("*"), zeroifnull(F.sum("size")), count_distinct("part")
    num_rows, num_bytes, num_nonempty = sizes.agg(*totals).first()
    num_partitions = max(
        1, num_rows // min_documents, min(num_rows, num_bytes // min_bytes)
    )
    if (
        0
        < 2 * num_nonempty
        <= min(
            num_bytes // min_bytes, texts.sparkSession.sparkContext.defaultParallelism
        )
    ):
        return texts.repartition(num_partitions, xxhash64("doc_id", "text"))
    return texts.coalesce(num_partitions)


def build_training_windows(
    chunks: DataFrame, window: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into padded ``token_ids``, with the ``lengths`` needed for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(token_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
