"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from payvigil.operators.joins import lookup_join
from payvigil.workspace import materialize

_DRAWS, _OVERSAMPLING = 1 << 48, 1.5


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def ordering_key(identifier: Column, digest: Column) -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by content digest."""
    return struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        digest.alias("digest"),
    )


def document_key() -> Column:
    """Build the :func:`ordering_key` of a document. Rows with the same id and text share a key."""
    return ordering_key(col("doc_id"), xxhash64("text"))


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct rows."""
    row_hash = pmod(xxhash64(*df.columns), lit(_DRAWS))
    fraction = _OVERSAMPLING * limit / max(df.count(), 1)
    return (
        df.where(row_hash < fraction * _DRAWS).distinct().orderBy(row_hash).limit(limit)
    )


def assign_tiles(
    df: DataFrame, bucket_keys: Sequence[str], limit: int, weight: Column | None = None
) -> DataFrame:
    """Partition each bucket's pairwise comparisons into tiles of about ``limit`` rows per side.

    Every row, identified by ``node``, is paired with the rows of its bucket that have ``is_member``
    set. Each such ordered pair occurs in exactly one ``tile``, where the first row has ``is_probe``
    set and the second ``is_member``. Only rows in oversized buckets are replicated.
    """
    weight = lit(1) if weight is None else weight
    is_member = col("is_member")
    grid_sizes_df = df.groupBy(*bucket_keys).agg(
        ceil(F.sum(weight) / limit).alias("height"),
        ceil(F.sum(when(is_member, weight)) / limit).alias("width"),
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    grid_row = pmod(xxhash64("node"), height)
    grid_column = pmod(xxhash64("node"), width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_tiles = sequence(grid_column, height * width - 1, width)
    tile_ids = when(is_member, array_union(row_tiles, column_tiles)).otherwise(
        row_tiles
    )
    return (
        lookup_join(df, materialize(grid_sizes_df.where("height > 1")), bucket_keys)
        .withColumn("tile", explode(tile_ids))
        .withColumn("is_probe", floor(col("tile") / width) == grid_row)
        .withColumn("is_member", is_member & (col("tile") % width == grid_column))
        .drop("height", "width")
    )
