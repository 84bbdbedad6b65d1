"""Reading embeddings: usable vectors, equal vectors, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector, key, check`` of the vectors that have a direction.

    Leaves out null ids and vectors that are null, zero, or hold null or
    non-finite components. Of rows that repeat an id one takes part, the same in
    every run: one of the length that most vectors have, if there is one. ``key`` and
    ``check`` are 128 bits of hash: equal vectors have equal ones.
    """
    sound = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = sound.where("id is not null and vector is not null").where(
        F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rare = F.size("vector") != (sizes["size"] if sizes else 0)
    single = sound.groupBy("id").agg(F.min(F.struct(rare.alias("rare"), "vector")).alias("first")).select("id", "first.vector")
    return single.select("id", "vector", F.xxhash64("vector").alias("key"), F.xxhash64("vector", F.lit(1)).alias("check"))


def by_length(vectors: DataFrame) -> list[tuple[int, DataFrame]]:
    """Each length that occurs in ``vector``, with its rows; only vectors of one length have a cosine."""
    length = F.size("vector")
    found = sorted(r["length"] for r in vectors.groupBy(length.alias("length")).count().collect())
    return [(n, vectors.where(length == n)) for n in found]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small ones."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
