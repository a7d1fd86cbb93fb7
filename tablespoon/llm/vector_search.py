"""Exact top-k search by inner product over vector approximations.

Each block of work gets its candidates' exact integer vectors and rounds them to coarse cells
there. The cells bound every score from above. Exact scores are then computed in the order of
those bounds, until the k-th best is above every bound that is left. The result is therefore
exact, however coarse the cells. The bounds save exact scores, not reading.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one
group of work, so neither side has to fit in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablespoon.llm.stored import stored

_BLOCK = 1024
_CELL = 4


def integer_vector(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or any component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best_scores(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of each query's ``k`` best candidates, its own id left out.

    Ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Middle of each component's cell; the component is at most half a cell away.
    middle = np.floor_divide(vectors, _CELL) * _CELL + (_CELL - 1) / 2
    bounds = queries.astype(np.float64) @ middle.T
    bounds += np.abs(queries).sum(axis=1, keepdims=True) * ((_CELL - 1) / 2)
    bounds += np.abs(bounds) * 1e-9
    bounds[query_ids[:, None] == ids[None, :]] = -np.inf
    out = []
    open_rows, read = np.arange(len(queries)), 4 * k
    while len(open_rows):
        read = min(read, len(ids))
        mine = bounds[open_rows]
        nearest = np.argpartition(-mine, read - 1, axis=1)
        left = np.take_along_axis(mine, nearest[:, read:], axis=1).max(axis=1, initial=-np.inf)
        nearest = np.sort(nearest[:, :read], axis=1)
        scores = np.empty(nearest.shape, dtype=np.int64)
        for i, row in enumerate(open_rows):
            scores[i] = vectors[nearest[i]] @ queries[row]
        own = np.isneginf(np.take_along_axis(mine, nearest, axis=1))
        ranked = np.argsort(np.where(own, np.inf, -scores.astype(np.float64)), axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, ranked, axis=1)
        shut = np.take_along_axis(own, ranked, axis=1)
        certain = (read == len(ids)) | ((top[:, -1] > left) & ~shut[:, -1])
        for i in np.flatnonzero(certain):
            keep = ~shut[i]
            found = ids[nearest[i, ranked[i, keep]]]
            out.append((np.full(len(found), open_rows[i]), found, top[i, keep]))
        open_rows, read = open_rows[~certain], read * 4
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*out))


def _search_blocks(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False)
        ids = table["vec_id"].to_numpy()
        width = table["width"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = (np.zeros(0, np.int64),) * 3
        if asks.any() and not asks.all() and width:
            found = best_scores(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        marks = table["mark"].to_numpy()[asks]
        return pa.table(
            {
                "query_id": pa.array(ids[asks][found[0]], pa.int64()),
                "mark": pa.array(marks[found[0]], pa.int64()),
                "vec_id": pa.array(found[1], pa.int64()),
                "score": pa.array(found[2], pa.int64()),
            }
        )

    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows where either is
    null take no part. Rows for which ``is_query`` holds are the queries; every row is a
    candidate, except for a query with its own id. Ties go to the smaller ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows if
    there are fewer candidates.

    Equal rows count once. Rows that share an id but not the vector are ranked apart. Only
    vectors of the same length are compared. Scores must stay below 2^53.
    """
    mark = F.xxhash64("vec_id", "vector")
    rows = stored(
        vectors.where("vec_id is not null and vector is not null")
        .select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("asks"), mark.alias("mark"))
        .distinct(),
        "vectors",
    )
    sizes = rows.select(F.count("*"), F.count_if("asks")).first()
    columns, lines = (max(1, -(-n // _BLOCK)) for n in sizes)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.withColumns(
        {"asks": F.lit(False), "column": F.pmod("mark", F.lit(columns)).cast("int"), "line": every(lines)}
    )
    queries = rows.where("asks").withColumns(
        {"line": F.pmod("mark", F.lit(lines)).cast("int"), "column": every(columns)}
    )
    found = (
        candidates.unionByName(queries)
        .groupBy("width", "line", "column")
        .applyInArrow(_search_blocks(k), "query_id long, mark long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
