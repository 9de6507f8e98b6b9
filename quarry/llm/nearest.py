"""Exact top-k inner-product search over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Sorted by that key, vectors are
packed into shelves; each shelf is a run of annuli around one pivot. For a query ``q`` and an annulus
whose radii all differ from ``|q - pivot|`` by at least ``gap``, the triangle inequality gives
``|q - x| >= gap``, so the inner product is at most ``(|q|^2 + max|x|^2 - gap^2) / 2``. A query visits
annuli outwards from its own radius and stops once that bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.sources.tables import read_table

PIVOTS = 64
SAMPLE = 4096
# A shelf is one row of the index: short enough that readers and Arrow hold many of them at once.
SHELF = 512
ANNULUS = 256
QUERY_BLOCK = 256
SHELVES_PER_SLOT = 16


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first traversal: each pivot is the sample vector farthest from those chosen before."""
    chosen, gap = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, padded with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _keyed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the nearest pivot and the distance to it, and pack the components."""
    for batch in batches:
        x = _matrix(batch["components"], pivots.shape[1])
        square = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
        home = square.argmin(1)
        away = np.sqrt(((x - pivots[home]) ** 2).sum(1))
        yield pa.record_batch([pa.array(home, pa.int32()), pa.array(away), batch["id"],
                               pa.array([r.tobytes() for r in x], pa.binary())],
                              names=["pivot", "distance", "id", "packed"])


def _shelved(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows of one pivot into shelves of up to ``size`` vectors."""
    def shelf(pivot, rows):
        away, ids, packed = (np.concatenate([r[i] for r in rows]) for i in range(3))
        return pa.record_batch([pa.array([pivot], pa.int32()), pa.array([away.tobytes()], pa.binary()),
                                pa.array([ids.tobytes()], pa.binary()), pa.array([b"".join(packed)], pa.binary())],
                               names=["pivot", "distances", "ids", "vectors"])

    held, count, at = [], 0, None
    for batch in batches:
        pivot = batch["pivot"].to_numpy()
        columns = [batch["distance"].to_numpy(), batch["id"].to_numpy(), np.array(batch["packed"].to_pylist(), object)]
        row = 0
        while row < len(pivot):
            if held and (pivot[row] != at or count == size):
                yield shelf(at, held)
                held, count = [], 0
            at = pivot[row]
            end = min(int(np.searchsorted(pivot, at, "right")), row + size - count)
            held.append([c[row:end] for c in columns])
            count += end - row
            row = end
    if held:
        yield shelf(at, held)


def _bounded(batches: Iterator[pa.RecordBatch], width: int, sample: np.ndarray, sample_ids: np.ndarray,
             k: int) -> Iterator[pa.RecordBatch]:
    """Add to each block of queries their k-th best scores within the sample, where every search begins."""
    for batch in batches:
        floors = []
        for row in batch.select(["ids", "vectors"]).to_pylist():
            qid, q = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, width)
            known = np.where(qid[:, None] == sample_ids, -np.inf, q @ sample.T)
            best = np.partition(known, -k, 1)[:, -k] if known.shape[1] >= k else np.full(len(q), -np.inf)
            floors.append(best.tobytes())
        yield pa.record_batch([batch["ids"], batch["vectors"], pa.array(floors, pa.binary())],
                              names=["query_ids", "query_vectors", "floors"])


def _search(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Compare each block of queries with one shelf, annulus by annulus from the queries outwards.

    Shelves that follow each other with the same block start from the scores found so far.
    """
    width = pivots.shape[1]
    block = best = None
    for batch in batches:
        for row in batch.to_pylist():
            qid = np.frombuffer(row["query_ids"], np.int64)
            q = np.frombuffer(row["query_vectors"]).reshape(-1, width)
            if row["query_ids"] != block:
                block, best = row["query_ids"], np.frombuffer(row["floors"]).copy()
            ids = np.frombuffer(row["ids"], np.int64)
            x = np.frombuffer(row["vectors"]).reshape(-1, width)
            radius = np.frombuffer(row["distances"])
            edges = np.arange(0, len(x), ANNULUS)
            low, high = radius[edges], radius[np.minimum(edges + ANNULUS, len(x)) - 1]
            largest = np.maximum.reduceat((x * x).sum(1), edges)
            own = np.sqrt(((q - pivots[row["pivot"]]) ** 2).sum(1))[:, None]
            gap = np.maximum(0, np.maximum(own - high, low - own))
            norm = (q * q).sum(1)[:, None]
            bound = (norm + largest - gap**2) / 2 + 1e-9 * (norm + largest) + 1e-6
            hits = []
            for a in np.argsort(gap.min(0), kind="stable"):
                active = np.flatnonzero(bound[:, a] >= best)
                if not len(active):
                    continue
                part = slice(edges[a], edges[a] + ANNULUS)
                score = q[active] @ x[part].T
                near = (score >= best[active, None]).any(1)
                if not near.any():
                    continue
                active = active[near]
                score = np.where(qid[active, None] == ids[part], -np.inf, score[near])
                if score.shape[1] >= k:
                    best[active] = np.maximum(best[active], np.partition(score, -k, 1)[:, -k])
                i, j = np.nonzero((score >= best[active, None]) & (score > -np.inf))
                hits.append((active[i], ids[part][j], score[i, j]))
            if not hits:
                continue
            who, found, score = (np.concatenate(h) for h in zip(*hits))
            order = np.lexsort((found, -score, who))
            who, found, score = who[order], found[order], score[order]
            keep = np.arange(len(who)) - np.searchsorted(who, who) < k
            yield pa.record_batch([pa.array(qid[who[keep]]), pa.array(found[keep]),
                                   pa.array(score[keep].astype(np.int64))], names=["query_id", "id", "score"])


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = PIVOTS,
                sample_rows: int = SAMPLE) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors.

    ``vectors`` has ``id`` (long, not repeated) and ``components`` (array of whole numbers as double);
    ``is_query`` is a SQL condition on ``id``. Returns ``query_id, rank, id, score``, ties to the
    smaller id. Null vectors and vectors with a null or non-finite component take no part; a shorter
    vector counts as padded with zeros. A table with fewer than ``k`` other vectors gives them all.
    Scores are exact below 2^53. Pivots and a first bound for each query's k-th score come from
    ``sample_rows`` vectors; the index holds every vector.
    """
    spark = vectors.sparkSession
    valid = vectors.select("id", "components").filter(
        "components IS NOT NULL AND forall(components, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))")
    width = max(1, valid.agg(F.max(F.size("components"))).first()[0] or 1)
    drawn = valid.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    sample_ids = np.array([r.id for r in drawn], np.int64)
    sample = np.zeros((len(drawn), width))
    for i, r in enumerate(drawn):
        sample[i, :len(r.components)] = r.components
    centres = choose_pivots(sample, pivots) if len(sample) else np.zeros((1, width))

    keyed = valid.mapInArrow(lambda it: _keyed(it, centres), "pivot int, distance double, id long, packed binary")
    packed = "pivot int, distances binary, ids binary, vectors binary"

    def shelves(rows: DataFrame, size: int) -> DataFrame:
        spread = rows.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
        return spread.mapInArrow(lambda it: _shelved(it, size), packed)

    index = materialize(shelves(keyed, SHELF), "pivot-index")
    # Every slot holds a few shelves and meets all queries in a task of its own: the work of a task lies in the
    # comparisons, so tasks must not be merged by the size of what they read.
    slots = max(1, -(-index.count() // SHELVES_PER_SLOT))
    blocks = shelves(keyed.filter(is_query), QUERY_BLOCK).mapInArrow(
        lambda it: _bounded(it, width, sample, sample_ids, k), "query_ids binary, query_vectors binary, floors binary")
    asked = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).repartition(slots, "slot")
    held = index.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int")).repartition(slots, "slot")
    pairs = asked.join(held.hint("merge"), "slot").drop("slot")
    hits = pairs.mapInArrow(lambda it: _search(it, centres, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` rows of every 50th vector, by inner product of 1/256 steps."""
    table = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda c: F.when(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")),
                                                  F.floor(c.cast("double") * 256).cast("double"))).alias("components"))
    return exact_top_k(table, "id % 50 = 0").select("query_id", "rank", F.col("id").alias("vec_id"), "score")
