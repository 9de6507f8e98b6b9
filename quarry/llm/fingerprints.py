"""Group texts whose SimHash fingerprints differ in a few bits, by tables of distances to reference fingerprints.

A fingerprint's row in the table holds its Hamming distances to fixed references. By the triangle inequality two
fingerprints at most ``bits`` apart differ by at most ``bits`` in every coordinate, so a pair with a larger
difference anywhere is discarded, and only survivors are compared with each other.

The table is never searched for all pairs. Fingerprints of 64 bits are cut into six blocks; two that differ in at most
four bits agree in two blocks at least, so it is enough to compare those that share such a pair of blocks. Equal
fingerprints are taken together first. Large buckets are split into parts that meet two by two, and each comparison puts
out only the links that join fingerprints not yet joined there, so nothing grows with the number of linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import connected
from quarry.llm.storage import materialize
from quarry.llm.tokens import joined, slices, words
from quarry.sources.tables import read_table

SHINGLE_WORDS, SEED = 4, 42
#: Fingerprints with at most so many differing bits are linked.
MOST_BITS = 4
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Members of a bucket that meet in one group; a larger bucket is split.
PART = 4096
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def simhash(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """``first row, fingerprints``: a bit is 1 if it is set in over half of a text's shingle hashes.

    Repeated shingles count as often as they occur. A text of fewer words has its whole sequence as the only
    shingle; one without words has fingerprint zero.
    """
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for part in slices(column):
        found = words(part)
        data, offsets = joined(part, found)
        count = np.diff(found.bounds)
        shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
        bounds = np.r_[0, np.cumsum(shingles)]
        first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], shingles)
        last = first + np.repeat(np.minimum(count, shingle_words), shingles)
        text = data.tobytes()
        hashes = np.fromiter((digest(text[a:b]) for a, b in zip(offsets[first].tolist(), (offsets[last] - 1).tolist())),
                             np.uint64, len(first))
        prints = np.zeros(len(count), np.uint64)
        full = shingles > 0
        if full.any():
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.int64)
            prints[full] = np.packbits(2 * ones > shingles[full][:, None], axis=1).reshape(-1).view(">u8").astype(np.uint64)
        yield part.first, prints


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, prints in simhash(batch["text"]):
            yield pa.record_batch([batch["doc_id"].slice(first, len(prints)), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def near_pairs(bucket: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints within equal values of the sorted ``bucket``: enough links to join all that belong together."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    group = np.arange(len(prints))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, len(prints)):
        same = bucket[step:] == bucket[:-step]
        if not same.any():
            break
        a = np.flatnonzero(same & (group[step:] != group[:-step]))
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= bits]
        if len(a):
            left.append(a)
            right.append(a + step)
            ends = np.sort(np.stack([group[a], group[a + step]]), axis=0)
            to = np.arange(len(prints))
            np.minimum.at(to, ends[1], ends[0])
            while (to[to] != to).any():
                to = to[to]
            group = to[group]
    return np.concatenate(left), np.concatenate(right)


def _linked(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows ``bucket, fingerprint, node`` that come sorted by bucket."""
    def links(rows: np.ndarray) -> pa.RecordBatch:
        bucket, prints, node = rows
        a, b = near_pairs(bucket, np.ascontiguousarray(prints).view(np.uint64), bits)
        return pa.record_batch([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([batch[c].to_numpy() for c in ("bucket", "fingerprint", "node")])], axis=1)
        whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
        yield links(held[:, :whole])
        held = held[:, whole:]
    yield links(held)


def link_fingerprints(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``prints`` (``doc_id, fingerprint`` as a long).

    Fingerprints with at most ``bits`` (4 or fewer) differing bits are linked; a component's id is its smallest doc_id.
    """
    if not 0 <= bits <= len(BLOCKS) - 2:
        raise ValueError(f"bits must be 0 to {len(BLOCKS) - 2}, as fingerprints further apart may share no two blocks: {bits}")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    ends = np.cumsum(BLOCKS)
    masks = [((1 << BLOCKS[i]) - 1) << int(ends[i] - BLOCKS[i]) for i in range(len(BLOCKS))]
    shared = F.array(*(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(masks[i] | masks[j]).view(np.int64)))))
                       for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))))
    members = classes.select("fingerprint", "node", F.explode(shared).alias("bucket"))
    large = members.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias("parts")).filter("parts > 1")
    # A member of part p goes to the groups of p with every other part.
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("other")
    split = (members.join(large, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("bucket", F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))).select(members.columns))
    meeting = members.join(large, "bucket", "left_anti").select(members.columns).unionByName(split)
    links = (meeting.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda it: _linked(it, bits), "a long, b long"))
    groups = connected(links).select(F.col("node"), F.col("component").alias("component_id"))
    named = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document (``doc_id, text``).

    Words are compared without regard to the case of A-Z. Null texts and texts without words have fingerprint zero
    and are linked like any other. Rows that repeat a doc_id each have a row of their own.
    """
    prints = docs.select("doc_id", "text").mapInArrow(_fingerprinted, "doc_id long, fingerprint long")
    return link_fingerprints(materialize(prints, "document-fingerprints"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, as 16 hexadecimal digits, and the groups of those that nearly agree."""
    groups = group_by_fingerprint(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
