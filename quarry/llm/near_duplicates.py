"""Group documents whose word-pair sets overlap, by MinHash bands and odd sketches.

Documents with equal sets are taken together first. The others meet in buckets of equal MinHash bands. An
odd sketch folds a document's MinHash samples into a bitmap by parity; the bits in which two sketches
differ tell how many samples differ, most precisely for very similar sets. Pairs that pass are checked on
their full sets.

A bucket is not expanded into all its pairs. Its members are first compared with its most central one, the
document that shares most buckets with others; copies with few changes are the most central, and most other
copies link to them. Where a bucket still holds several groups, the members outside its largest group are
compared with all members of other groups. Blocks of bounded size meet for this, first with sketches only, then
with the texts of those that have a similar sketch somewhere; only links that join two groups come out. So no link
between members of a bucket depends on how central they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.tokens import gather, mix, slices, word_hashes, words
from quarry.sources.tables import read_table

BANDS, ROWS = 24, 4
#: MinHash samples folded into each sketch; the first BANDS * ROWS of them also form the bands.
SAMPLES = 512
SKETCH_WORDS = 16
#: Sets with a similarity of 0.8 differ in 168 bits on average; 5 standard deviations more are let through.
MOST_BITS = 233
PERCENT = 80
#: Shingles that a block of a bucket's members holds on average.
BLOCK_SHINGLES = 1 << 20

_FACTORS = np.random.default_rng(80).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, hashes, bounds``: the distinct shingles of each text of a slice.

    A text of fewer words than a shingle has its whole sequence as the only one; without words, none.
    """
    for part in slices(column):
        found = words(part)
        hashes = word_hashes(part, found)
        count = np.diff(found.bounds)
        rows = len(count)
        length = np.minimum(count, shingle_words)
        shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
        owner = np.repeat(np.arange(rows), shingles)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + np.repeat(found.bounds[:-1], shingles)
        out = np.zeros(len(owner), np.uint64)
        for i in range(shingle_words):
            inside = i < length[owner]
            out[inside] = out[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[inside] + i] + np.uint64(1)
        out = mix(out)
        bits = np.uint64(max(rows - 1, 1).bit_length())
        order = np.argsort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (out >> bits))
        out, owner = out[order], owner[order]
        new = np.ones(len(out), bool)
        new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
        yield part.first, out[new], np.searchsorted(owner[new], np.arange(rows + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and odd sketches of non-empty sets."""
    starts = bounds[:-1]
    least = np.column_stack([np.minimum.reduceat(sets * f, starts) for f in _FACTORS])
    number = np.arange(SAMPLES, dtype=np.uint64)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(ROWS):
        bands = mix(bands + least[:, i:BANDS * ROWS:ROWS] + number[None, :BANDS])
    bit = mix(least + number) >> np.uint64(54)
    sketch = np.zeros((len(starts), SKETCH_WORDS), np.uint64)
    row = np.broadcast_to(np.arange(len(starts))[:, None], bit.shape)
    np.bitwise_xor.at(sketch, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return bands, sketch


def _signed(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets, bounds in shingle_sets(batch["text"], shingle_words):
            count = np.diff(bounds)
            full = count > 0
            digest, bands, sketch = np.zeros(len(count), np.uint64), np.zeros((len(count), BANDS), np.uint64), np.zeros((len(count), SKETCH_WORDS), np.uint64)
            if full.any():
                starts = bounds[:-1][full]
                digest[full] = np.add.reduceat(mix(sets + np.uint64(7)), starts)
                bands[full], sketch[full] = signatures(sets, np.r_[starts, len(sets)])
            yield pa.record_batch(
                [batch["doc_id"].slice(first, len(count)), pa.array(count), pa.array(digest.view(np.int64)),
                 *(pa.FixedSizeListArray.from_arrays(pa.array(x.ravel().view(np.int64)), x.shape[1]).cast(pa.list_(pa.int64()))
                   for x in (bands, sketch))], names=["doc_id", "n_shingles", "digest", "bands", "sketch"])


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: link the larger neighbours of each node to its smallest,
    then the smaller ones and the node itself.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text_a", "text_b"):
                coded = batch[name].dictionary_encode()
                sets = [s[x:y] for _, s, bounds in shingle_sets(coded.dictionary, shingle_words) for x, y in zip(bounds[:-1], bounds[1:])]
                sides.append((sets, coded.indices.to_numpy()))
            (left, i), (right, j) = sides
            keep = []
            for a, b in zip(i.tolist(), j.tolist()):
                shared = len(np.intersect1d(left[a], right[b], assume_unique=True))
                keep.append(100 * shared >= percent * (len(left[a]) + len(right[b]) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, width)


def _similar_rows(cell: pa.Table, component: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each asking row of two blocks that met, and the rows of other components whose sketches are similar to its own.

    Every pair comes once: in the first bucket that it shares, and from the larger doc_id if both ask. Changes that the
    caller makes to ``component`` count from the next row on.
    """
    bucket = np.int64(cell["bucket"][0].as_py()).astype(np.uint64)
    doc, n, asks, outside = (cell[c].to_numpy() for c in ("doc_id", "n_shingles", "asks", "outside"))
    bands, sketch = _matrix(cell["bands"], BANDS), _matrix(cell["sketch"], SKETCH_WORDS)
    others = np.flatnonzero(~asks)
    for x in np.flatnonzero(asks).tolist():
        y = others[(component[others] != component[x]) & (~outside[others] | (doc[others] < doc[x]))]
        y = y[np.minimum(n[y], n[x]) * 100 >= np.maximum(n[y], n[x]) * percent]
        y = y[np.bitwise_count(sketch[y] ^ sketch[x]).sum(axis=1) <= MOST_BITS]
        y = y[bands[x][(bands[y] == bands[x]).argmax(axis=1)] == bucket]
        if len(y):
            yield x, y


def _promising(cell: pa.Table, percent: int) -> pa.Table:
    """The rows of two blocks that have a similar sketch in the other one."""
    keep = np.zeros(len(cell), bool)
    for x, y in _similar_rows(cell, cell["component"].to_numpy(), percent):
        keep[x] = keep[y] = True
    return cell.filter(pa.array(keep))


def _joining_links(cell: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Links between the full sets of two blocks, as many as it takes to join the components that they connect."""
    parts = [(s, np.diff(bounds)) for _, s, bounds in shingle_sets(cell["text"].combine_chunks(), shingle_words)]
    codes = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)[1]
    size = np.concatenate([n for _, n in parts])
    ends = np.cumsum(size)
    starts = ends - size
    doc, component = cell["doc_id"].to_numpy(), cell["component"].to_numpy().copy()
    own = np.zeros(len(codes), bool)
    links = []
    for x, y in _similar_rows(cell, component, percent):
        mine = codes[starts[x]:ends[x]]
        own[mine] = True
        theirs, at = gather(codes, starts[y], ends[y])
        shared = np.add.reduceat(own[theirs], at[:-1], dtype=np.int64)
        own[mine] = False
        y = y[100 * shared >= percent * (size[x] + size[y] - shared)]
        joined, first = np.unique(component[y], return_index=True)
        links += [(doc[x], doc[i]) for i in y[first]]
        component[np.isin(component, joined)] = component[x]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links_between_groups(members: DataFrame, groups: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (``a, b``) that join different ``groups`` (``node, component``) among the ``members`` (``bucket, doc_id``) of a bucket."""
    placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .join(classes.select("doc_id", "n_shingles"), "doc_id"))
    parts = placed.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("held"))
    blocks = (parts.groupBy("bucket").agg(F.max(F.struct("held", "component")).alias("most"), F.sum("held").alias("held"), F.count("*").alias("groups"))
              .filter("groups > 1")
              .select("bucket", F.col("most.component").alias("main"), F.ceil(F.col("held") / BLOCK_SHINGLES).alias("blocks"),
                      F.ceil((F.col("held") - F.col("most.held")) / BLOCK_SHINGLES).alias("asking_blocks")))
    mixed = (placed.join(blocks, "bucket").withColumn("outside", F.col("component") != F.col("main"))
             .join(classes.select("doc_id", "bands", "sketch"), "doc_id"))

    def dealt(rows: DataFrame, asks: bool, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (rows.withColumn("asks", F.lit(asks)).withColumn(own, F.pmod(F.xxhash64("doc_id"), own_blocks))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))))

    columns = ["bucket", "asking", "asked", "asks", "outside", "doc_id", "component", "n_shingles", "bands", "sketch"]
    cells = (dealt(mixed.filter("outside"), True, "asking", "asking_blocks", "asked", "blocks").select(columns)
             .unionByName(dealt(mixed, False, "asked", "blocks", "asking", "asking_blocks").select(columns)))
    promising = materialize(cells.groupBy("bucket", "asking", "asked").applyInArrow(lambda cell: _promising(cell, percent), cells.schema), "similar-sketches")
    return (promising.join(texts, "doc_id").groupBy("bucket", "asking", "asked")
            .applyInArrow(lambda cell: _joining_links(cell, shingle_words, percent), "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (``doc_id, text``).

    Documents are linked if their sets share at least ``percent`` hundredths of their union; a component's id
    is its smallest doc_id. Words are compared without regard to the case of A-Z. Null texts and texts
    without words are linked with nothing. Rows that repeat a doc_id each have a row, in one component.
    Bands and sketches are made for sets that share at least ``PERCENT`` hundredths; a lower ``percent`` raises an error.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be at least {PERCENT}, as less similar sets would be missed: {percent}")
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        lambda it: _signed(it, shingle_words), "doc_id long, n_shingles long, digest long, bands array<long>, sketch array<long>"),
        "signatures")
    classes = materialize(signed.filter("n_shingles > 0").groupBy("digest", "n_shingles")
                          .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("of")).select("digest", "n_shingles", "of.*"), "set-classes")
    members = classes.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = members.join(sizes, "bucket")
    central = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = materialize(members.drop("size").join(central, "doc_id"), "buckets")
    leaders = members.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "doc_id"))["doc_id"].alias("leader"))

    def sketched(side: str) -> DataFrame:
        return classes.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))

    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    alike = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (apart <= MOST_BITS)
    pairs = (members.join(leaders, "bucket").filter("doc_id <> leader")
             .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct())
    pairs = materialize(pairs.join(sketched("a"), "a").join(sketched("b"), "b").filter(alike).select("a", "b"), "checked-pairs")
    texts = materialize(docs.select("doc_id", "text")
                        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]), "similar-texts")
    groups = connected(_confirmed(pairs, texts, shingle_words, percent))
    found = materialize(_links_between_groups(members.select("bucket", "doc_id"), groups, classes, texts, shingle_words, percent), "confirmed-links")
    if not found.isEmpty():
        groups = connected(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))

    smallest = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    alone = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (signed.filter("n_shingles > 0").join(smallest, ["digest", "n_shingles"])
            .select("doc_id", "n_shingles", "component_id").unionByName(alone))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all ``documents`` by their word pairs; one document of each is kept."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
