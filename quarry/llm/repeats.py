"""Remove passages that repeat across documents, by content-defined chunking.

Texts are cut between words where a gear rolling hash of the bytes before the cut has its top bits at 0.
Cuts hang on the last ``WINDOW`` bytes only, so text inserted before a passage moves its chunks but does
not change them. Chunks are compared by digest; the first holder of a chunk, by doc_id and position,
keeps it. Elsewhere, runs of such chunks are removed if they span a passage's worth of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.storage import materialize
from quarry.llm.tokens import Slice, Words, slices, span_hashes, words
from quarry.sources.tables import read_table

WINDOW = 16
CUT_BITS = 2
LEAST_WORDS = 4
MOST_WORDS = 64
PASSAGE_WORDS = 25
#: Documents that may lose text are told from others by so many bits.
MARK_BITS = 25

_GEAR = np.random.default_rng(16).integers(0, 2**63, 256, dtype=np.uint64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last ``WINDOW`` bytes' random values, each shifted by its distance."""
    h = _GEAR[data]
    reach = 1
    while reach < WINDOW:
        h[reach:] = h[reach:] + (h[:-reach] << np.uint64(reach))
        reach *= 2
    return h


def chunk_texts(part: Slice, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every chunk, and the chunks of each text as ``bounds`` of that list.

    Chunks have 4 to 64 words, the last one of a text possibly fewer.
    """
    begin = np.repeat(part.offsets[:-1], np.diff(found.bounds))
    inner = found.starts - begin >= WINDOW
    cut = np.zeros(len(inner), bool)
    cut[inner] = gear_hashes(part.data)[found.starts[inner] - 1] >> np.uint64(63 - CUT_BITS) & np.uint64(2**CUT_BITS - 1) == 0
    candidates = np.flatnonzero(cut).tolist()
    chunks, bounds, i = [], [0], 0
    for first, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        last = first
        if end > first:
            chunks.append(first)
        while i < len(candidates) and candidates[i] < end or end - last > MOST_WORDS:
            at = candidates[i] if i < len(candidates) and candidates[i] < end else end
            while at - last > MOST_WORDS:
                last += MOST_WORDS
                chunks.append(last)
            if at == end:
                break
            if at - last >= LEAST_WORDS:
                chunks.append(at)
                last = at
            i += 1
        bounds.append(len(chunks))
    return np.array(chunks, np.int64), np.array(bounds)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk's digest, document, place and words, and whether it occurs earlier in the same text."""
    for batch in batches:
        for part in slices(batch["text"]):
            found = words(part)
            chunks, bounds = chunk_texts(part, found)
            if len(chunks):
                size = np.diff(np.r_[chunks, len(found.starts)])
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                digest = span_hashes(part.data, found.starts[chunks], found.ends[chunks + size - 1])
                order = np.lexsort((digest, row))
                again = np.zeros(len(chunks), bool)
                again[order[1:]] = (np.diff(row[order]) == 0) & (digest[order[1:]] == digest[order[:-1]])
                yield pa.record_batch(
                    [pa.array(digest.view(np.int64)), batch["doc_id"].take(pa.array(part.first + row)),
                     pa.array(np.arange(len(chunks)) - bounds[row], pa.int32()), pa.array(size, pa.int32()), pa.array(again)],
                    names=["digest", "doc_id", "place", "words", "again"])


def find_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, runs``: the documents that lose passages, with the first chunk of each passage and the one after its last.

    Counting chunks shuffles little but their digests. Only digests that occur twice or more are then looked up for all
    chunks, so a chunk that very many documents share is counted within tasks first and never gathered in one.
    """
    chunks = docs.select("doc_id", "text").mapInArrow(_digests, "digest long, doc_id long, place int, words int, again boolean")
    shared = materialize(chunks.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.count("*").alias("copies"))
                         .filter("copies > 1").drop("copies"), "shared-chunks")
    later = (chunks.join(shared, "digest").filter("again OR holder < doc_id").repartition("doc_id")
             .groupBy("doc_id", "place").agg(F.max("words").alias("words")))
    # Neighbouring chunks have the same distance between their place and their number among the repeated ones.
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    return (later.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("place").alias("first"), (F.max("place") + 1).alias("end"), F.sum("words").alias("words"))
            .filter(F.col("words") >= passage_words)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs")))


def _split_by_marks(docs: DataFrame, ids: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id may be among ``ids``, and the others, which surely are not.

    Every id of ``ids`` sets one bit of a table that is small enough to broadcast, however many they are, so no text is
    shuffled to find out. ``name`` begins no column of ``docs``.
    """
    mark = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MARK_BITS)
    place, bit = F.shiftright(mark, 6), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), {64 - MARK_BITS}) & 63 as int))")
    marks = ids.groupBy(place.alias(f"{name}_place")).agg(F.bit_or(bit).alias(f"{name}_bits"))
    marked = docs.join(F.broadcast(marks), place == F.col(f"{name}_place"), "left")
    among = F.coalesce(F.col(f"{name}_bits").bitwiseAND(bit) != 0, F.lit(False))
    return tuple(marked.filter(rows).drop(f"{name}_place", f"{name}_bits") for rows in (among, ~among))


def remove_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with passages removed from ``text`` that an earlier document, or an earlier part, has too.

    Adds ``removed``: the byte ranges cut out of the UTF-8 text, as an array of ``start, end``. A run of
    repeated chunks goes if it has ``passage_words`` words or more; any passage of twice that holds one.
    Every document keeps its row: a copy is left with an empty text or a short rest. Null texts stay null.
    Rows that repeat a doc_id count as one document and are cleaned alike.
    """
    cuts = materialize(find_repeats(docs, passage_words), "repeated-passages")
    free = "runs"
    while any(c.lower().startswith(free) for c in docs.columns):
        free += "_"
    touched, whole = _split_by_marks(docs.drop("removed"), cuts.select("doc_id"), free)
    joined = touched.join(cuts.withColumnRenamed("runs", free), "doc_id", "left")
    names = joined.columns
    text_at = names.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at), [[] for _ in range(batch.num_rows)]
            cuts = batch.column(len(names) - 1)
            hit = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                texts = texts.to_pylist()
            for part in slices(batch.column(text_at).take(pa.array(hit))):
                found = words(part)
                chunks, bounds = chunk_texts(part, found)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    row = int(hit[part.first + i])
                    begin, end = int(part.offsets[i]), int(part.offsets[i + 1])
                    starts = np.r_[found.starts[chunks[a:b]], end] - begin
                    runs = [(int(starts[min(run["first"], b - a)]), int(starts[min(run["end"], b - a)])) for run in cuts[row].as_py()]
                    raw, kept = part.data[begin:end].tobytes(), [0, *(x for run in runs for x in run), end - begin]
                    if texts[row] is not None:
                        texts[row] = b"".join(raw[x:y] for x, y in zip(kept[::2], kept[1::2])).decode()
                        removed[row] = [{"start": x, "end": y} for x, y in runs]
            columns = list(batch.columns[:-1])
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type) if isinstance(texts, list) else texts
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[*names[:-1], "removed"])

    schema = StructType([*joined.schema.fields[:-1], *StructType.fromDDL("removed array<struct<start:long,end:long>>")])
    nothing = F.array().cast(schema["removed"].dataType).alias("removed")
    return joined.mapInArrow(cleaned, schema).unionByName(whole.withColumn("removed", nothing))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that repeat across them, and what was cut from each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs)
