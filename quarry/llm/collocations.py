"""Word sequences that belong together, counted exactly by sampling first (Toivonen's method).

Phrases that are frequent in a sample of the documents are kept in a filter. One pass over all documents then counts,
exactly, every phrase whose two parts (without its last and without its first word) pass the filter: the sample's frequent
phrases and their negative border. A phrase of the border that proves frequent shows what the sample missed. It joins the
filter, and a further pass counts the phrases that only now have both parts. That pass also counts longer phrases around
those it has just begun to count, before knowing whether these are frequent, so one such pass closes the border.

These passes count hashes, of which most prove rare. A last one counts the texts of phrases whose hashes are frequent, so
equal hashes of different phrases do no harm. The filters are bitmaps of fixed size, so what tasks hold does not grow
with the corpus; a phrase that passes by chance is merely counted too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.tokens import SPACE, Counts, Slice, Words, gather, joined, mix, slices, word_hashes
from quarry.sources.tables import read_table

LONGEST = 4
#: Phrases that occur less often are no candidates.
LEAST = 30
#: The sample's share of the documents. A phrase is frequent in it from SAMPLE_LEAST occurrences on, about half of that share of LEAST.
SAMPLE_SHARE, SAMPLE_LEAST = 0.25, 4
#: A phrase is dropped if a longer one around it has so many hundredths of its occurrences.
PART_OF_LONGER = 80
TOP = 2000
FILTER_BITS = 27
#: A task hands on what it has counted when it holds so many different keys, or three quarters of so many texts.
HELD_KEYS, HELD_TEXTS = 1 << 19, 1 << 20

#: Counted keys travel in packs, one for each value of their highest bits.
PACK_BITS = 14

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def pieces(part: Slice) -> tuple[Words, np.ndarray]:
    """The words of a slice, which also end at punctuation and line ends, and the number of each word's piece."""
    cut = BREAK[part.data]
    gap = SPACE[part.data] | cut
    begins = np.zeros(len(gap) + 1, bool)
    begins[part.offsets] = True
    before, after = np.r_[True, gap[:-1]] | begins[:-1], np.r_[gap[1:], True] | begins[1:]
    starts = np.flatnonzero(before & ~gap)
    found = Words(starts, np.flatnonzero(after & ~gap) + 1, np.searchsorted(starts, part.offsets))
    return found, np.cumsum(cut | begins[:-1])[starts]


def phrase_hashes(part: Slice, found: Words, langs: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the phrases of 1, 2, ... words that begin at each word; ``langs`` has a hash for each text."""
    word = word_hashes(part, found)
    whole = mix(word + np.repeat(langs, np.diff(found.bounds)))
    while True:
        yield whole
        whole = mix(whole[:-1] * _NEXT + word[len(word) - len(whole) + 1:])


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    names = np.array([int.from_bytes(x.encode()[:64], "little") % (2**61 - 1) for x in coded.dictionary.to_pylist()], np.uint64)
    return mix(names + np.uint64(1))[coded.indices.to_numpy()]


class Found(NamedTuple):
    """Places in a slice of texts at which phrases of ``size`` words begin whose two parts pass a filter."""

    size: int
    hashes: np.ndarray
    places: np.ndarray
    new: np.ndarray


def _search(part: Slice, found: Words, piece: np.ndarray, langs: pa.Array, longest: int, known: np.ndarray,
            before: np.ndarray | None = None, unjudged: bool = False) -> Iterator[Found]:
    """All phrases within pieces whose parts pass ``known``; ``new`` ones did not have both parts in the filter ``before``.

    With ``unjudged``, phrases around new ones are found too, whether or not the new ones pass.
    """
    fits = was = np.ones(len(piece), bool)
    for n, hashes in enumerate(phrase_hashes(part, found, _lang_hashes(langs)), 1):
        if n > 1:
            inside = piece[:len(hashes)] == piece[n - 1:]
            fits, was = fits[:-1] & fits[1:] & inside, was[:-1] & was[1:] & inside
        places = np.flatnonzero(fits)
        new = ~was[places] if before is not None else np.ones(len(places), bool)
        yield Found(n, hashes, places, new)
        if n == longest or len(hashes) < 2:
            return
        passing = _passes(known, hashes[places])
        fits = np.zeros(len(hashes), bool)
        fits[places] = passing | new if unjudged else passing
        if before is not None:
            was = was & _passes(before, hashes)


def _count_hashes(batches: Iterator[pa.RecordBatch], known: np.ndarray, before: np.ndarray | None, sizes: range) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases of ``sizes`` words that are new since ``before``; the two lowest bits of a key are its words less one."""
    counts = Counts(HELD_KEYS)

    def rows() -> pa.RecordBatch:
        keys, n = counts.take()
        packs = (keys >> np.uint64(64 - PACK_BITS)).astype(np.int32)
        starts = np.flatnonzero(np.diff(packs, prepend=-1))
        cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
        columns = (pa.array([_planes(x[a:b]) for a, b in cuts], pa.binary()) for x in (keys, n.astype(np.uint32)))
        return pa.record_batch([pa.array(packs[starts]), *columns], names=["pack", "keys", "counts"])

    for batch in batches:
        for part in slices(batch["text"]):
            found, piece = pieces(part)
            langs = batch["lang"].slice(part.first, len(part.offsets) - 1)
            for x in _search(part, found, piece, langs, sizes.stop - 1, known, before, before is not None):
                if x.size in sizes:
                    counts.add(x.hashes[x.places[x.new]] & ~np.uint64(3) | np.uint64(x.size - 1))
            if len(counts.parts) == 1 and counts.full():
                yield rows()
    yield rows()


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: sorted keys and small counts shrink well in this order."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _frequent_keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up packs that come in order, and give the keys with at least ``least`` occurrences."""
    def added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys)
        first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        n = np.add.reduceat(n[order], first)
        return keys[order][first][n >= least], n[n >= least]

    current, held = None, []
    for batch in batches:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for pack, keys, counts in zip(batch["pack"].to_pylist(), batch["keys"], batch["counts"]):
            if pack != current and held:
                found.append(added(held))
                held = []
            current = pack
            held.append((_values(keys.as_buffer(), np.uint64), _values(counts.as_buffer(), np.uint32).astype(np.int64)))
        yield _key_rows(found)
    if held:
        yield _key_rows([added(held)])


def _key_rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, n = (np.concatenate(x) for x in zip(*found))
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _count_texts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of phrases that pass ``frequent``. The row of a language without a phrase has the number of all its words."""
    held: list[pa.RecordBatch] = []

    def merged() -> pa.Table:
        groups = pa.Table.from_batches(held, TEXT_COUNTS).group_by(["lang", "phrase", "words"], use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns(TEXT_COUNTS.names)

    for batch in batches:
        for part in slices(batch["text"]):
            found, piece = pieces(part)
            sizes = np.diff(found.bounds)
            langs = batch["lang"].slice(part.first, len(sizes))
            held.append(pa.record_batch([langs, pa.nulls(len(sizes), pa.string()), pa.array(np.zeros(len(sizes), np.int64)), pa.array(sizes)], TEXT_COUNTS))
            data, offsets = joined(part, found)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            for x in _search(part, found, piece, langs, LONGEST, frequent):
                places = x.places[_passes(frequent, x.hashes[x.places])]
                _, first, count = np.unique(x.hashes[places], return_index=True, return_counts=True)
                first = places[first]
                text, bounds = gather(data, offsets[first], offsets[first + x.size] - 1)
                phrases = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(text)).cast(pa.string())
                held.append(pa.record_batch([langs.take(pa.array(owner[first])), phrases, pa.array(np.full(len(first), x.size)), pa.array(count)], TEXT_COUNTS))
            if sum(map(len, held)) > HELD_TEXTS:
                held = merged().to_batches()
                if sum(map(len, held)) > HELD_TEXTS * 3 // 4:
                    yield from held
                    held = []
    yield from merged().to_batches()


def _counted_texts(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The partial counts of ``_count_texts``, which have a row for every task and phrase in it.

    Small files or splits give many tasks that all meet the same phrases. Two tasks for each core keep every core busy and
    add up what a task can hold, so the rows don't multiply with the number of splits.
    """
    few = docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(lambda it: _count_texts(it, frequent.value), "lang string, phrase string, words long, n long")


TEXT_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int64()), ("n", pa.int64())])


def _with_keys(keys: DataFrame, earlier: np.ndarray) -> np.ndarray:
    """The filter ``earlier`` with ``keys`` added: 2**FILTER_BITS bits, however many they are."""
    at = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = (keys.select(F.shiftright(at, 6).alias("place"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))").alias("bits"))
            .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = earlier.copy()
    bitmap[rows["place"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _missed(keys: DataFrame, known: Broadcast) -> DataFrame:
    """The ``keys`` of phrases that can be part of longer ones and don't pass the filter."""
    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            yield batch.filter(pa.array(~_passes(known.value, key) & (key & np.uint64(3) < LONGEST - 1)))

    return keys.mapInArrow(outside, "key long, n long")


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to four words with at least ``least`` occurrences, and how many they have.

    A phrase stays within a piece of a text (``lang, text``), between punctuation marks or line ends; overlapping occurrences
    all count. A-Z are lower-cased, words joined by one space. A null text has no words, a null lang counts as ``und``. The row
    of a language without a phrase has the number of all its words.
    """
    send = docs.sparkSession.sparkContext.broadcast
    read = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def frequent(rows: DataFrame, times: int, sizes: range, known: Broadcast, before: Broadcast | None = None) -> DataFrame:
        packs = rows.mapInArrow(lambda it: _count_hashes(it, known.value, before and before.value, sizes), "pack int, keys binary, counts binary")
        keys = packs.repartition("pack").sortWithinPartitions("pack").mapInArrow(lambda it: _frequent_keys(it, times), "key long, n long")
        return materialize(keys, "frequent-keys")

    sample = read.sample(SAMPLE_SHARE, seed=12)
    nothing = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known = send(nothing)
    for size in range(1, LONGEST):
        known = send(_with_keys(frequent(sample, max(1, SAMPLE_LEAST * least // LEAST), range(size, size + 1), known), known.value))
    sizes = range(1, LONGEST + 1)
    found = frequent(read, least, sizes, known)
    missed = materialize(_missed(found, known), "missed-keys")
    if not missed.isEmpty():
        found = found.unionByName(frequent(read, least, sizes, send(_with_keys(missed, known.value)), known))
    counts = _counted_texts(read, send(_with_keys(found, nothing)))
    return (counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.min("words").alias("words"), F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` best phrases of two to four words of each language (``lang, text``), by how often their parts occur together.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase; cut after some word, ``l`` and ``r`` count its two
    parts, and the score is 2,000,000 * a / (l + r), rounded down. The cut with the lowest score counts, the earliest of equal
    ones. ``n`` is the number of the language's words. A phrase is left out if a longer one around it has at least 80% of its
    occurrences. Equal scores are ordered by ``a``, the more frequent first, then by phrase. See ``frequent_phrases`` for odd input.
    """
    counts = materialize(frequent_phrases(docs, least), "phrase-counts")
    phrases = counts.filter("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("of"), "words", F.col("n").alias("a"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("of", start, length), " ")

    def counted(name: str) -> DataFrame:
        return counts.filter(F.col("words").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias(f"part_{name}"), F.col("n").alias(name))

    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)))
            .select("lang", "phrase", "a", "cut", part(1, F.col("cut").cast("int")).alias("part_l"),
                    part((F.col("cut") + 1).cast("int"), (F.col("words") - F.col("cut")).cast("int")).alias("part_r"))
            .join(counted("l"), ["lang", "part_l"]).join(counted("r"), ["lang", "part_r"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.score", "lowest.l", "lowest.r"))
    inner = F.expr("""flatten(transform(sequence(2, cast(words as int) - 1), size ->
                      transform(sequence(1, cast(words as int) - size + 1), start -> array_join(slice(of, start, size), ' '))))""")
    around = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    wide = F.lit(100).cast("decimal(3,0)") * F.col("around") >= F.lit(PART_OF_LONGER).cast("decimal(3,0)") * F.col("a")
    kept = scored.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(wide, F.lit(False)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", place).filter(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))
    sizes = counts.filter("phrase is null").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
