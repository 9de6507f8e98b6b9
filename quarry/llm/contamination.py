"""Find benchmark items in documents, word edits included.

An item of ``n`` words is found where ``n`` words or so of a document are within an edit distance of a fifth
of ``n``. The steps:

1. Of an item cut into one more piece than the edits allowed, one piece is in the document unchanged.
   Windows of the item's size are laid where the first three words of a piece occur.
2. The CGK random walk embeds window and item: at each step it writes the current word and moves on or
   stays by a random bit of step and word. Few edits become few differences at equal places.
3. Bit-sampling LSH keeps windows that agree with the item in all of a few sampled places, in any of
   ``REPEATS`` independent rounds.
4. The edit distance to the item decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import hash_words, mix, slices, word_hashes, words
from quarry.sources.tables import read_table

EDIT_SHARE = 0.2
SEED_WORDS = 3
REPEATS = 24
SAMPLED = 2
ITEM_BYTES = 32 << 20
FILTER_BITS = 20


class Items(NamedTuple):
    """Word hashes of each item, and the seeds: sorted hashes with their item and place in it."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def seed_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each ``SEED_WORDS`` words in a row."""
    n = max(0, len(hashes) - SEED_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


def edits_allowed(n: int) -> int:
    """A fifth of the words, but so few that each piece of the item has ``SEED_WORDS`` words."""
    return max(0, min(int(EDIT_SHARE * n), n // SEED_WORDS - 1))


def prepare_items(rows: list[tuple[int, str]]) -> Items:
    """Index the items; those of fewer than ``SEED_WORDS`` words are left out."""
    ids, texts, found = [], [], []
    for item_id, text in rows:
        hashes = hash_words(text or "")
        if len(hashes) < SEED_WORDS:
            continue
        pieces = edits_allowed(len(hashes)) + 1
        place = np.arange(pieces) * len(hashes) // pieces
        found.append(np.rec.fromarrays([seed_hashes(hashes)[place], np.full(pieces, len(ids)), place], names="seed,item,place"))
        ids.append(item_id)
        texts.append(hashes)
    seeds = np.concatenate(found) if found else np.rec.fromarrays([np.zeros(0, np.uint64), *np.zeros((2, 0), int)], names="seed,item,place")
    seeds = seeds[np.argsort(seeds["seed"], kind="stable")]
    quick = np.zeros(1 << FILTER_BITS, bool)
    quick[seeds["seed"] >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, texts, np.ascontiguousarray(seeds["seed"]), seeds["item"], seeds["place"], quick)


def random_walk(text: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """The CGK embedding of a word sequence; 0 stands for the places after its end."""
    bits = mix(text[None] ^ mix(np.arange(steps, dtype=np.uint64) + np.uint64(seed << 32))[:, None]) & np.uint64(1)
    out, at = np.zeros(steps, np.uint64), 0
    for i in range(steps):
        if at == len(text):
            break
        out[i] = text[at]
        at += int(bits[i, at])
    return out


def similar(window: np.ndarray, item: np.ndarray) -> bool:
    """Whether the embeddings agree in all sampled places in one of the rounds."""
    steps = 3 * len(item)
    for seed in range(REPEATS):
        sampled = np.random.default_rng(seed).integers(0, 2 * len(item), SAMPLED)
        if (random_walk(window, steps, seed)[sampled] == random_walk(item, steps, seed)[sampled]).all():
            return True
    return False


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any stretch of ``text``, and where that stretch ends."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        new = np.r_[i + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word))]
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def find_items(items: Items, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``text, item, first word, edits`` of the best match of each item in each text."""
    seeds = seed_hashes(hashes)
    at = np.flatnonzero(items.filter[seeds >> np.uint64(64 - FILTER_BITS)])
    low, high = np.searchsorted(items.seeds, seeds[at], "left"), np.searchsorted(items.seeds, seeds[at], "right")
    count = high - low
    at = np.repeat(at, count)
    entry = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    text = np.searchsorted(bounds, at, "right") - 1
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for t, item, start in sorted({*zip(text.tolist(), items.item[entry].tolist(), (at - items.place[entry]).tolist())}):
        wanted = items.words[item]
        limit = edits_allowed(len(wanted))
        edits = best.get((t, item), (limit + 1, 0))[0]
        if not edits:
            continue
        first, end = int(bounds[t]), int(bounds[t + 1])
        window = hashes[max(first, start):min(end, start + len(wanted))]
        if np.array_equal(window, wanted):
            best[t, item] = (0, start - first)
        elif similar(window, wanted):
            around = max(first, start - limit)
            distance, stop = edit_distance(wanted, hashes[around:min(end, start + len(wanted) + limit)])
            if distance < edits:
                best[t, item] = (distance, max(0, around + stop - len(wanted) - first))
    return [(t, item, first, edits) for (t, item), (edits, first) in best.items()]


def _item_parts(items: DataFrame) -> list[Items]:
    """The items in parts of about ``ITEM_BYTES`` of text, each small enough to send to every task."""
    items = items.select("item_id", "text").filter("text IS NOT NULL")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    return [prepare_items([tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == i).collect()])
            for i in range(parts)]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, edits`` for each item (``item_id, text``) in each document.

    Words are compared without regard to the case of A-Z. The best place is given, of equally good ones the
    first found. Null and empty texts match nothing, items of one or two words are not looked for, and equal
    items are each reported. Rows that repeat a doc_id are searched one by one.
    """
    def search(known: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch["text"]):
                    spans = words(part)
                    hits = find_items(shared.value, word_hashes(part, spans), spans.bounds)
                    if hits:
                        text, item, first, edits = zip(*hits)
                        yield pa.record_batch(
                            [batch["doc_id"].take(pa.array(np.array(text) + part.first)),
                             pa.array([shared.value.ids[i] for i in item], pa.int64()), pa.array(first, pa.int64()),
                             pa.array(edits, pa.int32())], names=["doc_id", "item_id", "first_word", "edits"])

        return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, item_id long, first_word long, edits int")

    return reduce(DataFrame.unionByName, map(search, _item_parts(items)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item; without a shuffle, as each task drops its own rows."""
    text_at = docs.columns.index("text")

    def without(known: Items, rest: DataFrame) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for part in slices(batch.column(text_at)):
                    spans = words(part)
                    keep[[part.first + hit[0] for hit in find_items(shared.value, word_hashes(part, spans), spans.bounds)]] = False
                yield batch.filter(pa.array(keep))

        return rest.mapInArrow(clean, docs.schema)

    return reduce(lambda rest, known: without(known, rest), _item_parts(items), docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``benchmark`` items are in which ``documents``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
