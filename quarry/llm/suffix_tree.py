"""Language-model scores from a probabilistic suffix tree over characters.

A text is its lower-cased words, each followed by a space, and one end mark. The tree holds
contexts of up to ``DEPTH`` bytes that make up at least ``RAREST`` of all training symbols, so it has at
most ``DEPTH / RAREST`` nodes however large the corpus is. A context keeps a distribution of its own for
the next symbol only if that diverges enough from the distribution of the context without its first
byte. Scoring runs an automaton whose state is the longest suffix of the text so far that is in the tree.

A word's probability is a mixture: its share of all training tokens, and the tree's probability of its
characters where it stands. Words never seen share what tokens that occur once in training have (Good-Turing),
each by the tree's probability of its characters. The word counts give an add-one unigram score to compare with, too. Words too rare to be sent to every task are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.storage import materialize
from quarry.llm.tokens import LOWER, SPACE, Counts, Slice, Words, slices, word_hashes, words
from quarry.sources.tables import read_table

DEPTH = 5
RAREST = 2e-4
LEAST_DIVERGENCE = 0.01
PRIOR_WEIGHT = 2.0
COMMON_WORD = 5e-6
WHOLE_WORD = 0.8
END = ord("\n")
RUN = 256


class Tree(NamedTuple):
    """``logs[state, symbol]`` and ``moves[state, symbol]``; ``symbol`` gives each byte's column."""

    symbol: np.ndarray
    logs: np.ndarray
    moves: np.ndarray


def symbols(part: Slice, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts, each after ``DEPTH`` end marks that stand for its start.

    Returns the symbols, where each text's own symbols begin and end, and where each word begins.
    """
    length = found.ends - found.starts
    count = np.diff(found.bounds)
    filled = np.concatenate([[0], np.cumsum(length + 1)])
    size = np.diff(filled[found.bounds]) + 1
    ends = np.cumsum(size + DEPTH)
    begins = ends - size
    out = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint8)
    at = np.repeat(begins - filled[found.bounds[:-1]], count) + filled[:-1]
    out[at + length] = ord(" ")
    letters = np.flatnonzero(~SPACE[part.data])
    out[np.repeat(at - found.starts, length) + letters] = LOWER[part.data[letters]]
    return out, begins, ends, at


def own_symbols(begins: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True for a text's own symbols, False for the marks before it."""
    change = np.zeros(n + 1, np.int8)
    change[begins] += 1
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (by hash) and of stretches of ``DEPTH + 1`` symbols."""
    counts = {"word": Counts(), "gram": Counts()}

    def taken(kind: str) -> pa.RecordBatch:
        keys, n = counts[kind].take()
        return pa.record_batch([pa.array([kind] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                               names=["kind", "key", "n"])

    for batch in batches:
        for part in slices(batch["text"]):
            found = words(part)
            counts["word"].add(word_hashes(part, found))
            stream, begins, ends, _ = symbols(part, found)
            gram = stream.astype(np.uint64)
            for back in range(1, DEPTH + 1):
                gram[back:] |= stream[:-back].astype(np.uint64) << np.uint64(8 * back)
            counts["gram"].add(gram[own_symbols(begins, ends, len(stream))])
            for kind, held in counts.items():
                if held.full():
                    yield taken(kind)
    yield taken("word")
    yield taken("gram")


def grow_tree(context: np.ndarray, depth: np.ndarray, symbol: np.ndarray, n: np.ndarray, keep: np.ndarray) -> Tree:
    """Build the automaton from next-symbol counts of contexts, of which those with ``keep`` diverge.

    Every context's suffixes and beginnings are in the tree too. An unseen symbol gets a share of half a
    count; each context's distribution leans on that of its suffix by ``PRIOR_WEIGHT`` counts.
    """
    seen = np.unique(symbol[depth == 0])
    column = np.full(256, len(seen))
    column[seen] = np.arange(len(seen))
    nodes, first, owner = np.unique(np.column_stack([depth, context]), axis=0, return_index=True, return_inverse=True)
    if not len(nodes):
        nodes, owner = np.zeros((1, 2), np.int64), np.zeros(0, np.int64)
    owner = owner.ravel()
    number = {(int(d), int(c)): i for i, (d, c) in enumerate(nodes)}
    width = len(seen) + 1
    counts = np.zeros((len(nodes), width))
    np.add.at(counts, (owner, column[symbol]), n)
    diverges = keep[first] if len(first) else np.zeros(1, bool)
    chance, moves = np.zeros((len(nodes), width)), np.zeros((len(nodes), width), np.int32)
    unseen = 256 - len(seen)
    share = np.full(width, 0.5)
    share[-1] = 0.5 * unseen
    chance[0] = (counts[0] + share) / (counts[0].sum() + share.sum())
    chance[0, -1] /= max(unseen, 1)
    longer: dict[int, list[tuple[int, int]]] = {}
    for i, (d, c) in enumerate(nodes[1:], 1):
        before = number.get((int(d) - 1, int(c) >> 8))
        if before is not None:
            longer.setdefault(before, []).append((column[int(c) & 255], i))
    for i, (d, c) in enumerate(nodes):
        if i:
            parent = number[int(d) - 1, int(c) & ((1 << 8 * (int(d) - 1)) - 1)]
            moves[i] = moves[parent]
            chance[i] = chance[parent]
            if diverges[i]:
                chance[i] = (counts[i] + PRIOR_WEIGHT * chance[parent]) / (counts[i].sum() + PRIOR_WEIGHT)
        for col, state in longer.get(i, ()):
            moves[i, col] = state
    return Tree(column, np.log10(chance).astype(np.float32), moves)


def learn_tree(grams: DataFrame) -> Tree:
    """Select contexts from counts of symbol stretches (``key, n``), and build the automaton."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    cut = F.expr("shiftleft(1L, 8 * (depth + 1)) - 1")
    nodes = (grams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
             .groupBy("depth", F.col("key").bitwiseAND(cut).alias("key")).agg(F.sum("n").alias("n"))
             .select("depth", F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("symbol"), "n"))
    sizes = (nodes.groupBy("depth", "context").agg(F.sum("n").alias("context_n"))
             .filter(F.col("context_n") >= max(1, RAREST * total)))
    frequent = materialize(nodes.join(sizes, ["depth", "context"]), "suffix-tree")
    shorter = frequent.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "symbol",
                              (F.col("n") / F.col("context_n")).alias("expected"))
    chance = F.col("n") / F.col("context_n")
    tested = (frequent.withColumn("suffix", F.col("context").bitwiseAND(F.expr("shiftleft(1L, 8 * greatest(depth - 1, 0)) - 1")))
              .join(shorter, ["depth", "suffix", "symbol"], "left"))
    divergence = F.sum(chance * F.log(chance / F.col("expected"))).over(Window.partitionBy("depth", "context"))
    rows = (tested.select("depth", "context", "symbol", "n", (F.coalesce(divergence, F.lit(1.0)) >= LEAST_DIVERGENCE).alias("keep"))
            .toArrow())
    return grow_tree(*(rows[c].to_numpy() for c in ("context", "depth", "symbol", "n", "keep")))


def symbol_logs(tree: Tree, stream: np.ndarray) -> np.ndarray:
    """Running sum of the log10 probabilities of all symbols, each given those before it.

    The stream is cut into runs that advance side by side. A run first reads the ``DEPTH`` symbols before
    it, which is all that its first state depends on.
    """
    column = tree.symbol[stream]
    runs = -(-len(column) // RUN)
    start = tree.symbol[END]
    padded = np.concatenate([np.full(DEPTH, start), column, np.full(runs * RUN - len(column), start)])
    logs = np.zeros((runs, RUN), np.float32)
    state = np.zeros(runs, np.int64)
    at = np.arange(runs) * RUN
    for i in range(RUN + DEPTH):
        now = padded[at + i]
        if i >= DEPTH:
            logs[:, i - DEPTH] = tree.logs[state, now]
        state = tree.moves[state, now]
    return np.concatenate([[0.0], np.cumsum(logs.ravel()[:len(column)], dtype=np.float64)])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the texts of rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words and one end;
    a null text has only the end. ``n_known`` counts those seen in training. ``base_score`` is the add-one
    unigram log10 probability, ``score`` that of the model. Rows that repeat a doc_id are scored one
    by one. Without training texts, all symbols are equally likely.
    """
    spark = docs.sparkSession
    trained = docs.filter(training)
    counts = (trained.select("text").mapInArrow(_corpus_counts, "kind string, key long, n long")
              .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    counts = materialize(counts, "corpus-counts")
    counted = counts.filter("kind = 'word'").select("key", "n")
    tree = spark.sparkContext.broadcast(learn_tree(counts.filter("kind = 'gram'").select("key", "n")))
    texts = trained.count()
    sums = counted.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    total = (sums[0] or 0) + texts
    kinds = sums[1] + (texts > 0)
    new = max(sums[2], 1) / (total + 1)
    share = WHOLE_WORD * (1 - new) / max(total, 1)
    common = counted.filter(F.col("n") >= max(1, COMMON_WORD * total)).orderBy("key").toArrow()
    common = spark.sparkContext.broadcast((common["key"].to_numpy(), common["n"].to_numpy()))
    least = float(np.log10(total + kinds + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = common.value
        model = tree.value
        logs = np.log10(n + 1.0)
        for batch in batches:
            for part in slices(batch["text"]):
                found = words(part)
                rows = len(part.offsets) - 1
                count = np.diff(found.bounds)
                owner = np.repeat(np.arange(rows), count)
                hashes = word_hashes(part, found).view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                stream, _, ends, begins = symbols(part, found)
                sums = symbol_logs(model, stream)
                spelled = sums[begins + found.ends - found.starts + 1] - sums[begins]
                known = np.bincount(owner[hit], minlength=rows) + (texts > 0)
                base = np.bincount(owner[hit], logs[at[hit]], rows) + np.log10(texts + 1) - (count + 1) * least
                chance = share * n[at[hit]] + (1 - WHOLE_WORD) * 10 ** spelled[hit]
                ended = share * texts + (1 - WHOLE_WORD) * 10 ** (sums[ends] - sums[ends - 1])
                score = np.bincount(owner[hit], np.log10(chance), rows) + np.log10(ended)
                rare = pa.StructArray.from_arrays([pa.array(hashes[~hit]), pa.array(spelled[~hit])], names=["key", "spelled"])
                bounds = np.searchsorted(owner[~hit], np.arange(rows + 1))
                yield pa.record_batch(
                    [batch["doc_id"].slice(part.first, rows), pa.array(count + 1), pa.array(known, pa.int64()), pa.array(base),
                     pa.array(score), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rare)],
                    names=["doc_id", "n_tokens", "common_known", "common_base", "common_score", "rare"])

    fields = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_tokens long, common_known long, common_base double, common_score double, "
        "rare array<struct<key:long,spelled:double>>")])
    part_scores = materialize(docs.select("doc_id", "text").mapInArrow(scored, fields)
                              .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    times = F.coalesce("n", F.lit(0))
    # The share of unseen words is spread over all spellings by the tree, so that all words together have at most 1.
    chance = (F.when(times > 0, F.log10(times * share + (1 - WHOLE_WORD) * F.pow(F.lit(10.0), F.col("spelled"))))
              .otherwise(F.col("spelled") + F.lit(float(np.log10(WHOLE_WORD * new + 1 - WHOLE_WORD)))))
    rare = (part_scores.select("row", F.explode("rare").alias("word")).select("row", "word.key", "word.spelled")
            .join(counted, "key", "left").groupBy("row")
            .agg(F.sum((times > 0).cast("long")).alias("rare_known"), F.sum(F.log10(times + 1)).alias("rare_base"),
                 F.sum(chance).alias("rare_score")))

    def whole(name: str) -> Column:
        return F.col(f"common_{name}") + F.coalesce(f"rare_{name}", F.lit(0))

    return part_scores.join(rare, "row", "left").select(
        "doc_id", "n_tokens", whole("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"), whole("score").alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text of ``documents``; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
