"""Language of each word, and of the text, by a linear-chain conditional random field.

A word's evidence for a language is the sum of learned weights of its features: character n-grams
with the word's borders (which makes the outer ones its affixes) and the whole word. Learned
transitions between neighbouring words' languages let the chain follow switches of language within a
text. Forward-backward gives each word's distribution over languages; the text's is their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import slices, span_hashes, words
from quarry.sources.tables import read_table

SAMPLE = 480
LONGEST_EXAMPLE = 200_000
TABLE_BITS = 18
GRAMS = (2, 3, 4)
BLOCK = 32
CHAIN = 64


class LanguageModel(NamedTuple):
    """``weights`` holds a row of scores for each hashed feature, ``moves`` one for each pair of languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers at each byte for each n-gram length, then those of the whole words.

    ``data`` has white space after every text, so the n-grams around a word see its borders.
    """
    padded = np.concatenate([data, np.zeros(max(GRAMS), np.uint8)]).astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    for i in range(max(GRAMS)):
        gram = (gram << np.uint32(8)) | padded[i:i + len(data)]
        if i + 1 in GRAMS:
            spread = (gram + np.uint32(i)) * np.uint32(0x9E3779B1)
            yield (spread ^ (spread >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - TABLE_BITS)
    yield span_hashes(data, starts, ends) >> np.uint64(64 - TABLE_BITS)


def _evidence(weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Summed feature weights of each word: the n-grams from the border before it to its last byte."""
    *grams, whole = _word_features(data, starts, ends)
    total = sum(weights[g] for g in grams)
    total = np.vstack([np.zeros((1, total.shape[1]), np.float32), np.cumsum(total, 0, dtype=np.float64)])
    return total[ends] - total[np.maximum(starts - 1, 0)] + weights[whole]


def forward_backward(likely: np.ndarray, moves: np.ndarray, left: np.ndarray, right: np.ndarray,
                     used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each state's probability at each step of many equally long chains, and the expected moves.

    ``likely`` is chain x step x state; ``left`` and ``right`` are the messages that enter at both ends;
    steps that are not ``used`` lie beyond a chain's end.
    """
    chains, steps, states = likely.shape
    ahead, back = np.empty_like(likely), np.empty_like(likely)
    message = left
    for t in range(steps):
        message = (message @ moves) * likely[:, t]
        message = message / message.sum(1, keepdims=True)
        ahead[:, t] = message
    message = right
    expected = np.zeros((states, states))
    for t in range(steps - 1, -1, -1):
        back[:, t] = message
        arriving = likely[:, t] * message
        before = ahead[:, t - 1] if t else left
        norm = np.einsum("ci,ij,cj->c", before, moves, arriving)
        if t:
            expected += (before * (used[:, t] / norm)[:, None]).T @ arriving * moves
        message = np.where(used[:, t, None], arriving @ moves.T, message)
        message = message / message.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(2, keepdims=True), expected


def word_languages(evidence: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Language distribution of every word, each text being one chain from its first word to its last.

    Texts are cut into blocks that run side by side. The product of a block's steps carries the
    messages past it, so the result is that of the whole chain.
    """
    states = len(moves)
    count = np.diff(bounds)
    blocks = -(-count // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
    at = np.repeat(bounds[:-1], blocks)[:, None] + inside[:, None] * BLOCK + np.arange(BLOCK)
    used = at < np.repeat(bounds[1:], blocks)[:, None]
    likely = np.exp(evidence - evidence.max(1, keepdims=True))
    likely = np.where(used[..., None], likely[np.minimum(at, len(evidence) - 1)], 1.0)

    passed = np.broadcast_to(np.eye(states), (len(at), states, states)).copy()
    long = np.flatnonzero(np.repeat(blocks > 1, blocks))
    for t in range(BLOCK if len(long) else 0):
        step = (passed[long] @ moves) * likely[long, t][:, None]
        passed[long] = np.where(used[long, t][:, None, None], step / step.sum((1, 2), keepdims=True), passed[long])
    left, right = np.full((len(at), states), 1 / states), np.full((len(at), states), 1 / states)
    order = np.argsort(-blocks, kind="stable")
    for j in range(1, int(blocks.max(initial=0))):
        texts = order[:np.searchsorted(-blocks[order], -j, "left")]
        here, last = first[texts] + j, first[texts + 1] - 1 - j
        message = np.einsum("ci,cij->cj", left[here - 1], passed[here - 1])
        left[here] = message / message.sum(1, keepdims=True)
        message = np.einsum("cij,cj->ci", passed[last + 1], right[last + 1])
        right[last] = message / message.sum(1, keepdims=True)
    return forward_backward(likely, moves, left, right, used)[0][used]


def fit_languages(texts: list[str], languages: list[str], rounds: int = 40, seed: int = 1) -> LanguageModel:
    """Maximise the likelihood of word labels in chains spliced from stretches of the texts.

    Each word has its text's language as label. Stretches of 8 to 40 words from random texts follow one
    another, so transitions are learned from chains that do switch.
    """
    names = sorted(set(languages))
    states = len(names)
    rng = np.random.default_rng(seed)
    labels = np.array([names.index(x) for x in languages])
    data, starts, ends, stretches, seen = [], [], [], [], 0
    base = 0
    for part in slices(pa.array([t.lower() + " " for t in texts])):
        found = words(part)
        data.append(part.data)
        starts.append(found.starts + base)
        ends.append(found.ends + base)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            cuts = np.r_[0, np.cumsum(rng.integers(8, 41, (b - a) // 8 + 1))]
            stretches += [(seen + a + c, min(seen + a + d, seen + b), labels[part.first + i])
                          for c, d in zip(cuts[:-1], cuts[1:]) if a + c < b]
        seen += len(found.starts)
        base += len(part.data)
    chains = seen // CHAIN
    weights, moves = np.zeros((1 << TABLE_BITS, states), np.float32), np.zeros((states, states))
    if states < 2 or not chains:
        return LanguageModel(names, weights, np.exp(moves))
    data, starts, ends = (np.concatenate(x) for x in (data, starts, ends))
    order = rng.permutation(len(stretches))
    token = np.concatenate([np.arange(*stretches[i][:2]) for i in order])[:chains * CHAIN]
    label = np.concatenate([np.full(stretches[i][1] - stretches[i][0], stretches[i][2]) for i in order])[:chains * CHAIN]

    # The same word has the same features, so weights and gradients are worked out once for each distinct word.
    _, example, kind = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    *grams, whole = _word_features(data, starts, ends)
    a, b = np.maximum(starts[example] - 1, 0), ends[example]
    owner = np.repeat(np.arange(len(a)), b - a)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)
    feature = np.concatenate([*(g[at] for g in grams), whole[example]]).astype(np.int64)
    owner = np.concatenate([owner] * len(grams) + [np.arange(len(a))])
    by_owner = np.argsort(owner, kind="stable")
    feature, owner = feature[by_owner], owner[by_owner]
    begins = np.searchsorted(owner, np.arange(len(a)))

    kind = kind[token]
    truth = np.eye(states)[label]
    pairs = np.zeros((states, states))
    shaped = label.reshape(chains, CHAIN)
    np.add.at(pairs, (shaped[:, :-1].ravel(), shaped[:, 1:].ravel()), 1)
    even, everywhere = np.full((chains, states), 1 / states), np.ones((chains, CHAIN), bool)
    grown, grown_moves = np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)
    for _ in range(rounds):
        evidence = np.add.reduceat(weights[feature], begins)[kind].astype(np.float64)
        likely = np.exp(evidence - evidence.max(1, keepdims=True)).reshape(chains, CHAIN, states)
        guess, expected = forward_backward(likely, np.exp(moves), even, even, everywhere)
        error = truth - guess.reshape(-1, states)
        by_word = np.column_stack([np.bincount(kind, error[:, k], len(a)) for k in range(states)])
        slope = np.column_stack([np.bincount(feature, by_word[owner, k], len(weights)) for k in range(states)]) - 0.5 * weights
        grown += slope**2
        weights += (0.1 * slope / np.sqrt(grown)).astype(np.float32)
        slope = pairs - expected - 0.5 * moves
        grown_moves += slope**2
        moves += 0.3 * slope / np.sqrt(grown_moves)
    return LanguageModel(names, weights, np.exp(moves))


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of up to ``sample_rows`` documents, as many of each language.

    Examples are drawn by a hash of doc_id from texts of up to ``LONGEST_EXAMPLE`` characters.
    """
    known = docs.filter(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_EXAMPLE))
    languages = max(1, known.select("lang").distinct().count())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (known.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
             .filter(F.col("place") <= max(1, sample_rows // languages)).select(F.col("doc_id").alias("drawn")).distinct())
    rows = known.join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn")).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return fit_languages([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text.

    ``score`` is the language's mean probability over the words. Texts that are null or have no letter,
    and all texts if the model knows no language, get ``und`` and 0. Of equally likely languages the first
    in code-point order is given.
    """
    names = np.array([*model.languages, "und"], object)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for part in slices(batch["text"]) if len(names) > 1 else ():
                found = words(part)
                if not len(found.starts):
                    continue
                chance = word_languages(_evidence(model.weights, part.data, found.starts, found.ends), found.bounds, model.moves)
                total = np.vstack([np.zeros((1, len(names) - 1)), np.cumsum(chance, 0)])
                count = np.diff(found.bounds)
                share = np.diff(total[found.bounds], axis=0) / np.maximum(count, 1)[:, None]
                row = part.first + np.flatnonzero(count)
                best[row], score[row] = share.argmax(1)[count > 0], np.clip(share.max(1), 0, 1)[count > 0]
            best[~batch["lettered"].to_numpy(zero_copy_only=False)] = len(names) - 1
            score[best == len(names) - 1] = 0
            yield pa.record_batch([batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])

    texts = docs.select("doc_id", F.lower(F.concat("text", F.lit(" "))).alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return texts.mapInArrow(judged, docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
