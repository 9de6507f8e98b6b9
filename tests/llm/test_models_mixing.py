"""Learned models by held-out accuracy or exact counts, and the source mix against its targets."""

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language, mixing, quality, suffix_tree

SYLLABLES = {"aa": ["the", "ing", "ou", "th"], "bb": ["ung", "sch", "ein", "ü"], "cc": ["ción", "que", "ll", "os"]}


def _words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


def test_language_of_whole_and_mixed_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(_words(rng, lang, rng.randint(5, 120))), lang if i % 4 else None)
            for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    mixed = " ".join(_words(rng, "aa", 30) + _words(rng, "bb", 100))
    odd = [(900, None, None), (901, "", None), (902, "12 !? 3", None), (903, mixed, None)]
    got = {r.doc_id: r for r in language.identify_languages(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    right = sum(got[i].lang_pred == ["aa", "bb", "cc"][i % 3] for i in range(120))
    assert right >= 118
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert got[903].lang_pred == "bb" and 0.65 < got[903].score < 0.9
    empty = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_null_and_overlong_texts_take_no_example_s_place(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, "aa", 80)), "aa") for i in range(40)]
    rows += [(100 + i, " ".join(_words(rng, "bb", 80)) if i == 0 else None, "bb") for i in range(60)]
    rows += [(200, "x" * (language.LONGEST_EXAMPLE + 1), "bb")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=4)
    assert model.languages == ["aa", "bb"]


def test_blocks_give_the_marginals_of_the_whole_chain():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 3, 203, 204])
    evidence, moves = rng.normal(size=(204, 3)), np.exp(rng.normal(size=(3, 3)))
    got = language.word_languages(evidence, bounds, moves)
    for a, b in zip(bounds[:-1], bounds[1:]):
        ahead, back, message = [], [], np.ones(3)
        for t in range(a, b):
            message = message @ moves * np.exp(evidence[t])
            ahead.append(message / message.sum())
            message = ahead[-1]
        message = np.ones(3)
        for t in range(b - 1, a - 1, -1):
            back.append(message)
            message = moves @ (np.exp(evidence[t]) * message)
            message = message / message.sum()
        for t, (x, y) in enumerate(zip(ahead, back[::-1])):
            assert np.allclose(got[a + t], x * y / (x * y).sum())


def test_quality_ranks_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        words = _words(rng, "aa", rng.randint(20, 60))
        rows.append((i, " ".join(words) + "." if i % 4 else " | ".join(w.upper() + "!!" for w in words), bool(i % 4)))
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = quality.learn_quality(table, table.filter("doc_id < 150").select("doc_id", "good"))
    more = table.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    got = {r.doc_id: r.score for r in quality.score_quality(more, model, ["doc_id"]).collect()}
    assert all((got[i] >= quality.CUT_SCORE) == bool(i % 4) for i in range(150, 300))
    assert 0 <= got[900] == got[901] <= 1
    no_labels = quality.learn_quality(table, table.limit(0).select("doc_id", "good"))
    assert {round(r.score, 6) for r in quality.score_quality(table, no_labels, ["doc_id"]).collect()} == {0.5}


def test_likelihood_counts_and_base_score(spark):
    rng = random.Random(6)
    texts = {i: " ".join(_words(rng, "aa", rng.randint(1, 40))) for i in range(80)} | {90: None, 91: "", 92: "THE zzz\tthe"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 60).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    count = collections.Counter(w for i in range(60) for w in tokens[i])
    total = sum(count.values())
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in count for w in words), total)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    assert suffix_tree.score_texts(docs.filter("doc_id > 89"), F.lit(False)).count() == 3


def test_contexts_raise_the_likelihood_of_familiar_order(spark):
    cycle = "the red fox ran up by".split()
    texts = {i: " ".join(cycle[(i + j) % 6] for j in range(30)) for i in range(60)}
    texts[90] = " ".join(random.Random(1).sample(cycle * 5, 30))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert all(got[i].score > got[i].base_score + 5 for i in range(40, 60))
    assert got[90].score < min(got[i].score for i in range(40, 60)) - 5


def test_unseen_words_share_what_is_left(spark):
    """Random letters are far less likely than text of the same kind as the training texts, and all words together have at most 1."""
    rng = random.Random(8)
    syllables = ["tion", "the", "er", "ing", "an", "re"]

    def text(n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    junk = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9))) for _ in range(200)]
    texts = {i: text(40) for i in range(90)} | {100: " ".join(junk), 101: "q" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.score / r.n_tokens for r in suffix_tree.score_texts(docs, F.col("doc_id") < 70).collect()}
    assert got[100] < min(got[i] for i in range(70, 90)) - 1 and math.isfinite(got[101])
    # Every text of one letter or of a training word or an unseen one: different texts, so their chances can't exceed 1.
    single = {*(chr(c) for c in range(97, 123)), *" ".join(texts[i] for i in range(90)).split(), *junk}
    docs = spark.createDataFrame([*((i, texts[i]) for i in range(70)), *((1000 + i, w) for i, w in enumerate(sorted(single)))], "doc_id long, text string")
    chances = [10 ** r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 70).collect() if r.doc_id >= 1000]
    assert sum(chances) <= 1


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 900)) for i in range(600)] + [(900, "tiny", 5), (901, "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    known, plan = mixing.mix_sources(docs, F.col("n"))
    taken = dict(plan.groupBy("doc_id").agg(F.sum("words")).collect())
    per_source, target = collections.Counter(), {}
    for r in known.collect():
        assert taken.get(r.doc_id, 0) <= 3 * r.size
        per_source[r.source] += taken.get(r.doc_id, 0)
        target[r.source] = r.target
    assert all(abs(per_source[s] - target[s]) <= 1 for s in target)

    size = collections.Counter()
    for _, source, n in rows:
        size[source] += n
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    want, open_to, rest = dict.fromkeys(names, 0.0), set(names), float(sum(size.values()))
    while rest > 1e-9:
        whole = sum(weight[s] for s in open_to)
        for s in open_to:
            want[s] += rest * weight[s] / whole
        rest = sum(max(0, want[s] - 3 * size[s]) for s in names)
        want = {s: min(want[s], 3.0 * size[s]) for s in names}
        open_to = {s for s in names if want[s] < 3 * size[s]}
    assert all(math.isclose(target[s], want[s], abs_tol=1e-6) for s in names)

    # Any stretch of the mix holds each source in about its share.
    first = plan.filter("slot < 100").join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("words")).collect()
    assert all(abs(n / (100 * mixing.BLOCK_WORDS) - want[s] / sum(want.values())) < 0.05 for s, n in first)
    assert mixing.mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_only_scheduled_blocks_are_taken(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 100 + i) for i in range(200)], "doc_id long, source string, n long")
    planned = mixing.schedule
    monkeypatch.setattr(mixing, "schedule", lambda *args: planned(*args).filter("source_no = 1 AND turn < 3"))
    _, plan = mixing.mix_sources(docs, F.col("n"))
    assert plan.agg(F.sum("words")).first()[0] == 3 * mixing.BLOCK_WORDS
    monkeypatch.setattr(mixing, "schedule", lambda *args: planned(*args).limit(0))
    assert mixing.mix_sources(docs, F.col("n"))[1].count() == 0


def test_closing_slots_are_few(spark):
    targets = spark.createDataFrame([(1, 900_000, 333_000.0), (2, 60_000, 180_000.0), (3, 40, 7.0)],
                                    "source_no int, source_size long, target double")
    slots = mixing.schedule(spark, targets, 513_007).toPandas()
    turns = slots.groupby("source_no").turn
    assert dict(turns.count()) == {1: 1301, 2: 3 * 235, 3: 1} and (turns.max() + 1 == turns.count()).all()
    assert slots.slot.is_unique and (slots.slot >= 2004).sum() < 12
