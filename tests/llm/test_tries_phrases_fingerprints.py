"""Conversation tries, collocations and fingerprint groups against brute-force versions. All rows are made up for these tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import xxhash

from quarry.llm import collocations, fingerprints, prefix_trie


def _conversations(seed: int, n: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in rng.sample(range(10 * n), n):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn or None, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no, ü", None, ""]), conv))
    return rows


def _trie(turns: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    name = {path: (min(ids), len(path)) for path, ids in members.items()}
    out = {}
    for path, ids in members.items():
        below = [x for x in members if x[:len(path)] == path]
        inner = {x[:-1] for x in members if x}
        ends = sorted(c for c in ids if len(turns[c]) == len(path))
        out[name[path]] = (
            name[path[:-1]][0] if path else None, len(ids), sum(x[:-1] == path and len(x) == len(path) + 1 for x in members),
            sum(x not in inner for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return out


def test_trie_equals_that_of_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", 7)
    rows = _conversations(1, 150)
    turns = defaultdict(list)
    for conv, _, role, text, _ in rows:
        turns[conv].append((role or "", text or ""))
    turns[5001], turns[5002] = [], []
    frame = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, shard long")
    trie = prefix_trie.prefix_trie(frame, spark.createDataFrame([(c,) for c in turns], "conv_id long"))
    got = trie.nodes.join(prefix_trie.end_digests(trie.ends), ["conv_id", "depth"], "left").collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == _trie(turns)
    assert len(got) == len(_trie(turns))
    assert prefix_trie.prefix_trie(frame.limit(0)).nodes.count() == 0


def _best_phrases(docs: list[tuple], least: int, top: int) -> set[tuple]:
    import re

    total, count = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    out = set()
    for lang in total:
        rows = []
        for (own, *p), a in found.items():
            if own != lang or any(q[0] == lang and len(q) - 1 > len(p) and 100 * b >= 80 * a and any(
                    list(q[i:i + len(p)]) == p for i in range(1, len(q) - len(p) + 1)) for q, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k in range(1, len(p))
                                        for x, y in [(count[lang, *p[:k]], count[lang, *p[k:]])])
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


def test_collocations_equal_those_of_all_phrases(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Ünd", "the", "New", "york", "city", "a", "b", "é"]
    docs = []
    for i in range(400):
        words = rng.choices(vocabulary, [1, 5, 3, 3, 2, 4, 4, 1], k=rng.randint(0, 25))
        docs.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for w in words)))
    docs += [("en", "rare pair of words here"), ("en", "rare pair of words here")] * 6 + [(None, None), ("de", ""), ("und", "New York City " * 50)]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    expected = _best_phrases(docs, 6, 40)
    assert {tuple(r) for r in collocations.collocations(frame, least=6, top=40).collect()} == expected
    # A sample that knows almost nothing leaves the work to the pass over what it missed.
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 0.01)
    assert {tuple(r) for r in collocations.collocations(frame, least=6, top=40).collect()} == expected
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_partial_phrase_counts_do_not_multiply_with_the_splits(spark):
    # A filter that lets everything pass; each of the 200 splits has the same ten phrases.
    known = spark.sparkContext.broadcast(np.full(1 << (collocations.FILTER_BITS - 6), 2**64 - 1, np.uint64))
    docs = spark.range(0, 2000, 1, 200).selectExpr("'en' as lang", "'one two three four' as text")
    rows = collocations._counted_texts(docs, known).collect()
    assert len(rows) <= 11 * 2 * spark.sparkContext.defaultParallelism
    assert sum(r.n for r in rows if r.phrase == "two three") == 2000 and sum(r.n for r in rows if r.phrase is None) == 8000


def _simhash(text: str | None) -> int:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["Aa", "b", "ç", "dd", "e"], k=rng.randint(0, 9))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " \t\n", 303: "word " * 3000}
    got = fingerprints.group_by_fingerprint(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == {i: _simhash(t) for i, t in texts.items()}
    assert _components({r.doc_id: r.fingerprint % 2**64 for r in got}) == {r.doc_id: r.component_id for r in got}


def _components(prints: dict[int, int]) -> dict[int, int]:
    group, left = {}, sorted(prints)
    while left:
        smallest, reached = left[0], [left.pop(0)]
        while reached:
            i = reached.pop()
            group[i] = smallest
            near = [j for j in left if (prints[i] ^ prints[j]).bit_count() <= 4]
            reached += near
            left = [j for j in left if j not in set(near)]
    return group


def test_links_within_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", 50)
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = {i: base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 12))) for i in range(700)}
    prints |= {i: rng.getrandbits(64) for i in range(1000, 1100)}
    frame = spark.createDataFrame([(i, f - 2**64 if f >> 63 else f) for i, f in prints.items()], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in fingerprints.link_fingerprints(frame).collect()} == _components(prints)
    assert fingerprints.link_fingerprints(frame.limit(0)).count() == 0
