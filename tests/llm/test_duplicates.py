"""Near-duplicate groups, repeated passages and benchmark leaks on texts made up for these tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import contamination, near_duplicates, repeats
from quarry.llm.tokens import slices, words


def _text(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def _edited(words: list[str], seed: int, edits: int) -> list[str]:
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), edits):
        out[i] = f"new{seed}x{i}"
    return out


def _groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked doc_id, from all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    base = _text(1, 150)
    texts = {100 + i: " ".join(_edited(base, i, i % 14)) for i in range(120)}
    texts |= {i: " ".join(_text(i, 60)) for i in range(10)}
    texts |= {20: "one", 21: "ONE", 22: "one  ", 23: None, 24: "", 25: " \n", 26: "a b", 27: "b a", 28: "a\tb a b"}
    texts[300] = " ".join(_text(5, 30_000))
    texts[301] = texts[300].upper()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups(texts)
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 6000])
def test_copy_joins_by_its_only_link_to_a_large_group(spark, monkeypatch, block):
    """The last text overlaps by 80% with none of 80 central copies, only with one that is not central.

    With small blocks, the group's members are spread over several.
    """
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    base = _text(2, 300)

    def edited(places: dict[int, str]) -> str:
        return " ".join(places.get(i, w) for i, w in enumerate(base))

    far = {14 * i + 5: f"far{i}" for i in range(21)}
    half = dict(list(far.items())[:9])
    texts = {i: edited({3 * i + 1: f"own{i}"} if i else {}) for i in range(40)}
    texts |= {i: edited(half | {40 * j + 10: f"common{j}" for j in range(6)}) + f" end{i}" for i in range(40, 80)}
    texts |= {90: edited(half | {90 * j + 30: f"alone{j}" for j in range(3)}), 95: edited(far)}
    want = _groups(texts)
    assert {g for _, g in want.values()} == {0}
    assert _groups({i: t for i, t in texts.items() if i != 90})[95][1] == 95
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_limits_below_what_sketches_can_find_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="at least 80"):
        near_duplicates.group_near_duplicates(docs, percent=60)


def test_repeated_passages_go_once(spark):
    passage = " ".join(_text(9, 60))
    texts = {i: " ".join(_text(50 + i, 80)) + f" {passage} " + " ".join(_text(90 + i, 70)) for i in range(5)}
    texts |= {10: " ".join(_text(30, 200)), 11: None, 12: "", 13: texts[0], 14: "Grüße " * 3}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, removed int")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    middle = " ".join(passage.split()[18:42])
    assert [i for i in got if middle in (got[i].text or "")] == [0]
    for i in (0, 10, 11, 12, 14):
        assert got[i].text == texts[i] and got[i].removed == []
    assert len(got[13].text.split()) <= 4
    for i in range(1, 5):
        assert got[i].text.startswith(" ".join(_text(50 + i, 80))) and got[i].text.endswith(" ".join(_text(90 + i, 70)))


def test_only_documents_that_lose_passages_are_shuffled(spark):
    texts = {i: " ".join(_text(2000 + i, 60)) for i in range(300)} | {300: " ".join(_text(2000, 60)), None: " ".join(_text(2001, 60))}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    touched, whole = repeats._split_by_marks(docs, spark.createDataFrame([(300,)], "doc_id long"), "runs")
    assert [r.doc_id for r in touched.collect()] == [300] and whole.count() == 301 and whole.columns == docs.columns
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cleaned = repeats.remove_repeats(docs)
        plan = cleaned._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
        got = {r.doc_id: r for r in cleaned.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Texts meet the marks where they are; only what passes them goes on to the join by doc_id.
    assert "Union" in plan and plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1
    assert len(got) == 302 and {i for i, r in got.items() if r.removed} == {300}
    assert all(got[i].text == t for i, t in texts.items() if i != 300)


def test_repeated_chunks_equal_a_brute_force_search(spark):
    rng = random.Random(5)
    lines = [" ".join(_text(300 + i, rng.randint(3, 60))) for i in range(12)]
    texts = {i: " ".join(rng.choice(lines) if rng.random() < 0.4 else " ".join(_text(1000 + 20 * i + j, 20)) for j in range(8))
             for i in range(40)}
    docs = spark.createDataFrame([*texts.items(), (5, texts[5]), (None, lines[0])], "doc_id long, text string")
    seen, want = set(), {}
    for i, text in texts.items():
        part = next(slices(pa.array([text])))
        found = words(part)
        chunks = repeats.chunk_texts(part, found)[0].tolist()
        pieces = [tuple(text.split()[a:b]) for a, b in zip(chunks, [*chunks[1:], len(found.starts)])]
        flags = []
        for piece in pieces:
            flags.append(piece in seen)
            seen.add(piece)
        runs, first = [], None
        for place, flag in enumerate([*flags, False]):
            if flag and first is None:
                first = place
            elif not flag and first is not None:
                if sum(map(len, pieces[first:place])) >= repeats.PASSAGE_WORDS:
                    runs.append((first, place))
                first = None
        if runs:
            want[i] = runs
    got = {r.doc_id: [tuple(run) for run in r.runs] for r in repeats.find_repeats(docs).collect()}
    assert got == want and len(want) > 20
    clashing = docs.withColumn("runs", F.lit(1)).withColumn("repeating", F.lit("x"))
    cleaned = repeats.remove_repeats(clashing)
    assert set(cleaned.columns) == {"doc_id", "text", "runs", "repeating", "removed"} and cleaned.count() == 42
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    items = {i: _text(200 + i, 12 + 3 * i) for i in range(12)}
    rows, want = [], set()
    for i, words in items.items():
        rows.append((i, " ".join(_text(i, 30) + [w.upper() for w in words] + _text(-i - 1, 20))))
        edits = contamination.edits_allowed(len(words))
        rows.append((100 + i, " ".join(_text(i, 30) + _edited(words, i, edits) + _text(-i - 1, 20))))
        rows.append((200 + i, " ".join(_edited(words, i, len(words) // 2))))
        want |= {(i, i, 0), (100 + i, i, edits)}
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    table = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (50, None), (51, "a")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(docs, table).collect()}
    assert got <= want and {g for g in got if g[2] == 0} == {w for w in want if w[2] == 0}
    assert len(got) >= 0.9 * len(want)
    kept = {r.doc_id for r in contamination.drop_contaminated(docs, table).collect()}
    assert kept == {r[0] for r in rows} - {g[0] for g in got} | {900, 901}
