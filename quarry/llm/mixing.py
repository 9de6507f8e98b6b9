"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each worth one block of words. Slot ``i`` takes the point ``frac(i * phi)``,
and the source whose stretch of cumulative weights holds that point gets the slot. Golden-ratio
points fill the unit interval evenly, so any long stretch of the mix has every source near its weight.
The r-th slot of a source takes the r-th block of its shuffled words, starting over as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.sources.tables import read_table

BLOCK_WORDS = 256
MOST_REPEATS = 3
SHUFFLE_PARTS = 4096
SLOTS_PER_PART = 65536
WEIGHT_BINS = 1024
#: 2^31 divided by the golden ratio, rounded to an odd number: slot numbers times this, modulo 2^31, are the points.
GOLDEN_STEP, GOLDEN_RANGE = 1327217885, 1 << 31


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sized: DataFrame) -> DataFrame:
    """``source, source_no, source_size, target`` of each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and again, and share the words of all
    sources. A target stops at three times its source's size; the rest is shared out by weight again.
    All shares end at one level: the target is the smaller of the cap and the level times the weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    sources = sources.withColumns({"weight": (F.col("source_no") - 1) % 3 + 1, "cap": F.col("source_size") * float(MOST_REPEATS)})
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    sources = sources.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return sources.select("source", "source_no", "source_size",
                          F.least("cap", F.coalesce(open_level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _running(df: DataFrame, group: str, part: str, order: list[str], value: Column) -> Column | DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the group, in the order of ``part``, then ``order``.

    Parts are summed first, so no task holds a whole group.
    """
    df = df.withColumn("value", value)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (df.groupBy(group, part).agg(F.sum("value").alias("part_sum"))
             .select(group, part, F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(parts, [group, part])
            .withColumn("before", F.col("part_start") + F.coalesce(F.sum("value").over(inside), F.lit(0)))
            .drop("value", "part_start"))


def schedule(spark: SparkSession, targets: DataFrame, words: int) -> DataFrame:
    """``source_no, turn, slot``: which source each slot of the mix goes to, and its how manieth slot that is.

    A source has as many turns as blocks reach its target. The points miss that by a few slots at most: turns beyond
    it are left out, and missing ones follow in slots at the end of the mix.
    """
    share = F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())
    size, target = F.col("source_size"), F.floor("target")
    turns = (F.floor(target / size) * F.ceil(size / BLOCK_WORDS) + F.ceil(target % size / BLOCK_WORDS)).cast("long")
    needed = targets.filter("target > 0").withColumn("turns", turns)
    stretches = (needed.withColumn("high", share)
                 .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
                 .select("source_no", "low", "high",
                         F.explode(F.sequence(F.floor(F.col("low") * WEIGHT_BINS),
                                              F.floor(F.least("high", F.lit(1.0)) * WEIGHT_BINS))).alias("bin")))
    last = -(-words // BLOCK_WORDS)
    slots = (spark.range(last).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") % GOLDEN_RANGE * GOLDEN_STEP % GOLDEN_RANGE) / F.lit(float(GOLDEN_RANGE)))
             .withColumn("bin", F.floor(F.col("point") * WEIGHT_BINS)))
    given = (slots.join(stretches, "bin").filter("point >= low AND point < high")
             .select("source_no", "slot", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part")))
    dealt = (_running(given, "source_no", "part", ["slot"], F.lit(1))
             .select("source_no", F.col("before").alias("turn"), "slot")
             .join(needed.select("source_no", "turns"), "source_no").filter("turn < turns").drop("turns"))
    met = given.groupBy("source_no").agg(F.count("*").alias("met"))
    closing = (needed.join(met, "source_no", "left").withColumn("met", F.coalesce("met", F.lit(0).cast("long"))).filter("met < turns")
               .select("source_no", F.explode(F.sequence("met", F.col("turns") - 1)).alias("turn"))
               .withColumn("slot", F.lit(last) + F.row_number().over(Window.orderBy("turn", "source_no")) - 1))
    return dealt.unionByName(closing)


def mix_sources(docs: DataFrame, size: Column, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (``doc_id``, ``source``, and a ``size`` in words).

    Returns the sized documents (``row, doc_id, source, size, source_size, target``) and the plan: one
    row for each piece of a document in a slot (``row, doc_id, epoch, slot, first_word, words``). Only blocks whose
    turn has a slot in the schedule are taken, the last one up to the target; a document at most three times (``epoch`` 0 to 2).
    Rows that repeat a doc_id are documents of their own, told apart by ``row``. Empty documents have no
    pieces; an empty table gives an empty plan. The order within sources hangs on ``seed`` and doc_id.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")),
                        "mix-sizes")
    targets = materialize(source_targets(sized), "mix-targets")
    words = sized.agg(F.sum("size")).first()[0] or 0
    known = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    shuffled = (known.filter("size > 0").withColumn("dealt", F.xxhash64(F.lit(seed), "doc_id"))
                .withColumn("part", F.pmod("dealt", F.lit(SHUFFLE_PARTS))))
    placed = _running(shuffled, "source_no", "part", ["dealt", "doc_id", "row"], F.col("size"))
    blocks = F.sequence(F.floor(F.col("before") / BLOCK_WORDS), F.floor((F.col("before") + F.col("size") - 1) / BLOCK_WORDS))
    pieces = (placed.withColumn("block", F.explode(blocks))
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
              .withColumn("start", F.greatest("before", F.col("block") * BLOCK_WORDS))
              .withColumn("end", F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS,
                                         F.floor("target") - F.col("epoch") * F.col("source_size")))
              .filter("end > start")
              .withColumn("turn", F.col("epoch") * F.ceil(F.col("source_size") / BLOCK_WORDS) + F.col("block"))
              .select("row", "doc_id", "source_no", "epoch", "turn", (F.col("start") - F.col("before")).alias("first_word"),
                      (F.col("end") - F.col("start")).alias("words")))
    plan = pieces.join(schedule(spark, targets, words), ["source_no", "turn"])
    return known, plan.select("row", "doc_id", "epoch", "slot", "first_word", "words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all ``documents`` takes from each, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    known, plan = mix_sources(docs, word_count("text"))
    taken = plan.groupBy("row").agg(F.sum("words").alias("taken"))
    return (known.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def mixed_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """``docs`` in mix proportions: a row for each time that a document is taken.

    Adds ``epoch`` (0 to 2), ``slot`` (where in the mix it begins; sort by it to read the mix in order),
    ``first_word`` and ``taken_words`` (the part that this epoch takes, nearly always the whole text).
    Documents that the mix leaves out, empty ones among them, are absent. doc_id must not repeat.
    """
    _, plan = mix_sources(docs, word_count("text") if size is None else size)
    turns = plan.groupBy("doc_id", "epoch").agg(F.min("slot").alias("slot"), F.min("first_word").alias("first_word"),
                                                F.sum("words").alias("taken_words"))
    return docs.drop("epoch", "slot", "first_word", "taken_words").join(turns, "doc_id")
