"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled into one stream of words and cut into blocks of
equal size.  A schedule of slots says which source comes next: the golden-ratio
sequence spreads its points evenly over [0, 1), and the source whose share of the
cumulative weights a point falls into gets the slot.  A source's n-th slot takes its
n-th block.  Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.session import written

WORD = r"[^\x20\x09-\x0D]+"
#: Fractional part of the golden ratio; as a whole step of 2**32 it keeps every point exact.
GOLDEN_STEP = 2654435769
POINTS = 1 << 32
#: Groups that a source's documents are dealt into by hash, so that no task sorts a whole source.
DEALS = 4096
#: Slots whose ranks are counted in one task.
SLOTS_PER_CHUNK = 1 << 15
#: Cells of [0, 1) in which points meet the sources' shares.
CELLS = 1024


def _number(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources by code point, null last, weigh ``weights``, repeating.  Together they
    get ``share`` times all words.  None gets more than ``most`` times its own words:
    the excess goes to the others by weight until none is above.  The resharing ends
    at one level, words per weight, which the sources in order of ``size / weight``
    determine.  A mixture has one row per source here, whatever its documents count.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
    cap = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levelled = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
        / F.sum("weight").over(later),
    )
    fits = F.col("level") * F.col("weight") <= cap
    level = F.min(F.when(fits, F.struct(cap / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(cap, F.coalesce(level * F.col("weight"), cap)).alias("target"))


def _deal(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DEALS)).cast("int")


def _turn(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed + 1))


def streams(sized: DataFrame, seed: int) -> DataFrame:
    """``sized(doc_id, source, size)`` with each document's place ``start`` in its source's shuffled stream.

    The order follows a hash of ``doc_id`` and is the same in every run.  ``deal`` and
    ``turn`` tell a source's rows apart, repeated rows too.
    """
    dealt = sized.withColumn("deal", _deal(seed))
    sums = written(dealt.groupBy("source", "deal").agg(F.sum("size").alias("words")), "deal-sizes")
    before = Window.partitionBy("source").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("_source"), F.col("deal").alias("_deal"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")
    )
    own = Window.partitionBy("source", "deal").orderBy(_turn(seed), "doc_id", "size")
    placed = dealt.withColumn("turn", F.row_number().over(own)).withColumn(
        "within", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("deal") == F.col("_deal"))
    return placed.join(offsets, same).select("doc_id", "source", "size", "deal", "turn", (F.col("base") + F.col("within")).alias("start"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``(slot, source, block, words)``: the order in which the mix takes the sources' blocks.

    Golden-ratio points fall into the sources' cumulative shares.  Each source's slots
    are ranked; rank n takes block n, and the last block is cut where the target ends.
    The points leave a source at most a few slots off its share: slots beyond its
    target are left out, and missing ones follow at the end.
    """
    shares = written(
        targets.select("source", F.round("target").cast("long").alias("aim"))
        .where("aim > 0")
        .withColumn("blocks", F.ceil(F.col("aim") / block_words))
        .withColumn("total", F.sum("blocks").over(Window.partitionBy()))
        .withColumn("upto", F.sum("blocks").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("low", F.ceil((F.col("upto") - F.col("blocks")) * F.lit(float(POINTS)) / F.col("total")).cast("long"))
        .withColumn("high", F.ceil(F.col("upto") * F.lit(float(POINTS)) / F.col("total")).cast("long")),
        "shares",
    )
    width = POINTS // CELLS
    ranges = shares.where("high > low").select(
        F.col("source").alias("to"), "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"),
    )
    chunks = shares.groupBy().agg(F.max("total").alias("total")).where("total > 0").select(
        "total", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / SLOTS_PER_CHUNK))).alias("chunk")
    )
    first = F.col("chunk") * SLOTS_PER_CHUNK
    slots = chunks.repartition("chunk").select(
        "chunk", F.explode(F.sequence(first, F.least(first + SLOTS_PER_CHUNK, F.col("total")) - 1)).alias("slot")
    )
    # slot * step mod 2**32, from the slot's two lower halves so that no product leaves 64 bits
    half = 1 << 16
    upper = F.shiftright("slot", 16) % half * GOLDEN_STEP % half
    point = (F.col("slot") % half * GOLDEN_STEP + upper * half) % POINTS
    points = slots.withColumn("point", point).withColumn("cell", F.floor(F.col("point") / width))
    mapped = written(
        points.join(ranges, "cell").where("point >= low and point < high").select("slot", "chunk", F.col("to").alias("source")), "slots"
    )
    counts = written(mapped.groupBy("source", "chunk").agg(F.count("*").alias("n")), "slot-counts")
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        F.col("source").alias("_source"), F.col("chunk").alias("_chunk"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    )
    rank = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk"))
    ranked = mapped.withColumn("rank", rank).join(bases, same).select("slot", "source", (F.col("rank") + F.col("base")).alias("block"))
    aims = shares.select(F.col("source").alias("_source"), "aim", "blocks", "total")
    of = F.col("source").eqNullSafe(F.col("_source"))
    in_time = ranked.join(aims, of).where("block < blocks").select("slot", "source", "block", "aim")
    got = counts.groupBy("source").agg(F.sum("n").alias("n"))
    missing = (
        aims.join(got, of, "left")
        .select(F.col("_source").alias("source"), F.coalesce("n", F.lit(0)).alias("n"), "aim", "blocks", "total")
        .where("n < blocks")
        .select("source", "aim", "total", F.explode(F.sequence("n", F.col("blocks") - 1)).alias("block"))
        .select((F.col("total") + F.col("block")).alias("slot"), "source", "block", "aim")
    )
    words = F.least(F.lit(block_words).cast("long"), F.col("aim") - F.col("block") * block_words)
    return in_time.unionByName(missing).select("slot", "source", "block", words.alias("words"))


def mix(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 4096, seed: int = 17) -> DataFrame:
    """Words that the mix takes of every row of ``sized(doc_id, source, size)``, repeats counted.

    Returns ``doc_id, source, size, source_size, target, taken, first_slot``.  A source
    whose target exceeds its size runs through its stream again, up to ``most`` times,
    so no document gives more than ``most`` times its words.  Null ids and sources are
    values like any other; rows without words take no part and get ``taken`` 0.
    """
    sized = written(sized.select("doc_id", "source", _number("size").alias("size")), "sizes")
    targets = written(source_targets(sized, weights, share, most), "targets")
    placed = written(streams(sized, seed), "streams")
    aims = targets.select(F.col("source").alias("_source"), "source_size", "target")
    of = F.col("source").eqNullSafe(F.col("_source"))
    known = placed.join(aims, of).drop("_source")
    rounds = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0)))
    passes = known.where("size > 0").withColumn("pass", F.explode(rounds))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    pieces = passes.withColumn("begin", begin).withColumn("end", begin + F.col("size")).where("begin < target").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
    )
    slots = written(schedule(targets, block_words), "schedule").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "slot", "words"
    )
    block_start = F.col("block") * block_words
    overlap = F.least("end", block_start + F.col("words")) - F.greatest("begin", block_start)
    taken = (
        pieces.join(slots, of & (F.col("block") == F.col("_block")))
        .groupBy("source", "deal", "turn")
        .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"), F.min("slot").alias("first_slot"))
        .select(F.col("source").alias("_source"), F.col("deal").alias("_deal"), F.col("turn").alias("_turn"), "taken", "first_slot")
    )
    same = of & (F.col("deal") == F.col("_deal")) & (F.col("turn") == F.col("_turn"))
    return known.join(taken, same, "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: words of every whole text, 0 for null."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes, at 150% of all words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(words_of(docs)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: a document taken twice comes twice, one not taken is left out.

    Documents are kept whole, so the one in which a source's target ends comes if at
    least half of it is taken.  Documents without words are in no source's share and
    are left out.  Rows with the same ``doc_id`` and source come equally often.

    The mix takes each source's stream from its start, so where the last document taken
    once, twice and so on stands says how often any other comes.  These few places per
    source are all that meets the texts, which stay where they are.
    """
    place = F.struct(_deal(seed).alias("deal"), _turn(seed).alias("turn"), "doc_id")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix(words_of(docs), seed=seed).where("size > 0").withColumn("times", times).where("times > 0")
    lasts = written(
        taken.select(F.col("source").alias("_of"), place.alias("_place"), F.explode(F.sequence(F.lit(1), "times")).alias("_time"))
        .groupBy("_of", "_time").agg(F.max("_place").alias("_last")),
        "last-places",
    )
    comes = F.col("source").eqNullSafe(F.col("_of")) & (place <= F.col("_last"))
    return docs.where(F.col("text").rlike(WORD)).join(lasts, comes).select(docs.columns)
