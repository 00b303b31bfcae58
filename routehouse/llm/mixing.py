"""Mix sources to target weights by apportioning the mix's words.

Seats in the mix go to sources one by one by the highest quotient
target / (2 * seats + 1) (Sainte-Laguë), so every prefix of the mix - each
training shard - holds each source close to its share.  A seat is one word, so
even the smallest source gets its part of the largest mix.  Seats are counted
from the common divisor, not listed.  A source fills its seats from its own words
in a seeded random order, starting over when they run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehouse.llm.common import keep, read_corpus
from routehouse.llm.running import running_totals, shuffled

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Share the total ``source_size`` by ``weight``, no source getting over ``most`` times its own size.

    What a full source can't take goes to the others by weight.  Sources fill up
    in order of most * size / weight, so one pass over that order finds them all.
    """
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    earlier, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    levels = sources.withColumn("_level", level).withColumn("_full", most * F.col("source_size") <= F.col("_level") * F.col("weight"))
    open_level = F.min_by("_level", F.when(~F.col("_full"), F.col("source_size") / F.col("weight"))).over(Window.partitionBy())
    return (levels.withColumn("target", F.when(F.col("_full"), (most * F.col("source_size")).cast("double"))
                              .otherwise(open_level * F.col("weight"))).drop("_level", "_full"))


def seats(sources: DataFrame, *prefixes: int) -> DataFrame:
    """How many of the mix's first seats each source wins: ``prefix`` (position in ``prefixes``), ``source``, ``won``.

    A source's k-th quotient is target / (2k - 1).  With n sources, each surely wins
    share * (seats - n / 2), rounded, and at most share * (seats + n / 2), so only
    the few quotients between are compared, however many seats there are.
    """
    mix = Window.partitionBy("prefix")
    share, spare = F.col("target") / F.sum("target").over(mix), F.count("*").over(mix) / 2
    # One seat of margin on both sides keeps ties and rounding errors among the compared quotients.
    bounds = (sources.where("target > 0").select("source", "target", F.posexplode(F.array(*(F.lit(n).cast("long") for n in prefixes))).alias("prefix", "_seats"))
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * (F.col("_seats") - spare) + 0.5) - 1).cast("long"))
              .withColumn("_most", F.floor(share * (F.col("_seats") + spare) + 0.5).cast("long") + 1)
              .withColumn("_open", F.col("_seats") - F.sum("_sure").over(mix)))
    claims = (bounds.withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
              .withColumn("_quotient", F.col("target") / (2 * F.col("_k") - 1)))
    by_quotient = mix.orderBy(F.desc("_quotient"), F.desc("target"), "source")
    return (claims.withColumn("_wins", F.row_number().over(by_quotient) <= F.col("_open"))
            .groupBy("prefix", "source").agg((F.first("_sure") + F.count_if("_wins")).alias("won")))


def shard_quotas(sources: DataFrame, shards: int, blocks: int) -> DataFrame:
    """Seats of each source in each of ``shards`` equal shards of a mix of ``blocks`` seats."""
    ends = [-(-k * blocks // shards) for k in range(1, shards + 1)]
    before = F.lag("won", 1, 0).over(Window.partitionBy("source").orderBy("prefix"))
    return (seats(sources, *ends).select(F.col("prefix").alias("shard"), "source", (F.col("won") - before).alias("blocks"))
            .where("blocks > 0"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id`` (not null), ``text`` and ``source``; other columns are
    ignored.  Sources in code point order, a null source last, get ``weights`` in
    turn, and the mix is as large as the corpus.  Sources without words get
    nothing.  A source taken more than once gives all its documents the whole
    number of times and part of them once more; no document is taken over three
    times.  Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    and ``source``.  The same input gives the same mix.
    """
    rows = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                            word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    targets = keep(capped_targets(sources.withColumn("weight", weight)), "mix-targets")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    won = seats(targets, total)
    words = F.coalesce("won", F.lit(0))
    plan = (targets.alias("t").join(won.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
            .select("t.source", "source_size", "target", F.least(words, MOST_REPEATS * F.col("source_size")).alias("words")))
    order = rows.withColumn("_order", shuffled("doc_id", seed=seed))
    placed = running_totals(order, ["source"], "_order", ["doc_id", "size"], "size", count)
    rest = F.expr("words % greatest(source_size, 1)") - F.col("before")
    return (placed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.expr("words div greatest(source_size, 1)")
                     + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"), "d.source"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a 5 : 2 : 1 mix of all sources takes from each document."""
    return mix_sources(read_corpus(spark, source_dir))
