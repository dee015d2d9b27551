"""Mix sources to target weights with equal-token blocks.

The mix is counted in blocks of equal size. Sainte-Lague apportionment gives
them out, always to the highest quotient ``target / (2 * seats + 1)``: first
among the sources, then among the shards of each source, so every shard has an
integer quota and can be drawn on its own. Within a shard, documents stand in
seeded order as one run of words on a circle; the quota covers the circle as
often as it can and then takes one more arc from a seeded place. So nearly
every document is taken whole, and none more often than the cap allows.

Only document sizes are shuffled, never texts, and everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import unused
from barwise.sources.tables import run_folder

WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``: one row for each source.

    Sources by code point, null last, get the weights in turn and share ``share``
    times all words; a target stops at ``cap`` times its source's size and the
    excess goes to the others by weight. With the sources ordered by cap per
    weight, those that reach it come first, so running sums settle every round
    of resharing at once.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_room = Window.partitionBy(F.lit(0)).orderBy("room", F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    most = F.col("source_size") * F.lit(float(cap))
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("room", most / F.col("weight"))
        .withColumn("level", left / weight_left)
        # the first source that stays under its cap sets the level of all that follow
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), True).over(
            by_room.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)))
        .drop("weight", "room", "level")
    )


def apportion(parties: DataFrame, group: list[str], order: list[str], claim: str, seats: Column) -> DataFrame:
    """Add ``quota``: the Sainte-Lague share of ``seats`` (one number for each group) by ``claim``.

    A party's quota can differ from its exact share by no more than its part of
    half the number of parties, plus one; it gets what lies below that range at
    once, and only the quotients within it are ranked. Ties go by ``order``.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    ranked = whole.orderBy(F.col("quotient").desc(), *[F.col(c).asc_nulls_last() for c in order], "seat")
    part = F.when(F.sum(claim).over(whole) > 0, F.col(claim) / F.sum(claim).over(whole)).otherwise(0.0)
    reach = F.ceil(F.col("part") * F.col("parties") / 2).cast("long") + 2
    return (
        parties.withColumn("seats", seats.cast("long"))
        .withColumn("part", part)
        .withColumn("parties", F.count(F.lit(1)).over(whole))
        .withColumn("fixed", F.greatest(F.lit(0).cast("long"), F.floor(F.col("part") * F.col("seats")).cast("long") - reach))
        .withColumn("free", F.col("seats") - F.sum("fixed").over(whole))
        .withColumn("seat", F.explode(F.sequence(F.col("fixed"), F.floor(F.col("part") * F.col("seats")).cast("long") + reach)))
        .withColumn("quotient", F.col(claim) / (2 * F.col("seat") + 1))
        .withColumn("won", (F.row_number().over(ranked) <= F.col("free")) & (F.col("quotient") > 0))
        .groupBy(*parties.columns)
        .agg((F.min("fixed") + F.sum(F.col("won").cast("long"))).alias("quota"))
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: float = 2.0,
                block_words: int = 16, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken`` for each row of
    ``docs`` (which has ``doc_id, text, source``). ``size`` counts words; a null
    or empty text has size 0 and nothing is taken from it, and a source without
    words has target 0. Repeated rows count as rows of their own. The result
    depends on the rows, the parameters and the seed only.
    """
    if cap != int(cap) or not 0 <= share <= cap:
        raise ValueError("cap must be a whole number of times and share at most the cap")
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    # source names are texts, so a null source joins under a key of its own
    docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    # shards grow as the square root of the rows, and so do the rows of a shard
    shards = max(1, int(sizes.count() ** 0.5 / 4))
    sizes = sizes.withColumn("shard", F.pmod(F.shiftright("place", 20), F.lit(shards)))

    cells = sizes.groupBy("source_key", "shard").agg(F.first("source").alias("source"), F.sum("size").alias("cell_size"))
    sources = cells.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("cell_size").alias("source_size"))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    quotas = apportion(source_targets(sources, weights, share, cap), [], ["source"], "target", blocks)
    cells = apportion(
        cells.select("source_key", "shard", "cell_size").join(
            quotas.select("source_key", "source_size", "target", F.col("quota").alias("source_quota")), "source_key"),
        ["source_key"], ["shard"], "cell_size", F.col("source_quota"))
    cells.write.parquet(f"{folder}/quotas")

    line = Window.partitionBy("source_key", "shard").orderBy("place", "doc_id", "size")
    end, around = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)), F.col("cell_size")
    words = F.least(F.col("quota") * block_words, F.lit(int(cap)) * around)
    arc = words % F.greatest(around, F.lit(1))
    first = F.pmod(F.xxhash64("source_key", "shard", F.lit(seed + 1)), F.greatest(around, F.lit(1)))
    past = F.greatest(F.col("first") + F.col("arc") - around, F.lit(0))  # of the arc, beyond the circle's end

    def shared(low: Column, high: Column) -> Column:
        return F.greatest(F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low), F.lit(0))

    return (
        sizes.withColumn("end", end)
        .join(spark.read.parquet(f"{folder}/quotas"), ["source_key", "shard"])
        .withColumns({"first": first, "arc": arc, "rounds": F.floor(words / F.greatest(around, F.lit(1))).cast("long")})
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("rounds") * F.col("size") + shared(F.col("first"), F.col("first") + F.col("arc"))
             + shared(F.lit(0).cast("long"), past)).alias("taken"))
    )


def repeat_documents(docs: DataFrame, taken: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as whole documents: each as often as its taken words fill it, on average.

    What is left after the full times is a document's chance of coming once
    more, drawn by a seeded hash of its id. So sources meet their targets on
    average, however long their documents are. Documents without words go.
    """
    name, times = unused("_id", docs.columns), unused("_times", docs.columns)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    wanted = taken.where("size > 0").groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("part")).select(
        F.col("doc_id").alias(name), F.floor(F.col("part") + chance).cast("int").alias(times)).where(F.col(times) > 0)
    return (
        docs.join(wanted, F.col("doc_id").eqNullSafe(F.col(name)))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(docs.columns)
    )
