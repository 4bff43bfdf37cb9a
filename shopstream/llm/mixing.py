"""Mixing sources into output shards at target weights.

Sizes are words.  A source whose target exceeds its size is repeated; what is
left over a whole number of passes is drawn at random.  Documents are dealt
into blocks of about ``block_words`` words, and blocks are what shards
receive: a splitting tree halves the set of shards again and again, and at
each split a multivariate hypergeometric draw says how many blocks of each
source go left.  Every shard so gets exact block quotas that look like a
random draw from the whole mix, without ever ordering all blocks.  A shard
then takes the next blocks of each source's permutation, so shards are
disjoint, and its documents are shuffled within the shard.

All random choices are hashes of ids and the seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

MAX_REPEATS = 3
BLOCK_WORDS = 2**18
SHARD_BLOCKS = 16
# Rounds that fill what the last drawn block leaves open with ever smaller documents.
FILL_ROUNDS = 4


def mixed(docs: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document, and into which shards.

    Reads ``doc_id``, ``text`` and ``source``; ``weights`` holds ``source``
    (null allowed) and a positive ``weight``.  Targets share all words by weight,
    but none exceeds three times its source's size; the excess is shared again.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``copies``, an array of
    ``shard`` and ``position`` with one entry per time it is taken.  Sorting a
    shard by ``position`` shuffles it.  A text without words has size 0 and is
    taken as often as its block, adding nothing.  Documents of a source without weight are not
    taken and have a null target.  Repeated rows are taken alike.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size")))
    plan = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, MAX_REPEATS))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.lit(block_words)))
    placed = _with(sized, plan, ["source"]).withColumns({
        "block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), blocks).cast("bigint"),
        "draw": F.xxhash64(F.lit(seed + 1), "doc_id"),
    })
    drawn = stored(_drawn_blocks(placed, plan, seed))
    shards = _shards(drawn, shard_blocks, seed)
    partly = _filled(placed.where("target is not null"), drawn)
    copies = F.transform("shards", lambda s: F.struct(s["shard"].alias("shard"), F.xxhash64(F.lit(seed), s["pass"], F.col("draw")).alias("position")))
    return (
        _with(placed, shards, ["source", "block"])
        .join(partly, ["doc_id", "draw"], "left")
        .withColumn("shards", F.coalesce(F.filter("shards", lambda s: ~s["cut"] | F.coalesce("fills", F.lit(False))), F.array()))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), copies.alias("copies"))
    )


def targets(sizes: DataFrame, weights: DataFrame, most: float) -> DataFrame:
    """Each source's share of all words by weight, at most ``most`` times its size.

    With sources ordered by how soon they reach their limit, the first that
    stays below it fixes the words per unit of weight for all that follow.
    One row per source; the table is as long as the list of weights.
    """
    joined = _with(sizes, weights, ["source"]).withColumn("limit", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy((F.col("limit") / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(F.when(F.col("limit").isNotNull(), F.col("weight"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (F.least(total, F.sum("limit").over(Window.partitionBy())) - before) / rest
    below = F.struct(F.row_number().over(order).alias("place"), F.col("level").alias("level"))
    free = joined.withColumn("level", level).withColumn("place", below)
    free = free.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("place"))).over(Window.partitionBy())["level"])
    return free.select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target"))


def _with(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join that also matches null keys."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    match = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(renamed, match, "left").drop(*[f"_{key}" for key in keys])


def _drawn_blocks(placed: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Every time the mix takes a block: ``source``, ``block``, ``pass``, ``spot``, and ``open`` words if only partly.

    Whole passes take all blocks.  The last one takes blocks in random order
    up to the target; the block that reaches it is taken in part.
    """
    blocks = placed.where("target > 0").groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size")
    )
    passes = F.floor(F.col("target") / F.col("source_size"))
    order = F.xxhash64(F.lit(seed + 2), "pass", "block")
    before = F.sum("words").over(Window.partitionBy("source", "pass").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")
    left = F.round(F.col("target") - F.col("source_size") * F.col("pass")).cast("bigint") - F.col("before")
    return (
        blocks.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("bigint"), passes)))
        .withColumn("before", before)
        .withColumn("left", left)
        .where("left > 0")
        .withColumn("open", F.when(F.col("left") < F.col("words"), F.col("left")))
        .withColumn("spot", F.row_number().over(Window.partitionBy("source").orderBy("pass", order, "block")).cast("bigint"))
        .select("source", "block", "pass", "spot", "open")
    )


def _filled(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """Documents of partly taken blocks that fill the open words.

    Takes documents in random order while they fit, then tries the rest
    against what is still open, so the target is missed by less than the
    smallest document left out.
    """
    cut = _with(placed.where("size > 0").select("doc_id", "draw", "source", "block", "size"), drawn.where("open is not null").drop("pass", "spot"), ["source", "block"]).where("open is not null")
    block = Window.partitionBy("source", "block")
    rows = cut.withColumn("fills", F.lit(False))
    for _ in range(FILL_ROUNDS):
        fits = ~F.col("fills") & (F.col("size") <= F.col("open"))
        running = F.sum(F.when(fits, F.col("size"))).over(block.orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows = rows.withColumn("takes", F.coalesce(fits & (running <= F.col("open")), F.lit(False)))
        used = F.coalesce(F.sum(F.when(F.col("takes"), F.col("size"))).over(block), F.lit(0))
        rows = rows.withColumns({"open": F.col("open") - used, "fills": F.col("fills") | F.col("takes")})
    return rows.where("fills").select("doc_id", "draw", "fills").distinct()


def _shards(drawn: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """``shards`` (shard, pass, cut) of every drawn block of a source."""
    quotas = drawn.groupBy("source").agg(F.count(F.lit(1)).alias("blocks"))
    leaves = splitting_tree(quotas, shard_blocks, seed)
    upto = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    spots = leaves.where("blocks > 0").withColumn("upto", upto).select(
        "source", "shard", F.explode(F.sequence(F.col("upto") - F.col("blocks") + 1, F.col("upto"))).alias("spot")
    )
    return _with(drawn, spots, ["source", "spot"]).groupBy("source", "block").agg(
        F.collect_list(F.struct("shard", "pass", F.col("open").isNotNull().alias("cut"))).alias("shards")
    )


def splitting_tree(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` out to shards: ``source``, ``shard``, ``blocks``.

    The root holds all quotas; each level splits a node's shards in two and draws the left
    half's blocks of every source without replacement.
    """
    root = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("quotas"), F.sum("blocks").alias("total")).where("total > 0")
    shards = root.select(F.ceil(F.col("total") / shard_blocks).cast("bigint")).first()
    count = shards[0] if shards else 1
    nodes = root.select("quotas", F.lit(0).cast("bigint").alias("first"), F.lit(count).cast("bigint").alias("shards"))
    for _ in range((count - 1).bit_length()):
        half = F.floor(F.col("shards") / 2)
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, q: n + q["blocks"])
        nodes = nodes.withColumns({"half": half, "total": total})
        nodes = nodes.withColumn("left", F.when(F.col("half") > 0, _split(F.floor(F.col("total") * F.col("half") / F.col("shards")).cast("bigint"), seed)))
        rest = F.zip_with("quotas", "left", lambda q, x: F.struct(q["source"].alias("source"), (q["blocks"] - x).alias("blocks")))
        left = F.zip_with("quotas", "left", lambda q, x: F.struct(q["source"].alias("source"), x.alias("blocks")))
        children = F.when(F.col("half") == 0, F.array(F.struct("quotas", "first", "shards"))).otherwise(
            F.array(
                F.struct(left.alias("quotas"), F.col("first"), F.col("half").alias("shards")),
                F.struct(rest.alias("quotas"), (F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards")),
            )
        )
        nodes = nodes.select(F.explode(children).alias("node")).select("node.*")
    return nodes.select(F.col("first").alias("shard"), F.explode("quotas").alias("quota")).select("quota.source", "shard", "quota.blocks")


def _split(draws: Column, seed: int) -> Column:
    """Blocks per source among ``draws`` blocks taken from a node without replacement.

    Sources are drawn one after the other, each from what the earlier ones left.
    """
    start = F.struct(F.col("total").alias("total"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))

    def step(state: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.col("first"), F.col("shards"), quota["source"], quota["source"].isNull()), F.lit(2**53)) / F.lit(float(2**53))
        x = hypergeometric(state["total"], quota["blocks"], state["draws"], chance)
        return F.struct((state["total"] - quota["blocks"]).alias("total"), (state["draws"] - x).alias("draws"), F.concat(state["taken"], F.array(x)).alias("taken"))

    return F.aggregate("quotas", start, step, lambda state: state["taken"])


def hypergeometric(total: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """Marked items among ``draws`` from ``total`` without replacement, by inverting the distribution.

    ``chance`` is uniform in [0, 1).  Sums run over ten standard deviations
    around the mean; what lies beyond is below double precision.
    """
    mean = draws * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(mean * (total - marked) / F.greatest(total, F.lit(1))) * 10 + 10
    low = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - spread)).cast("bigint")
    high = F.least(marked, draws, F.ceil(mean + spread)).cast("bigint")
    values = F.sequence(low, F.greatest(low, high))
    one, none = F.lit(1.0), F.lit(0.0)

    def weight(x: Column, last: Column) -> Column:
        ratio = (marked - x + 1) * (draws - x + 1).cast("double") / (x * (total - marked - draws + x)).cast("double")
        return F.when(x == low, one).otherwise(last * ratio)

    whole = F.aggregate(
        values, F.struct(one.alias("last"), none.alias("sum")),
        lambda s, x: F.struct(weight(x, s["last"]).alias("last"), (s["sum"] + weight(x, s["last"])).alias("sum")),
        lambda s: s["sum"],
    )
    picked = F.aggregate(
        values, F.struct(one.alias("last"), (chance * whole).alias("sum"), low.alias("pick")),
        lambda s, x: F.struct(
            weight(x, s["last"]).alias("last"), (s["sum"] - weight(x, s["last"])).alias("sum"), F.when(s["sum"] >= 0, x).otherwise(s["pick"]).alias("pick")
        ),
        lambda s: s["pick"],
    )
    return F.least(picked, F.greatest(low, high))


def shuffled_shards(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus itself: documents once per copy, by shard and shuffled within it.

    Adds no column; rows of one shard lie in one partition in random order.
    """
    copies = mix.where("size(copies) > 0").select(F.col("doc_id").alias("mix_id"), F.explode("copies").alias("copy")).distinct()
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies["mix_id"]))
        .repartition(F.col("copy.shard"))
        .sortWithinPartitions("copy.shard", "copy.position")
        .select(*[docs[c] for c in docs.columns])
    )
