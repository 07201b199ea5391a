"""Mixing the sources of a corpus to target weights, in built-in functions only.

A source's documents fall into blocks of about equal size, and the mix draws
whole blocks. What each source gives is settled first (its target); the blocks it
gives are then dealt over the output shards by a splitting tree. The root holds
all sources' block counts, and each node hands a random half of its blocks to
each child, drawn without replacement, so that the counts follow the multivariate
hypergeometric distribution. Every shard thus gets an exact quota from every
source, as a full shuffle would give, while only counts pass through the tree.
Shards then take disjoint runs of each source's permuted blocks and shuffle their
own rows.

All choices follow from hashes of the seed and the document id: reruns agree.
Rows with the same id stay together. A null source is a source of its own; empty
documents have no words and come along with their block. A source without words
gives nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.pairs import small_side
from shopscope.session import checkpointed
from shopscope.sources.tables import table_path

CELLS = 1 << 20  # cells of each source, from which its blocks are made
LEAST_SHARDS = 64
SHARD_WORDS = 1 << 25  # words in an output shard of a large corpus, about
SHARD_BLOCKS = 64  # blocks for each shard, in the whole corpus; a source has its share of them, one at least


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int = 3) -> DataFrame:
    """``source, size, target``: shares of the whole size by weight, none above ``repeats`` times its source.

    ``sizes`` has ``source, size``, ``weights`` has ``source, weight``; a source
    without a weight gets nothing. What a source cannot take is shared by the
    others by weight. So each gets its limit or the same amount for each unit of
    weight; ordered by limit for a unit, those at their limit come first.
    """
    sizes = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    shares = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    shares = shares.fillna({"weight": 0.0}).withColumn("most", F.col("size") * F.lit(float(repeats)))
    every = Window.partitionBy()  # one row for each source
    order = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shares = shares.withColumn("level", F.try_divide(left, weight_left))
    shares = shares.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))
    return shares.select("source", "size", F.coalesce(target, F.lit(0.0)).alias("target"))


# The blocks of a node that go to its left child, by source. It passes through the
# blocks one by one; each goes left with the chance that the left child's free
# places are of all places left.
LEFT_SHARE = """
aggregate(
  draws,
  named_struct('free', total * (middle - low) div (high - low), 'rest', total, 'taken', cast(array() AS array<bigint>)),
  (state, n) -> transform(
    array(aggregate(
      if(n > 0, sequence(1L, n), cast(array() AS array<bigint>)),
      named_struct('free', state.free, 'rest', state.rest),
      (s, i) -> named_struct(
        'free', s.free - if(shiftrightunsigned(xxhash64({seed}, low, high, s.rest), 11) / pow(2, 53) * s.rest < s.free, 1L, 0L),
        'rest', s.rest - 1))),
    after -> named_struct('free', after.free, 'rest', after.rest, 'taken', concat(state.taken, array(state.free - after.free)))
  )[0],
  state -> state.taken)
"""
CHILDREN = """
inline(if(high - low = 1, array(named_struct('low', low, 'high', high, 'draws', draws)), array(
  named_struct('low', low, 'high', middle, 'draws', taken),
  named_struct('low', middle, 'high', high, 'draws', zip_with(draws, taken, (a, b) -> a - b)))))
"""


def shard_quotas(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard, source_no, quota`` from ``source_no, draws``, by the splitting tree."""
    nodes = counts.selectExpr("struct(source_no, draws) AS x").agg(F.sort_array(F.collect_list("x")).alias("x")).selectExpr(
        "x.source_no AS sources", "0 AS low", f"{shards} AS high", "x.draws AS draws")
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.selectExpr("*", "int((low + high) / 2) AS middle", "aggregate(draws, 0L, (a, b) -> a + b) AS total")
        nodes = nodes.selectExpr("*", f"{LEFT_SHARE.format(seed=seed)} AS taken").selectExpr("sources", CHILDREN)
    return nodes.selectExpr("low AS shard", "inline(arrays_zip(sources, draws))").toDF("shard", "source_no", "quota")


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column | None = None, repeats: int = 3,
                shards: int | None = None, seed: int = 17) -> DataFrame:
    """The rows of the mix: ``docs`` with ``mix_shard`` and ``mix_pass``, a repeated document once for each pass.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` counts a document's words
    (those of ``text`` unless given). All of a source's blocks are taken once
    before any is taken again, and of its last block the documents that bring it
    near its target. Rows lie in one partition for each shard, shuffled. The number of
    shards, unless given, and of blocks grows with the corpus.
    """
    size = word_count("text") if size is None else size
    names = [c for c in docs.columns if c not in ("mix_shard", "mix_pass")]
    spot = F.xxhash64(F.lit(seed), F.col("doc_id"))
    keyed = docs.select(F.struct(*names).alias("_row"), "source", F.pmod(spot, F.lit(CELLS)).alias("cell"),
                        F.xxhash64(F.lit(seed + 1), F.col("doc_id")).alias("spot"), size.alias("size"))

    cells = checkpointed(keyed.groupBy("source", "cell").agg(F.sum("size").alias("size")))
    words = cells.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(LEAST_SHARDS, 1 + int(words) // SHARD_WORDS)
    of_all = F.col("size") / F.sum("size").over(Window.partitionBy())
    sources = small_side(source_targets(cells, weights, repeats).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        F.greatest(F.lit(1), F.round(of_all * shards * SHARD_BLOCKS)).cast("long").alias("blocks")))

    def in_blocks(rows: DataFrame) -> DataFrame:
        block = F.floor(F.col("cell") * F.col("blocks") / CELLS).alias("block")
        return rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select("*", block)

    # the permuted blocks of each source, end to end and once for each pass, up to its target
    of_source = Window.partitionBy("source_no")
    order = of_source.orderBy(F.xxhash64(F.lit(seed), "source_no", "block"))
    blocks = in_blocks(cells).groupBy("source_no", "source_size", "target", "block").agg(F.sum("size").alias("size"))
    passes = (
        blocks.filter("size > 0").withColumn("start", F.sum("size").over(order) - F.col("size"))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("room", F.col("target") - F.col("mix_pass") * F.col("source_size") - F.col("start"))
    )
    # where the next block is larger than the room left, the best fitting one of those not yet taken closes the pass
    closing = F.max(F.when((F.col("room") > 0) & (F.col("room") < F.col("size")), F.struct("mix_pass", "room"))).over(of_source)
    passes = passes.withColumn("closing", closing).withColumn("whole", F.col("room") >= F.col("size"))
    misfit = F.when(~F.col("whole") & (F.col("mix_pass") == F.col("closing.mix_pass")), F.abs(F.col("size") - F.col("closing.room")))
    fits = F.row_number().over(of_source.orderBy(misfit.asc_nulls_last(), "start")) == 1
    draws = (
        passes.withColumn("closes", fits & misfit.isNotNull()).filter("whole or closes")
        .withColumn("draw", F.row_number().over(of_source.orderBy("mix_pass", "start")).cast("long"))
        .withColumn("cut", ~F.col("whole") & (F.col("closing.room") < F.col("size")))
    )
    draws = checkpointed(draws.select("source_no", "block", "mix_pass", "draw", F.col("closing.room").alias("room"), "cut"))

    # of the one block that a source takes in part: the last spot that still belongs to the mix
    parts = small_side(draws.filter("cut").select(F.col("source_no").alias("_no"), F.col("block").alias("_block"), "room"))
    spots = in_blocks(keyed.select("source", "cell", "spot", "size")).join(
        parts, (F.col("source_no") == F.col("_no")) & (F.col("block") == F.col("_block")))
    spots = spots.groupBy("source_no", "spot").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    middle = F.sum("size").over(Window.partitionBy("source_no").orderBy("spot")) - F.col("size") / 2
    last = spots.withColumn("middle", middle).filter("middle < room").groupBy("source_no").agg(F.max("spot").alias("last"))

    quotas = shard_quotas(draws.groupBy("source_no").agg(F.count(F.lit(1)).alias("draws")), shards, seed).filter("quota > 0")
    quotas = quotas.withColumn("until", F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard")))
    dealt = quotas.withColumn("draw", F.explode(F.sequence(F.col("until") - F.col("quota") + 1, "until")))
    plan = small_side(
        draws.join(dealt, ["source_no", "draw"]).join(last, "source_no", "left")
        .select(F.col("source_no").alias("_no"), F.col("block").alias("_block"), "mix_pass", F.col("shard").alias("mix_shard"),
                F.when(~F.col("cut"), F.lit(2**63 - 1)).otherwise(F.col("last")).alias("last")))
    rows = in_blocks(keyed.select("_row", "source", "cell", "spot")).join(
        plan, (F.col("source_no") == F.col("_no")) & (F.col("block") == F.col("_block")) & (F.col("spot") <= F.col("last")))
    return (
        rows.select("_row", "mix_shard", "mix_pass", "spot")
        .repartitionById(shards, F.col("mix_shard"))
        .sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "spot", "mix_pass")).select("_row.*", "mix_shard", "mix_pass")
    )


def cycling_weights(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source, weight``: the given weights in turn, over the sources in code point order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of a dataset folder's sources takes of each document, in words.

    Rows that share a document id count as one document.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    docs = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    weights = checkpointed(cycling_weights(docs))
    mixed = mix_sources(docs, weights, F.col("size"))
    taken = docs.select("*", F.lit(0).cast("long").alias("taken")).unionByName(
        mixed.select("doc_id", "source", F.lit(0).cast("long").alias("size"), F.col("size").alias("taken")))
    taken = taken.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    targets = small_side(source_targets(docs, weights).select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target"))
    return taken.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
