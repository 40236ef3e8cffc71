"""Mixing sources to target weights with exact quotas of blocks.

Documents of a source get random places and are cut into blocks by place. Each
source's target decides how many of its blocks are drawn, whole passes
first. Documents too long for what is left of the target are skipped. A splitting tree then shares the block quotas among output shards: every
node halves its blocks at random, which for each source is a multivariate
hypergeometric draw, until the leaves hold exact quotas. A shard takes the next
blocks of each source, disjoint from all others, and shuffles them locally.

Everything is DataFrame and SQL functions. Texts are read to measure them and
once more for the result; what is decided in between are small tables of
sources and of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskhouse.llm.columns import beside_others
from deskhouse.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a block, on average, and blocks that are summed up together first.
BLOCK_DOCUMENTS, BLOCKS_TOGETHER = 256, 1024
#: How often a document may be drawn.
MOST_PASSES = 3
#: Binary levels of the splitting tree: 2 ** LEVELS shards.
LEVELS = 6
WEIGHTS = (5, 2, 1)
#: A target counts as reached when no more than this part of it is missing.
NEAR = 0.001
SEED = 17


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that is fixed by the parts."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 40)) / float(1 << 40)


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take turns at the weights in the order of their names, null last,
    and split ``share`` of all sizes by weight. No target exceeds
    ``MOST_PASSES`` times its source; what is cut goes to the others by weight.
    With the sources in the order in which they reach that limit, one factor
    for all weights follows from running sums.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    named = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(named) - 1) % len(weights))) \
        .withColumn("most", F.col("source_size") * float(MOST_PASSES))
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    factor = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    # The first source that stays below its limit sets the factor for all.
    valid = F.when(F.col("factor") * F.col("weight") <= F.col("most"), F.struct("turn", "factor"))
    return ranked.withColumn("factor", factor).withColumn("turn", F.row_number().over(filled)) \
        .withColumn("factor", F.min(valid).over(everything)["factor"]) \
        .withColumn("target", F.least("most", F.coalesce(F.col("factor") * F.col("weight"), "most"))) \
        .select("source", "source_size", "documents", "target")


def hypergeometric(blocks: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` out of ``blocks`` blocks are among the ``marked`` ones.

    Inverts the distribution over the outcomes within eight standard
    deviations, with relative weights built from the ratio of neighbours.
    """
    total = F.greatest(blocks, F.lit(1)).cast("double")
    mean = drawn * marked / total
    spread = 8 * F.sqrt(mean * (1 - marked / total) + 1)
    first = F.greatest(F.lit(0), drawn - (blocks - marked), F.floor(mean - spread)).cast("long")
    last = F.least(marked, drawn, F.ceil(mean + spread)).cast("long")
    outcomes = F.sequence(first, F.greatest(first, last))
    ratio = lambda k: (marked - k) * (drawn - k) / ((k + 1.0) * F.greatest(blocks - marked - drawn + k + 1, F.lit(1)))
    weight = F.aggregate(outcomes, F.struct(F.lit(1.0).alias("next"), F.lit(0.0).alias("sum")), lambda s, k: F.struct(
        (s["next"] * ratio(k)).cast("double").alias("next"), (s["sum"] + s["next"]).alias("sum")), lambda s: s["sum"])
    begin = F.struct(F.lit(1.0).alias("next"), (uniform * weight).alias("left"), first.alias("outcome"))
    return F.aggregate(outcomes, begin, lambda s, k: F.struct(
        (s["next"] * ratio(k)).cast("double").alias("next"), (s["left"] - s["next"]).alias("left"),
        F.when(s["left"] >= 0, k).otherwise(s["outcome"]).alias("outcome")), lambda s: s["outcome"])


def split_quotas(quotas: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Share block quotas (``source``, ``blocks``) exactly among ``2 ** levels`` shards.

    Returns per source ``ends``: for each shard in order, the number of the
    source's blocks that it and the shards before it take.
    """
    listed = F.sort_array(F.collect_list(F.struct(F.coalesce("source", F.lit("")).alias("name"),
                                                  F.col("source").isNull().alias("missing"), "blocks")))
    tree = quotas.agg(listed.alias("sources")).select(
        F.lit(0).alias("node"), "sources", F.transform("sources", lambda s: s["blocks"]).alias("blocks"))
    for level in range(levels):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b)
        begin = F.struct(F.col("total").alias("rest"), F.floor(F.col("total") / 2).alias("room"),
                         F.array().cast("array<bigint>").alias("left"))

        def draw(state: Column, blocks: Column) -> Column:
            place = _uniform(F.lit(level), F.col("node"), F.size(state["left"]))
            taken = hypergeometric(state["rest"], blocks, state["room"], place)
            return F.struct((state["rest"] - blocks).alias("rest"), (state["room"] - taken).alias("room"),
                            F.array_append(state["left"], taken).alias("left"))

        tree = tree.withColumn("total", total) \
            .withColumn("left", F.aggregate("blocks", begin, draw, lambda state: state["left"])) \
            .withColumn("right", F.zip_with("blocks", "left", lambda b, left: b - left)) \
            .select("sources", F.posexplode(F.array("left", "right")).alias("side", "blocks"),
                    F.col("node").alias("parent")) \
            .select((F.col("parent") * 2 + F.col("side")).alias("node"), "sources", "blocks")
    shares = tree.select("node", F.explode(F.arrays_zip("sources", "blocks")).alias("part")) \
        .select("node", F.col("part.sources.name").alias("name"), F.col("part.sources.missing").alias("missing"),
                F.col("part.blocks").alias("blocks"))
    by_source = shares.groupBy("name", "missing").agg(F.sort_array(F.collect_list(F.struct("node", "blocks"))).alias("own"))
    begin = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("ends"))
    ends = F.aggregate("own", begin, lambda s, x: F.struct(
        (s["sum"] + x["blocks"]).alias("sum"), F.array_append(s["ends"], s["sum"] + x["blocks"]).alias("ends")),
        lambda s: s["ends"])
    return by_source.select(F.when(~F.col("missing"), F.col("name")).alias("source"), ends.alias("ends"))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null being a source of its own."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _draw_next(placed: DataFrame, state: DataFrame, folder: str) -> DataFrame:
    """Go on drawing each source of ``state`` from block ``low``, until the next document would exceed ``rest``.

    Documents longer than ``rest`` are skipped. All others are drawn, up to the
    block in which their running sum passes ``rest``; there the largest that
    still fit are drawn first. Returns the state after that.
    """
    spark = placed.sparkSession
    at = state.select("source", "low", "rest")
    fitting = _same_source(placed, at).filter((F.col("block") >= F.col("low")) & (F.col("size") <= F.col("rest")))
    fitting.groupBy("source", "block").agg(F.sum("size").alias("size")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks").withColumn("group", F.floor(F.col("block") / BLOCKS_TOGETHER))

    def reach(parts: DataFrame, at: DataFrame, key: str) -> DataFrame:
        """The part in which the running sum of sizes passes ``rest``, and what is left of ``rest`` there."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(key))
        found = _same_source(parts.withColumn("sum", running), at)
        return found.filter((F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("size") <= F.col("rest"))) \
            .select("source", key, (F.col("rest") - F.col("sum") + F.col("size")).alias("rest"))

    group = reach(blocks.groupBy("source", "group").agg(F.sum("size").alias("size")), at.select("source", "rest"), "group")
    within = _same_source(blocks, group.select("source", F.col("group").alias("border_group"))) \
        .filter(F.col("group") == F.col("border_group")).select("source", "block", "size")
    border = reach(within, group.select("source", "rest"), "block").withColumnRenamed("block", "border")
    border.write.parquet(f"{folder}/borders")
    border = spark.read.parquet(f"{folder}/borders")

    # Equal rows share a place and are drawn together.
    last = _same_source(placed, border).filter(F.col("block") == F.col("border")) \
        .groupBy("source", "border", "rest", "place").agg(F.sum("size").alias("size"))
    begin = F.struct(F.col("rest").alias("rest"), F.array().cast("array<double>").alias("picked"))
    fits = lambda s, d: (d["size"] <= s["rest"]) & (d["size"] > 0)
    ended = last.groupBy("source", "border", "rest") \
        .agg(F.sort_array(F.collect_list(F.struct("size", "place")), asc=False).alias("docs")) \
        .select("source", "border", F.aggregate("docs", begin, lambda s, d: F.struct(
            F.when(fits(s, d), s["rest"] - d["size"]).otherwise(s["rest"]).alias("rest"),
            F.when(fits(s, d), F.array_append(s["picked"], d["place"])).otherwise(s["picked"]).alias("picked"))).alias("end"))
    # Without a border, everything that fits is drawn.
    sums = blocks.groupBy("source").agg(F.sum("size").alias("sum"))
    high = F.coalesce("border", "blocks")
    run = F.struct("low", high.alias("high"), F.col("rest").alias("most"))
    return _same_source(_same_source(state, ended, "left"), sums, "left").select(
        "source", "target", "blocks", F.least(high + 1, "blocks").alias("low"),
        F.coalesce("end.rest", F.col("rest") - F.coalesce("sum", F.lit(0))).alias("rest"),
        F.array_append("runs", run).alias("runs"),
        F.concat("picked", F.coalesce("end.picked", F.array().cast("array<double>"))).alias("picked"))


def plan_mix(sized: DataFrame, folder: str, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
             levels: int = LEVELS) -> DataFrame:
    """Decide per source what is drawn, from ``source``, ``size`` and ``place`` of all documents.

    Returns one row per source: ``source_size``, ``target``, ``blocks``,
    ``passes`` (whole ones) and ``ends`` of the shards. The last pass draws
    the documents of at most ``most`` words in the blocks from ``low`` up to
    ``high`` of each of the ``runs``, and the places ``picked``. It goes on
    until the target is nearly reached or nothing that is left fits.
    """
    spark = sized.sparkSession
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    passes = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_PASSES))
    sources = weighted_targets(sizes, weights, share) \
        .withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS)).withColumn("passes", passes) \
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    placed = _same_source(sized, sources.select("source", "blocks")) \
        .withColumn("block", F.floor(F.col("place") * F.col("blocks"))).drop("blocks")
    state = sources.select("source", "target", "blocks", F.lit(0).cast("long").alias("low"), "rest",
                           F.array().cast("array<struct<low:bigint,high:bigint,most:bigint>>").alias("runs"),
                           F.array().cast("array<double>").alias("picked"))
    # Each step leaves less than the shortest document that it had to skip.
    step, missing = 0, F.col("rest") > 0
    while not state.filter(missing).isEmpty():
        _draw_next(placed, state.filter(missing), f"{folder}/{step}").unionByName(state.filter(~missing)) \
            .write.parquet(f"{folder}/{step}/state")
        state = spark.read.parquet(f"{folder}/{step}/state")
        step, missing = step + 1, (F.col("rest") > NEAR * F.col("target")) & (F.col("low") < F.col("blocks"))

    drawn = _same_source(sources.drop("rest"), state.select("source", "low", "runs", "picked"))
    quotas = drawn.select("source", (F.col("passes") * F.col("blocks") + F.greatest("low", F.lit(1))).alias("blocks"))
    _same_source(drawn.drop("low"), split_quotas(quotas, levels)).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, levels: int = LEVELS) -> DataFrame:
    """Add to every document how the mix draws it; all rows and columns are kept.

    New columns: ``size`` in words, ``source_size`` and ``target`` of its
    source, and ``draws``, an array of ``shard`` and ``position``, one for each
    time the document is drawn, none to three. A null source is a source of its
    own, null texts have no words and follow their block, and equal rows are
    drawn together. The same input gives the same mix.
    """
    taken = {"size", "source_size", "target", "draws"} & set(docs.columns)
    docs = docs.drop(*taken)
    folder = new_workspace(docs.sparkSession, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = _uniform(F.col("doc_id"), F.col("text"))
    docs.select("source", size.alias("size"), place.alias("place")).write.parquet(f"{folder}/sizes")
    plan = plan_mix(docs.sparkSession.read.parquet(f"{folder}/sizes"), folder, weights, share, levels)

    plan = plan.select("source", "source_size", "target", F.struct("blocks", "passes", "runs", "picked", "ends").alias("_plan"))
    drawn = _same_source(docs.withColumn("size", size).withColumn("_place", place), plan) \
        .withColumn("_block", F.floor(F.col("_place") * F.col("_plan.blocks")))
    in_run = lambda r: (F.col("_block") >= r["low"]) & (F.col("_block") < r["high"]) & (F.col("size") <= r["most"])
    again = F.exists("_plan.runs", in_run) | F.array_contains("_plan.picked", F.col("_place"))
    count = F.col("_plan.passes") + again.cast("long")

    def draw(i: Column) -> Column:
        number = i * F.col("_plan.blocks") + F.col("_block")
        return F.struct(F.size(F.filter("_plan.ends", lambda end: end <= number)).alias("shard"),
                        _uniform(F.col("_place"), i).alias("position"))

    draws = F.transform(F.filter(F.sequence(F.lit(0), F.lit(MOST_PASSES)), lambda i: i < count), draw)
    return drawn.withColumn("draws", draws).drop("_place", "_plan", "_block")


def mixed_documents(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The drawn documents, repeated as often as drawn, one task and random order per shard.

    Their columns stay as they were, whatever their names. Equal rows are drawn
    together, a null source is one of its own, and an empty table stays empty.
    """
    def draw(plain: DataFrame) -> DataFrame:
        mixed = mix_documents(plain, levels=levels).withColumn("_draw", F.explode("draws"))
        return mixed.repartition(2 ** levels, "_draw.shard").sortWithinPartitions("_draw.shard", "_draw.position")

    return beside_others(docs, ["doc_id", "source", "text"], draw)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.size("draws")).alias("taken"))
