"""Mixing sources to target weights with whole documents.

Each source gets a target of words.  Every document of a source first gets as many
certain whole copies as the target allows; the rest is drawn by Pareto order sampling:
documents are ranked by their random odds divided by their inclusion odds, and a fixed
number with the smallest ranks is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.common import stored

# Size bands per doubling of a document's size.  Narrow bands make the words of a fixed
# number of documents predictable.
BANDS_PER_DOUBLING = 4
# Documents ranked in one task at most, on average.
RANKED_TOGETHER = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Target size of each source: (source, source_size) -> plus ``target``.

    Sources take the weights in turn, by code point with null last.  They share the
    total size by weight; a target stops at ``max_copies`` times its source's size and
    what is over is shared among the others.  Sources are few, so one task orders them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources with little room for their weight reach their caps first.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    # What a unit of weight gets once the sources before this one are capped.
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (turn + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", level)
            .withColumn("capped", F.min(F.col("cap") <= F.col("level") * F.col("weight")).over(by_room))
            .withColumn("place", F.row_number().over(by_room))
            .withColumn("shared", F.min_by(F.when(~F.col("capped"), F.col("level")),
                                           F.when(~F.col("capped"), F.col("place"))).over(everything))
            .withColumn("target", F.when(F.col("capped"), F.col("cap"))
                        .otherwise(F.col("shared") * F.col("weight")))
            .select("source", "source_size", "target"))


def _draws_per_band(bands: DataFrame, seed: int) -> DataFrame:
    """How many documents each size band of a source gives beyond the certain copies.

    Bands are visited from long to short documents; what a whole number of documents
    leaves over or short is handed to the next band.  A source has at most a few hundred
    bands, whatever its number of documents.
    """
    drawn = "array<struct<band:int,docs:bigint,draws:bigint,lean:double,mean:double>>"
    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast(drawn).alias("out"))

    def visit(state: Column, band: Column) -> Column:
        goal = F.greatest(band.part * band.words + state.carry, F.lit(0.0))
        draws = F.least(F.floor(goal / band.mean + band.chance), band.docs)
        # Lean towards longer or shorter documents where that brings the drawn words to
        # the goal, with odds that stay between half and one and a half times the mean.
        bound = F.least(F.lit(0.5), F.lit(0.9) * (band.docs - draws) / F.greatest(draws, F.lit(1)))
        room = F.when(band.width > 0, bound * band.variance / band.width).otherwise(F.lit(0.0))
        shift = F.when(draws > 0, F.least(F.greatest(goal / draws - band.mean, -room), room)).otherwise(0.0)
        lean = F.when(band.variance > 0, shift / band.variance).otherwise(F.lit(0.0))
        taken = F.struct(band.band.alias("band"), band.docs.alias("docs"), draws.alias("draws"),
                         lean.alias("lean"), band.mean.alias("mean"))
        return F.struct((state.carry + band.part * band.words - draws * (band.mean + shift)).alias("carry"),
                        F.concat(state.out, F.array(taken)).cast(drawn).alias("out"))

    # Rounds up or down by chance near the middle only, which keeps small sources near their targets.
    chance = 0.3 + 0.4 * F.pmod(F.xxhash64("source", "band", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    listed = (bands
              .withColumn("item", F.struct(
                  (-F.col("band")).alias("order"), "band", "docs", "words", "mean",
                  "variance", "width", "part", chance.alias("chance")))
              .groupBy("source", "source_size", "target", "certain")
              .agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (listed
            .select("source", "source_size", "target", "certain",
                    F.explode(F.aggregate("items", start, visit).out).alias("b"))
            .select("source", "source_size", "target", "certain", "b.*"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (1, 2, 3),
                max_copies: int = 3, seed: int = 17) -> DataFrame:
    """Copies of each document that a mix of the sources takes.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is a document's size (null: 0).
    Returns doc_id, size, source_size, target, copies and taken (copies times size), one
    row for each row of ``docs``.  The same input gives the same mix, however it is
    partitioned.  Documents of size 0 are never taken; rows that are equal in id and size
    are drawn as separate documents; an empty table gives an empty result.
    """
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) * BANDS_PER_DOUBLING).cast("int")
    sized = stored(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
                   .withColumn("band", band), "mix_sizes")
    bands = (sized.groupBy("source", "band")
             .agg(F.sum(F.when(F.col("size") > 0, 1).otherwise(0)).alias("docs"), F.sum("size").alias("words"),
                  F.var_pop(F.when(F.col("size") > 0, F.col("size"))).alias("variance"),
                  (F.max("size") - F.min(F.when(F.col("size") > 0, F.col("size")))).alias("width")))
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (bands.withColumnRenamed("source", "band_source")
               .join(targets, F.col("band_source").eqNullSafe(F.col("source")))
               .withColumn("certain", F.floor(ratio + F.lit(1e-9)))
               .withColumn("part", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
               .withColumn("mean", F.greatest(F.col("words"), F.lit(1)) / F.greatest(F.col("docs"), F.lit(1))))
    plan = stored(_draws_per_band(planned, seed), "mix_plan")

    # Pareto order: random odds over inclusion odds.
    uniform = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    share = F.col("draws") / F.greatest("docs", F.lit(1))
    inclusion = F.least(F.greatest(share * (1 + F.col("lean") * (F.col("size") - F.col("mean"))),
                                   F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = uniform / (1 - uniform)
    plan = plan.withColumnRenamed("source", "plan_source").withColumnRenamed("band", "plan_band")
    ranked = (sized
              .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("band") == F.col("plan_band")))
              .withColumn("rank", odds / (inclusion / (1 - inclusion))))
    # Ranks are cut into ranges, so that a source or band of any size is ordered in parts.
    flat = F.col("rank") * share / (1 - share + 1e-9)
    ranked = ranked.withColumn("range", F.floor(flat / (1 + flat) * F.ceil(F.col("docs") / RANKED_TOGETHER)))
    drawable = (F.col("draws") > 0) & (F.col("size") > 0)
    ranges = (ranked.filter(drawable).groupBy("source", "band", "range").count()
              .withColumn("earlier", F.sum("count").over(
                  Window.partitionBy("source", "band").orderBy("range")) - F.col("count"))
              .select(F.col("source").alias("s"), F.col("band").alias("b"), F.col("range").alias("r"), "earlier"))
    place = F.row_number().over(Window.partitionBy("source", "band", "range")
                                .orderBy("rank", "doc_id", "size"))
    drawn = F.when(drawable & (F.col("earlier") + F.col("place") <= F.col("draws")), 1).otherwise(0)
    return (ranked
            .withColumn("range", F.when(drawable, F.col("range")).otherwise(-1 - F.pmod(F.hash("doc_id"), F.lit(4096))))
            .withColumn("place", place)
            .join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b"))
                  & (F.col("range") == F.col("r")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("certain") + drawn)
                        .otherwise(F.lit(0)).cast("long"))
            .select("doc_id", "size", "source_size", F.col("target"), "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, size: Column, **options) -> DataFrame:
    """``docs`` with each document as often as ``mix_sources`` takes it.

    Documents are told apart by doc_id and text, so ids may be null or shared, but no row may
    come twice.  All columns are returned.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc_id")
    taken = (mix_sources(docs.select(key, "source", size.alias("size")), F.col("size"), **options)
             .filter(F.col("copies") > 0).select("doc_id.*", "copies"))
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), row)
    return (keyed.join(taken, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("version")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
