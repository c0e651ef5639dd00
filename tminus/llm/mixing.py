"""Mix sources to target weights along a time-varying curriculum.

Every source has a schedule: its weight as a piecewise linear function of
training progress, from 0 to 1.  The area under a schedule is the source's
share of the training words; the shape says when they are wanted.  Documents
of a source are taken in a fixed random order, again and again, until the
source's target is met; the words taken so far, looked up in the inverse of
the cumulative schedule, give each copy its position in training.

Only ids and sizes are shuffled.  A source may hold any part of the corpus:
its running total is taken in buckets of the random order, whose totals are
summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tminus.llm.staging import documents, staged

WORD = r"[^\x20\x09-\x0D]+"

#: Schedules with areas 1, 2 and 3: one fades out, one is even, one grows. Together they ask for words evenly.
FADING = [(0.0, 1.5), (1.0, 0.5)]
EVEN = [(0.0, 2.0), (1.0, 2.0)]
GROWING = [(0.0, 2.5), (1.0, 3.5)]

#: log2 of the buckets that a source's random order is cut into.
BUCKET_BITS = 12


def schedule(knots: list[tuple[float, float]]) -> Column:
    """A literal schedule from (progress, weight) pairs, progress rising from 0 to 1."""
    parts, area = [], 0.0
    for (at, weight), (until, later) in zip(knots, knots[1:]):
        parts.append(
            F.struct(
                F.lit(float(at)).alias("at"),
                F.lit(float(weight)).alias("weight"),
                F.lit((later - weight) / (until - at)).alias("slope"),
                F.lit(area).alias("before"),
            )
        )
        area += (until - at) * (weight + later) / 2
    return F.struct(F.lit(area).alias("area"), F.array(*parts).alias("parts"))


def progress_at(plan: Column, area: Column) -> Column:
    """Progress at which the area under a schedule reaches ``area``: its inverse integral."""
    part = F.element_at(F.filter(plan["parts"], lambda p: p["before"] <= area), -1)
    rest = area - part["before"]
    root = F.sqrt(F.greatest(part["weight"] * part["weight"] + 2 * part["slope"] * rest, F.lit(0.0)))
    return F.least(part["at"] + F.coalesce(F.try_divide(2 * rest, part["weight"] + root), F.lit(0.0)), F.lit(1.0))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` times its size.

    ``sources`` has ``source_size`` and ``plan``.  What a full source leaves is
    shared again by weight.  The level (words per unit of weight) only rises, so
    the loop ends; each step moves three sums to the driver, whatever the number of sources.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("plan.area")
    level = 0.0
    while True:
        full = cap <= F.lit(level) * weight
        total, held, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))
        ).first()
        if not free:
            break
        higher = (total - (held or 0.0)) / free
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.lit(level) * weight))


def mix(docs: DataFrame, plans: DataFrame, max_repeats: int = 3) -> DataFrame:
    """How often and where in training each document is taken.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``plans`` has one row per
    source with its ``plan`` (see :func:`schedule`).  Returned are these columns with
    ``source_size``, ``target``, ``copies``, ``taken`` (size times copies) and
    ``positions`` (ascending).  Documents not taken have 0 copies.  A null source
    is a source of its own; one without a plan has weight 0.  Documents without words
    follow their place in the order; if a source has no words, none is taken.
    Whole documents are taken, so a source misses its target by half a document at most.
    """
    order = F.xxhash64(F.lit(7), "doc_id")
    rows = docs.select("doc_id", "source", "size").withColumn("order", order)
    rows = rows.withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS))
    sums = staged(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mixing")

    plan_of = plans.select(F.col("source").alias("of"), "plan")
    sources = sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    none = schedule([(0.0, 0.0), (1.0, 0.0)])
    sources = sources.join(plan_of, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", F.coalesce("plan", none).alias("plan")
    )
    targets = source_targets(staged(sources, "mixing"), max_repeats)

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    buckets = buckets.join(
        targets.select(F.col("source").alias("of"), "source_size", "plan", "target"),
        F.col("source").eqNullSafe(F.col("of")),
    ).select(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"), "bucket_start", "source_size", "plan", "target")

    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(inside)).join(
        buckets, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))
    )
    middle = F.col("bucket_start") + F.col("upto") - F.col("size") / 2
    copies = F.when(
        F.col("source_size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))
    ).otherwise(0)
    rows = rows.withColumn("middle", middle).withColumn("copies", F.least(copies, F.lit(max_repeats)).cast("int"))
    share = lambda k: (F.col("middle") + k * F.col("source_size")) / F.col("target") * F.col("plan.area")
    positions = F.when(
        F.col("copies") > 0,
        F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: progress_at(F.col("plan"), share(k))),
    ).otherwise(F.array().cast("array<double>"))
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), positions.alias("positions"),
    )


def sized(docs: DataFrame) -> DataFrame:
    """Ids, sources and sizes in words, written once: the texts are read a single time."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return staged(docs.select("doc_id", "source", size.alias("size")), "mixing")


def repeating_plans(docs: DataFrame) -> DataFrame:
    """Plans of areas 1, 2, 3, 1, ... for the sources in order of their names, null last."""
    names = docs.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    plan = F.when(rank == 1, schedule(FADING)).when(rank == 2, schedule(EVEN)).otherwise(schedule(GROWING))
    return names.select("source", plan.alias("plan"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all ``documents``, in order of each one's first position in training.

    Sources are weighted 1, 2 and 3 in turn and repeated three times at most.
    Documents not taken come last, with 0 words taken and no position.
    """
    docs = sized(documents(spark, root))
    return (
        mix(docs, repeating_plans(docs))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``source``, ``text``, ...) as the mix takes them, with their ``position`` in training.

    Positions go from 0 to 1.  A document taken twice is there twice; one not taken is left out.  The rows themselves are in no
    order, as files would not keep it; whoever reads them for training sorts by ``position``, then ``doc_id``.
    """
    slim = sized(docs)
    taken = mix(slim, repeating_plans(slim)).where("copies > 0")
    taken = taken.select(F.col("doc_id").alias("_of"), F.explode("positions").alias("_position"))
    columns = [c for c in docs.columns if c != "position"]
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_of")))
    return rows.select(*columns, F.col("_position").alias("position"))
