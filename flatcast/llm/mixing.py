"""Mix the sources of a corpus to target weights by repeating and leaving out documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatcast.functions.draws import uniform
from flatcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that settle their fractions among themselves in one array.
GROUP = 128
#: A table of sources up to this size is broadcast; a larger one is joined by salted keys.
BROADCAST_BYTES = 8 << 20
SALTS = 16


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Share the corpus's whole size among its sources by weight, none getting over `most` times its own.

    sources: source (distinct, may be null) and source_size.  Weights go to sources in binary order, null
    last, and start anew after the last one.  What a source can't take is shared by the others, again by
    weight.  So every target is the smaller of a source's bound and its weight times one common level; the
    level is the largest that any number of bounded sources, taken in the order they fill up, leaves.
    Adds target.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select("source", "source_size", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights) + 1).alias("weight"),
                             (F.col("source_size") * float(most)).alias("bound"))
    filled = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    return levels.select("source", "source_size", F.least("bound", F.max("level").over(Window.partitionBy()) * F.col("weight")).alias("target"))


def with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Join rows with the targets of their sources, whatever share of the rows one source holds."""
    targets = targets.withColumnRenamed("source", "_source")
    size = targets.agg(F.sum(F.coalesce(F.octet_length("_source"), F.lit(0)) + 64)).first()[0] or 0
    same = F.col("source").eqNullSafe(F.col("_source"))
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(targets), same).drop("_source")
    salted = targets.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod("draw", F.lit(SALTS)).cast("int")).join(salted, same & (F.col("salt") == F.col("_salt"))).drop("_source", "salt", "_salt")


def _settle(rows: Column, seed: int, last: bool) -> Column:
    """Pair the rows of an array until at most one has a fraction left.

    Two documents hand words from one to the other until one is taken wholly or not at all, and the other
    goes on.  Their common sum stays.  The direction is drawn so that both keep their expected number of
    copies.  In a source's `last` array, the larger come first and each keeps the direction it drew until
    it is settled, so that what is left over at the end is part of a small document.
    """
    def entered(row: Column, p: Column) -> Column:
        return F.struct(row["draw"].alias("draw"), row["size"].alias("size"), p.alias("p"), (uniform(seed, "enter", row["draw"]) < p).alias("rises"), row["unit"].alias("unit"))

    def fight(state: Column, row: Column) -> Column:
        one = state["open"]
        up = F.least((1 - one["p"]) * one["size"], row["p"] * row["size"])
        down = F.least(one["p"] * one["size"], (1 - row["p"]) * row["size"])
        rises = one["rises"] if last else uniform(seed, "pair", one["draw"], row["draw"]) * (up + down) < down
        settles = F.when(rises, (1 - one["p"]) * one["size"] <= row["p"] * row["size"]).otherwise(one["p"] * one["size"] <= (1 - row["p"]) * row["size"])
        moved = F.when(rises, up).otherwise(-down)
        bounded = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        still_open = F.struct(one["draw"].alias("draw"), one["size"].alias("size"), bounded(one["p"] + moved / one["size"]).alias("p"), one["rises"].alias("rises"), one["unit"].alias("unit"))
        done = F.struct(F.when(settles, one["unit"]).otherwise(row["unit"]).alias("unit"), (settles == rises).cast("long").alias("extra"))
        return F.struct(F.when(settles, entered(row, bounded(row["p"] - moved / row["size"]))).otherwise(still_open).alias("open"), F.concat(state["settled"], F.array(done)).alias("settled"))

    first = F.element_at(rows, 1)
    none = F.filter(F.array(F.struct(first["unit"].alias("unit"), F.lit(0).cast("long").alias("extra"))), lambda _: F.lit(False))
    return F.aggregate(F.slice(rows, F.lit(2), F.size(rows)), F.struct(entered(first, first["p"]).alias("open"), none.alias("settled")), fight)


def mix_by_source(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often to take each document so that sources have their target shares of all words.

    docs: doc_id, source and text (any may be null), and other columns, which are not read.  A null text has
    no words.  All documents of a source should be taken target / source_size times.  The whole part of that
    is certain.  The fractions are settled by pairs, in arrays of about `GROUP` documents; the fractions left
    over from these meet in new arrays, until a source has one, which is rounded.  So a source's words miss
    its target by less than one document, and no document is taken more than `most` times.  The result
    depends on the rows and `seed` only.

    Returns doc_id, source, size (words), repeats, copies, source_size and target.  Rows equal in id, source
    and text come back as one; repeats is their number, and copies counts for all of them.
    """
    slim = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"))
    units = materialize(slim.groupBy("doc_id", "source", "size", "draw").agg(F.count("*").alias("repeats")))
    targets = materialize(source_targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size")), weights, most))
    expected = F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("repeats"), 9)
    rated = with_targets(units, targets).withColumn("expected", expected).withColumn("whole", F.floor("expected"))
    unit = F.struct("doc_id", "source", "size", "repeats", "source_size", "target", "whole").alias("unit")
    rated = rated.select("source", "draw", "size", (F.col("expected") - F.col("whole")).alias("p"), unit)

    settled = rated.where("p = 0").select("unit", F.lit(0).cast("long").alias("extra"))
    rest, groups = rated.where("p > 0"), units.count()
    while groups != 1:
        groups = max(1, -(-groups // GROUP))
        last = groups == 1
        order = F.struct(*([(-F.col("size")).alias("first")] if last else []), "draw", "size", "p", "unit")
        arrays = rest.groupBy("source", F.pmod("draw", F.lit(groups)).alias("bucket")).agg(F.sort_array(F.collect_list(order)).alias("rows"))
        done = materialize(arrays.select("source", _settle(F.col("rows"), seed, last).alias("r")))
        settled = settled.union(done.select(F.inline("r.settled")))
        rest = done.select("source", "r.open.draw", "r.open.size", "r.open.p", "r.open.unit")
    settled = settled.union(rest.select("unit", F.round("p").cast("long")))
    return settled.select("unit.doc_id", "unit.source", "unit.size", "unit.repeats", (F.col("unit.whole") + F.col("extra")).alias("copies"), "unit.source_size", "unit.target")
