"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. Within a source a document's expected
number of copies grows with its importance, up to a largest number of copies.
The whole part of that number is taken for certain. The rest is an inclusion
probability p, and documents are drawn by their Pareto rank: random odds
u / (1 - u) divided by inclusion odds p / (1 - p), lowest first (Rosén, "On
sampling with probability proportional to size", 1997). The sample has a fixed
size in words: ranks are accepted until the source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

#: Bins per pass of the search for the last accepted rank.
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def length_importance(words: Column) -> Column:
    """Importance that grows by one with each doubling of the length: short fragments are drawn less often."""
    return F.floor(F.log2(words + 1)) + 1.0


def share_out(parts: DataFrame, groups: list[str], total: Column, weight: Column, limit: Column) -> DataFrame:
    """``parts`` with ``share``: each group's ``total`` dealt by weight, no part above its limit.

    What a limit cuts off goes to the other parts by weight, again and again
    until none is above. Sorted by limit per weight, the parts at their limit
    come first, so running sums give that end state directly.
    """
    filled = parts.withColumns({"__total": total.cast("double"), "__weight": weight.cast("double"), "__limit": limit.cast("double")})
    filled = filled.withColumn("__full_at", F.coalesce(F.try_divide("__limit", "__weight"), F.lit(0.0)))
    by_group = Window.partitionBy(*groups)
    order = by_group.orderBy("__full_at", *[c for c in parts.columns if c not in groups])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(F.col("__total") - F.coalesce(F.sum("__limit").over(before), F.lit(0.0)), F.sum("__weight").over(after))
    filled = filled.withColumn("__level", level)
    open_level = F.max(F.when(F.col("__full_at") > F.col("__level"), F.col("__level"))).over(by_group)
    share = F.when(F.col("__full_at") > F.col("__level"), open_level * F.col("__weight")).otherwise(F.col("__limit"))
    return filled.withColumn("share", F.least(share, "__limit")).drop("__total", "__weight", "__limit", "__full_at", "__level")


def _last_ranks(draws: DataFrame, needed: DataFrame) -> DataFrame:
    """``source, last_rank``: accepting ranks up to it brings each source nearest to its ``needed`` words.

    Each pass counts words in bins of the rank and narrows every source down
    to the bin in which its target is reached, until that holds one rank.
    """
    spans = needed.select("source", "needed", F.lit(0.0).alias("low"), F.lit(1.0).alias("high"), F.lit(0.0).alias("before"))
    while True:
        width = F.col("high") - F.col("low")
        inside = join_lookup(draws, spans, ["source"]).where(F.col("rank").between(F.col("low"), F.col("high")))
        place = F.when(width > 0, F.least(F.lit(RANK_BINS - 1), F.floor((F.col("rank") - F.col("low")) / width * RANK_BINS))).otherwise(0)
        bins = inside.groupBy("source", "needed", "before", place.alias("bin")).agg(
            F.sum("size").cast("double").alias("words"), F.min("rank").alias("low"), F.max("rank").alias("high")
        )
        running = Window.partitionBy("source").orderBy("bin")
        upto = bins.withColumn("upto", F.col("before") + F.sum("words").over(running))
        first_reached = F.when(F.col("upto") >= F.col("needed"), F.col("bin")).otherwise(2 * RANK_BINS - F.col("bin"))
        chosen = F.struct("needed", "low", "high", (F.col("upto") - F.col("words")).alias("before"), "words")
        chosen = upto.groupBy("source").agg(F.min_by(chosen, first_reached).alias("chosen"))
        spans = materialize(chosen.select("source", "chosen.*"), "mix-ranks")
        if spans.where(F.col("high") > F.col("low")).isEmpty():
            break
        spans = spans.drop("words")
    nearer_with = F.col("before") + F.col("words") - F.col("needed") <= F.col("needed") - F.col("before")
    just_below = F.col("low") * (1 - 1e-15)
    return spans.select("source", F.when(nearer_with, F.col("low")).otherwise(just_below).alias("last_rank"))


def mix_sources(
    docs: DataFrame,
    source_weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 17,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (words) and ``copies`` of each document in the mix.

    The mix holds ``share`` times the words of all documents. Sources in code
    point order, null last, get the weights in turn; a source's target stops
    at ``max_copies`` times its words. Documents without words get no copies.
    The draw depends on the seed, id and text alone, so reruns agree; rows
    that repeat both are drawn together. Columns that already have one of
    these names, or of the names used on the way (``certain``, ``chance``,
    ``last_rank``, ``mix_*``), are replaced.
    """
    size = word_count(F.col(text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) / float(1 << 53)
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"), uniform.alias("draw"))
    sized = materialize(sized.withColumn("importance", length_importance(F.col("size"))), "mix-sizes")

    classes = materialize(sized.groupBy("source", "importance").agg(F.sum("size").alias("class_size")), "mix-classes")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(source_weights)
    sources = classes.groupBy("source").agg(F.sum("class_size").alias("source_size")).select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in source_weights]), turn + 1).alias("weight"),
        (F.sum("source_size").over(Window.partitionBy()) * share).alias("mix_size"),
    )
    targets = share_out(sources, [], F.col("mix_size"), F.col("weight"), F.col("source_size") * max_copies)
    targets = materialize(targets.select("source", "source_size", F.col("share").alias("target")), "mix-targets")

    amount = F.col("class_size")
    expected = share_out(
        join_lookup(classes, targets, ["source"]), ["source"], F.col("target"), amount * F.col("importance"), amount * max_copies
    ).withColumn("expected", F.coalesce(F.try_divide("share", "class_size"), F.lit(0.0)))
    rates = materialize(
        expected.select(
            "source", "importance", "class_size", "source_size", "target",
            F.floor("expected").alias("certain"),
            (F.col("expected") - F.floor("expected")).alias("chance"),
        ),
        "mix-rates",
    )
    needed = rates.groupBy("source").agg((F.first("target") - F.sum(F.col("class_size") * F.col("certain"))).alias("needed"))

    def rank(draw: str) -> Column:
        odds = F.col(draw) / (1 - F.col(draw)) * (1 - F.col("chance")) / F.col("chance")
        return F.when(F.col("chance") > 0, odds / (1 + odds))

    draws = join_lookup(sized.where(F.col("size") > 0), rates.select("source", "importance", "chance"), ["source", "importance"])
    draws = draws.select("source", "size", rank("draw").alias("rank")).where(F.col("rank").isNotNull())
    last = _last_ranks(draws, materialize(needed, "mix-needed"))
    limits = join_lookup(rates, materialize(last, "mix-last-ranks"), ["source"], "left").select(
        F.col("source").alias("mix_source"), F.col("importance").alias("mix_importance"),
        "certain", "chance", "last_rank", "source_size", "target",
    )

    own = {"mix_source", "mix_importance", "mix_draw", "certain", "chance", "last_rank"}
    rows = docs.withColumns({"mix_source": F.col(source_col), "mix_draw": uniform, "size": size})
    rows = rows.withColumn("mix_importance", length_importance(F.col("size"))).drop("source_size", "target", "copies", "certain", "chance", "last_rank")
    mixed = join_lookup(rows, materialize(limits, "mix-limits"), ["mix_source", "mix_importance"], "left")
    drawn = F.coalesce(rank("mix_draw") <= F.col("last_rank"), F.lit(False)) & (F.col("size") > 0)
    return mixed.withColumn("copies", F.col("certain") + drawn.cast("bigint")).drop(*own)


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as many times as it has ``copies``, with the given columns."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*columns)
