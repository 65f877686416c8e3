"""Sharding by sampled splitters: range partitions of near equal size.

Records are ordered by a hash of their text, so equal texts are neighbours and
the order says nothing about the content. A size-weighted sample of the keys
gives quantile boundaries, which cut the order into many small ranges. Ranges
that turn out overfull are subdivided by text. Only a text whose copies alone
would overfill a range is dealt out row by row. Consecutive pieces then fill the
shards. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

#: Ranges per shard: a shard's size is off by about one range.
RANGES_PER_SHARD = 128
#: Most records a range should hold, so that one task can number them.
ROWS_PER_RANGE = 1_000_000
#: Sampled keys per boundary.
KEYS_PER_RANGE = 60


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for the record; null has no text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _splitters(keys: DataFrame, ranges: int) -> list[int]:
    """Ascending key boundaries of ``ranges`` ranges of equal bytes, from a size-weighted sample of keys."""
    total = keys.agg(F.sum("bytes")).first()[0] or 1
    chance = F.col("bytes") * (ranges * KEYS_PER_RANGE / total)
    uniform = (F.shiftrightunsigned(F.xxhash64("key", "id", F.lit(5)), 11) + 0.5) / float(1 << 53)
    sample = keys.where(uniform < chance)
    steps = [i / ranges for i in range(1, ranges)]
    bounds = sample.agg(F.percentile_approx("key", steps, F.lit(100 * ranges))).first()[0] or []
    return sorted(set(bounds))


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.lit(splitters).cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        there = F.get(bounds, (found + width - 1).cast("int"))
        return F.when(there <= key, found + width).otherwise(found)

    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), lambda found, width: step(found, width).cast("int"))


_PIECE = ["shard_range", "shard_copies", "shard_part"]


def _in_pieces(rows: DataFrame, common: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` (``shard_key``, ``shard_id``, ``shard_range``) with the piece that each one belongs to.

    A piece is a part of a range, or a part of the copies of one ``common`` text.
    """
    rows = join_lookup(join_lookup(rows, common, ["shard_key"], "left"), parts, ["shard_range"], "left")
    own = F.pmod(F.xxhash64("shard_id", F.lit(9)), F.col("copy_parts"))
    shared = F.pmod(F.xxhash64("shard_key", F.lit(9)), F.coalesce("range_parts", F.lit(1)))
    rows = rows.withColumn("shard_part", F.when(F.col("copy_parts").isNull(), shared).otherwise(own).cast("int"))
    return rows.withColumn("shard_copies", F.when(F.col("copy_parts").isNotNull(), F.col("shard_key"))).drop("copy_parts", "range_parts")


def _layout(pieces: DataFrame, shards: int) -> DataFrame:
    """For each piece its ``places``: from which row on it goes to which shard, and the slot of that row there.

    A piece goes to the shard in which its middle lies. Copies of a common text
    are all of one size, so a boundary within them falls on a row.
    """
    order, everything = Window.orderBy(*_PIECE), Window.partitionBy()
    total = F.sum("bytes").over(everything)
    sized = pieces.withColumns({"start": F.sum("bytes").over(order) - F.col("bytes"), "width": total / shards})
    last = F.lit(shards - 1)
    one = F.least(F.floor((F.col("start") + F.col("bytes") / 2) / F.col("width")), last)
    each = F.col("bytes") / F.col("rows")

    def first_row(shard: Column) -> Column:
        """The first row whose middle lies in the shard or beyond."""
        return F.greatest(F.ceil((shard * F.col("width") - F.col("start")) / each - 0.5), F.lit(0))

    low = F.least(F.floor(F.col("start") / F.col("width")), last)
    high = F.least(F.floor((F.col("start") + F.col("bytes")) / F.col("width")), last)
    spread = F.transform(
        F.sequence(low, high),
        lambda s: F.struct(
            s.cast("int").alias("shard"),
            F.when(s == low, F.lit(0)).otherwise(first_row(s)).cast("bigint").alias("row"),
            F.when(s == high, F.col("rows")).otherwise(F.least(first_row(s + 1), F.col("rows"))).cast("bigint").alias("stop"),
        ),
    )
    whole = F.array(F.struct(one.cast("int").alias("shard"), F.lit(0).cast("bigint").alias("row"), F.col("rows").cast("bigint").alias("stop")))
    placed = sized.select(*_PIECE, F.inline(F.when(F.col("shard_copies").isNull(), whole).otherwise(spread))).where("row < stop")
    rows = F.col("stop") - F.col("row")
    placed = placed.withColumn("slot", F.sum(rows).over(Window.partitionBy("shard").orderBy(*_PIECE)) - rows)
    return placed.groupBy(*_PIECE).agg(F.sort_array(F.collect_list(F.struct("row", "shard", "slot"))).alias("places"))


def assign_shards(docs: DataFrame, shards: int = 16, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``size`` in bytes, ``shard`` from 0 and ``slot``, gapless from 0 within each shard.

    Shards hold near equal bytes, whatever the number of records. Copies of a
    text come to the same shard unless they alone would fill a good part of one.
    Null texts count as one empty record each, and every row gets a slot of its
    own, repeated rows too. Rows are dealt to tasks by piece, ready to be written
    by shard. Columns with one of the three names are replaced, as are those
    whose names begin with ``shard_``.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    keys = docs.select(key.alias("key"), F.col(id_col).alias("id"), text_size(F.col(text_col)).alias("bytes"))
    keys = materialize(keys, "shard-keys")
    ranges = max(shards * RANGES_PER_SHARD, keys.count() // ROWS_PER_RANGE)
    splitters = _splitters(keys, ranges)
    bytes_of_all, rows_of_all = keys.agg(F.sum("bytes"), F.count(F.lit(1))).first()

    def parts_of(rows: DataFrame, column: str, name: str) -> DataFrame:
        """Values of ``column`` with more rows or bytes than two ranges should have, and into how many parts they are cut."""
        load = F.greatest(F.sum("bytes") / (bytes_of_all or 1), F.count(F.lit(1)) / (rows_of_all or 1))
        return rows.groupBy(column).agg(F.ceil(load * ranges / 2).cast("int").alias(name)).where(F.col(name) > 1)

    placed = keys.select(F.col("key").alias("shard_key"), F.col("id").alias("shard_id"), "bytes", _range_of(F.col("key"), splitters).alias("shard_range"))
    common = materialize(parts_of(placed, "shard_key", "copy_parts"), "shard-common-texts")
    others = join_lookup(placed, common, ["shard_key"], "left_anti")
    parts = materialize(parts_of(others, "shard_range", "range_parts"), "shard-parts")
    pieces = _in_pieces(placed, common, parts).groupBy(*_PIECE).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    layout = materialize(_layout(pieces, shards), "shard-layout")

    own = [c for c in docs.columns if c not in ("size", "shard", "slot") and not c.startswith("shard_")]
    rows = docs.select(*own, text_size(F.col(text_col)).alias("size"), key.alias("shard_key"), F.col(id_col).alias("shard_id"))
    rows = _in_pieces(rows.withColumn("shard_range", _range_of(F.col("shard_key"), splitters)), common, parts)
    rows = join_lookup(rows, layout, _PIECE)
    within = F.row_number().over(Window.partitionBy(*_PIECE).orderBy("shard_key", "shard_id")) - 1
    rows = rows.withColumn("shard_row", within)
    place = F.element_at(F.filter("places", lambda p: p["row"] <= F.col("shard_row")), -1)
    rows = rows.withColumn("shard_place", place)
    slot = F.col("shard_place.slot") + F.col("shard_row") - F.col("shard_place.row")
    return rows.select(*own, "size", F.col("shard_place.shard").alias("shard"), slot.cast("bigint").alias("slot"))
