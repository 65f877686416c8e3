"""Similar pairs kept as groups of identical sets and links between groups.

A group of m rows with the same set stands for m(m-1)/2 pairs, and a link
between two groups for the product of their sizes. Counts, means and the closest
pairs follow from the groups, so a page that was copied 100,000 times is
summarised without listing its five billion pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinpages.operators.joins import shuffle_join
from twinpages.operators.pairs import DEFAULT_TOP_K, closest_pairs
from twinpages.operators.set_groups import across_set_pairs, hot_sets, within_set_pairs
from twinpages.session import materialize

_SIDES = ("page_id_a", "title_a", "page_id_b", "title_b")


@dataclass
class FactoredPairs:
    """Rows ``members`` with the ``set_key`` of their set, and ``links`` (``key_a, key_b, jaccardDist``) between sets.

    ``sets`` has the size of each group. ``equal_sets`` says whether rows of the
    same set are pairs too. Rows with equal ids never pair.
    """

    members: DataFrame
    sets: DataFrame
    links: DataFrame
    equal_sets: bool = True
    id_col: str = "page_id"

    def expand(self, carry: list[str], members: DataFrame | None = None) -> DataFrame:
        """Every pair (of ``members`` only, if given) as ``{c}_a, {c}_b`` for the id and the ``carry`` columns, and ``jaccardDist``."""
        rows, hot = members or self.members, hot_sets(self.sets)
        pairs = across_set_pairs(rows, self.links, hot, self.id_col, carry, ["jaccardDist"])
        if not self.equal_sets:
            return pairs
        return pairs.unionByName(within_set_pairs(rows, hot, self.id_col, carry).withColumn("jaccardDist", F.lit(0.0)))

    def closest(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """The ``k`` closest distinct pairs with their rank; ties by ids, then titles.

        A pair is preceded by those of its first id with smaller second ids and
        by those of smaller first ids. So no id beyond the first 2k + 1 of its
        group can be in the result, and the others needn't be paired.
        """
        rank = F.dense_rank().over(Window.partitionBy("set_key").orderBy("page_id"))
        first = self.members.withColumn("__rank", rank).where(F.col("__rank") <= 2 * k + 1).drop("__rank")
        return closest_pairs(self.expand(["title"], materialize(first, "first-members")).distinct(), k)

    def summary(self) -> DataFrame:
        """One row: distinct pairs, their mean and least distance (``0, null, null`` when there are none).

        Pairs are told apart by ids, titles and distance. An article that is in
        one group only gives a pair of its own with each member of another
        group, so those pairs are counted by multiplying. Articles in several
        groups may give the same pair again and are paired one by one.
        """
        found_in = F.count(F.lit(1)).over(Window.partitionBy("page_id", "title"))
        members = self.members.select("set_key", "page_id", "title").distinct().withColumn("several", found_in > 1)
        members = materialize(members, "pair-members")
        links = materialize(self.links, "set-links")
        if self.equal_sets:
            same = members.groupBy("set_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            links = links.unionByName(same.select(F.col("set_key").alias("key_a"), F.col("set_key").alias("key_b"), F.lit(0.0).alias("jaccardDist")))
        per_id = members.where("NOT several").groupBy("set_key", "page_id").agg(F.count(F.lit(1)).alias("n"))
        sizes = per_id.groupBy("set_key").agg(F.sum("n").alias("n"))
        products = _both_sides(links, sizes).select("key_a", "key_b", "jaccardDist", (F.col("n_a") * F.col("n_b")).alias("pairs"))
        # Rows of one id don't pair: of all ids, only those with several rows can meet themselves in another group.
        rows_of_id = F.sum("n").over(Window.partitionBy("page_id"))
        meeting = per_id.withColumn("__rows", rows_of_id).where("__rows > 1").drop("__rows")
        across = _both_sides(links.where("key_a != key_b"), meeting).where("page_id_a = page_id_b")
        inside = per_id.select(F.col("set_key").alias("key_a"), F.col("set_key").alias("key_b"), F.lit(0.0).alias("jaccardDist"), (-F.col("n") * F.col("n")).alias("pairs"))
        same_id = across.select("key_a", "key_b", "jaccardDist", (-F.col("n_a") * F.col("n_b")).alias("pairs"))
        counted = products.unionByName(same_id).unionByName(inside) if self.equal_sets else products.unionByName(same_id)
        counted = counted.groupBy("key_a", "key_b", "jaccardDist").agg(F.sum("pairs").alias("pairs"))
        # Within a group the products hold each pair twice.
        counted = counted.select("jaccardDist", F.when(F.col("key_a") == F.col("key_b"), F.col("pairs") / 2).otherwise(F.col("pairs")).cast("bigint").alias("pairs"))

        turned = links.where("key_a != key_b").select(F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"), "jaccardDist")
        listed = _both_sides(links.unionByName(turned), members, "several_a").where("page_id_a != page_id_b")
        a_first = F.col("page_id_a") < F.col("page_id_b")
        named = [F.when(a_first, F.col(c)).otherwise(F.col(c[:-1] + ("b" if c[-1] == "a" else "a"))).alias(c) for c in _SIDES]
        listed = listed.select(*named, "jaccardDist").distinct().select("jaccardDist", F.lit(1).cast("bigint").alias("pairs"))

        total = F.sum("pairs")
        return counted.where("pairs > 0").unionByName(listed).agg(
            F.coalesce(total, F.lit(0)).cast("bigint").alias("n_pairs"),
            (F.sum(F.col("pairs") * F.col("jaccardDist")) / total).alias("mean_distance"),
            F.min("jaccardDist").alias("min_distance"),
        )


def _both_sides(links: DataFrame, rows: DataFrame, only: str | None = None) -> DataFrame:
    """``links`` with the columns of ``rows`` for both of their sets, as ``{c}_a`` and ``{c}_b``; ``only`` names a condition on the first."""
    sides = [rows.withColumnsRenamed({c: "key_" + side if c == "set_key" else f"{c}_{side}" for c in rows.columns}) for side in ("a", "b")]
    first = sides[0].where(only) if only else sides[0]
    return shuffle_join(shuffle_join(links, first, "key_a"), sides[1], "key_b")
