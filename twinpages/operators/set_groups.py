"""Collapse identical sets before a similarity join and expand pairs after it.

A group of m rows with the same set yields m(m-1)/2 pairs at distance 0
whatever the join method, so the joins run on one representative per
distinct set and expand to member rows at the end. Large groups are split
into salted slices so no task holds all pairs of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup, shuffle_join
from twinpages.session import materialize

# Rows of one group in a slice; tasks pair slices, not groups.
SALT_SLICE_ROWS = 20_000


def content_key(values: Column, *scope: Column) -> Column:
    """128-bit key of an array's content (within a scope): two independent 64-bit hashes."""
    return F.struct(
        F.xxhash64(*scope, values).alias("h1"),
        F.xxhash64(F.lit(0x2545F491), *scope, F.size(values), values).alias("h2"),
    )


def collapse_sets(
    members: DataFrame, set_col: str, scope_cols: tuple[str, ...] = (), keep_empty: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return ``(members with set_key, sets)``.

    ``sets`` has one row per distinct set (per value of ``scope_cols``):
    ``set_key``, the scope columns, the set and ``n_members``. The member
    table loses the set column. Both tables are read several times by a
    join, so they are written once under the session's checkpoint folder
    rather than recomputed from the source for every use. Null sets, and empty
    ones if they aren't wanted, are left out after that: a condition on the sets
    before it would make Spark compute them twice, once for the condition.
    """
    keyed = members.withColumn("set_key", content_key(F.col(set_col), *[F.col(c) for c in scope_cols]))
    keyed = materialize(keyed, "set-members").where(F.size(set_col) >= (0 if keep_empty else 1))
    sets = keyed.groupBy("set_key").agg(
        *[F.min(c).alias(c) for c in scope_cols],
        F.min(set_col).alias(set_col),
        F.count(F.lit(1)).alias("n_members"),
    )
    return keyed.drop(set_col), materialize(sets, "sets")


def hot_groups(rows: DataFrame, group_cols: list[str]) -> DataFrame | None:
    """Groups of more than ``SALT_SLICE_ROWS`` rows with their number of slices; None if there are none.

    The counts are partial sums, so no task sees a group's rows, and the list
    has at most one row for every ``SALT_SLICE_ROWS`` rows of the table.
    """
    return _sliced_groups(rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__rows")), group_cols, "__rows")


def hot_sets(sets: DataFrame) -> DataFrame | None:
    """The same list for groups of identical sets, whose sizes ``collapse_sets`` has counted."""
    return _sliced_groups(sets, ["set_key"], "n_members")


def _sliced_groups(sizes: DataFrame, group_cols: list[str], size_col: str) -> DataFrame | None:
    slices = F.ceil(F.col(size_col) / SALT_SLICE_ROWS).cast("int").alias("__slices")
    hot = sizes.where(F.col(size_col) > SALT_SLICE_ROWS).select(*group_cols, slices)
    return None if hot.isEmpty() else materialize(hot, "hot-groups")


def with_slices(rows: DataFrame, hot: DataFrame | None, group_cols: list[str], member_cols: list[str]) -> DataFrame:
    """``rows`` with ``__slices`` of their group and their own ``__slice``, given where they are read."""
    if hot is None:
        return rows.withColumns({"__slices": F.lit(1), "__slice": F.lit(0)})
    sliced = join_lookup(rows, hot, group_cols, "left").withColumn("__slices", F.coalesce("__slices", F.lit(1)))
    return sliced.withColumn("__slice", F.pmod(F.xxhash64(*member_cols), F.col("__slices")).cast("int"))


def paired_slices(rows: DataFrame, hot: DataFrame | None, group_cols: list[str], member_cols: list[str]) -> DataFrame:
    """``rows`` with their ``__slice``, once for every two slices ``__low, __high`` of their group that it belongs to."""
    sliced = with_slices(rows, hot, group_cols, member_cols)
    other = F.lit(0) if hot is None else F.explode(F.sequence(F.lit(0), F.col("__slices") - 1))
    sliced = sliced.withColumn("__other", other)
    return sliced.withColumns({"__low": F.least("__slice", "__other"), "__high": F.greatest("__slice", "__other")})


def salted_group_pairs(
    rows: DataFrame,
    group_cols: list[str],
    member_cols: list[str],
    order_col: str,
    condition=None,
) -> DataFrame:
    """Pairs of rows sharing ``group_cols``, with ``a.order_col < b.order_col``; see ``sliced_pairs``."""
    rows = materialize(rows.select(*group_cols, *member_cols), "group-rows")  # read three times
    return sliced_pairs(rows, hot_groups(rows, group_cols), group_cols, member_cols, order_col, condition)


def sliced_pairs(
    rows: DataFrame,
    hot: DataFrame | None,
    group_cols: list[str],
    member_cols: list[str],
    order_col: str,
    condition=None,
    tasks: int | None = None,
) -> DataFrame:
    """Pairs of rows sharing ``group_cols``, with ``a.order_col < b.order_col``.

    Rows of a hot group are cut into slices before any shuffle on the group,
    and the slices are joined two by two: a join key stands for two slices, so
    it never brings more than ``2 * SALT_SLICE_ROWS`` rows together, about.
    ``condition(a_col, b_col)`` can add a filter evaluated inside the join.
    ``tasks`` sets their number where the rows' bytes say little about the pairs.
    Output columns are ``{c}_a`` and ``{c}_b`` for ``member_cols``.
    """
    sliced = paired_slices(rows, hot, group_cols, member_cols)
    keys = [*group_cols, "__low", "__high"]
    if tasks:
        sliced = sliced.repartition(tasks, *keys)
    a = sliced.select(*keys, F.col("__slice").alias("__slice_a"), *[F.col(c).alias(f"{c}_a") for c in member_cols])
    b = sliced.select(*keys, F.col("__slice").alias("__slice_b"), *[F.col(c).alias(f"{c}_b") for c in member_cols])
    cond = F.col(f"{order_col}_a") < F.col(f"{order_col}_b")
    if hot is not None:
        cond = cond & ((F.col("__low") == F.col("__high")) | (F.col("__slice_a") != F.col("__slice_b")))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"))
    return shuffle_join(a, b, keys).where(cond).drop(*keys, "__slice_a", "__slice_b")


def within_set_pairs(keyed: DataFrame, hot: DataFrame | None, id_col: str, carry: list[str]) -> DataFrame:
    """All member pairs inside each group of identical sets, ``id_a < id_b``, in slices."""
    return sliced_pairs(keyed, hot, ["set_key"], [id_col, *carry], id_col)


def across_set_pairs(
    keyed: DataFrame,
    set_pairs: DataFrame,
    hot: DataFrame | None,
    id_col: str,
    carry: list[str],
    payload: list[str],
) -> DataFrame:
    """Member pairs of each set pair ``(key_a, key_b)``, oriented so ``id_a < id_b``.

    Members with equal ids never pair. ``payload`` columns of ``set_pairs``
    (such as the distance) are carried to every member pair. Members are
    gathered by slices of their group, and each pair of slices is expanded by
    itself, so two large groups that are close to each other spread over as
    many tasks as their slices have pairs.
    """
    cols = [id_col, *carry]
    sliced = with_slices(keyed.select("set_key", *cols), hot, ["set_key"], cols)
    gathered = sliced.groupBy("set_key", "__slice").agg(F.collect_list(F.struct(*cols)).alias("members"))
    x = gathered.select(F.col("set_key").alias("key_a"), F.col("__slice").alias("slice_a"), F.col("members").alias("members_x"))
    y = gathered.select(F.col("set_key").alias("key_b"), F.col("__slice").alias("slice_b"), F.col("members").alias("members_y"))
    slices = shuffle_join(shuffle_join(set_pairs.select("key_a", "key_b", *payload), x, "key_a"), y, "key_b")
    spread = slices.repartition("key_a", "key_b", "slice_a", "slice_b")
    one_side = spread.select(F.explode("members_x").alias("x"), "members_y", *payload)
    joined = one_side.select("x", F.explode("members_y").alias("y"), *payload)
    x_first = F.col(f"x.{id_col}") < F.col(f"y.{id_col}")
    oriented = [
        F.when(x_first, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}")).alias(f"{c}_a") for c in cols
    ] + [F.when(x_first, F.col(f"y.{c}")).otherwise(F.col(f"x.{c}")).alias(f"{c}_b") for c in cols]
    return joined.where(F.col(f"x.{id_col}") != F.col(f"y.{id_col}")).select(*oriented, *payload)
