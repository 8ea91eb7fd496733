"""The sets most similar to each set, by the members they share (Jaccard similarity), exactly.

Members in few sets pair those sets directly.  A member in very many sets (an account that stars everything)
would pair all of them, so such common members are compared by group: sets that hold the same common members share
as many of them with any other set.  Of each group only the smallest sets can rank for their common members alone,
so a few of them stand for the whole group, however many sets it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.session import snapshot


def _best(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_place") <= k)


def _pairs(df: DataFrame, owner: str, condition: str) -> DataFrame:
    """(a, b, shared): how many members two owners have in common, for the ordered pairs that ``condition`` admits."""
    left, right = (df.select(F.col(owner).alias(side), "member") for side in "ab")
    return left.join(right, "member").where(condition).groupBy("a", "b").agg(F.count("*").alias("shared"))


def most_similar_sets(members: DataFrame, k: int = 5, owner: str = "repo_id", member: str = "actor_id",
                      common: int = 500) -> DataFrame:
    """(owner, rank, other, shared, similarity): for each set the ``k`` others of greatest similarity, best first.

    ``members`` has a row per owner and member; repeated rows count once and NULLs are left out.  Ties go to the other
    with more shared members, then to the smaller one.  Sets that share no member with another are absent.

    Members in more than ``common`` sets are compared by group.  The setting changes the work, not the result: at most
    ``common`` pairs per row of the other members, plus the pairs of groups that have a common member in common.
    """
    held = snapshot(members.select(F.col(owner).alias("owner"), F.col(member).alias("member")).dropna().distinct())
    sizes = held.groupBy("owner").agg(F.count("*").alias("n"))
    frequent = held.groupBy("member").count().where(F.col("count") > common).select("member")
    often = snapshot(held.join(frequent, "member", "left_semi"))

    # a group is named by its smallest owner; two 64-bit hashes tell the sets of common members apart
    marks = often.groupBy("owner").agg(F.bit_xor(F.xxhash64("member")).alias("_h"),
                                       F.bit_xor(F.xxhash64(F.lit("second"), "member")).alias("_i"))
    names = marks.groupBy("_h", "_i").agg(F.min("owner").alias("group"))
    grouped = snapshot(marks.join(names, ["_h", "_i"]).join(sizes, "owner").select("owner", "group", "n"))
    between = snapshot(_pairs(often.join(names, F.col("owner") == F.col("group"), "left_semi"), "owner", "true"))

    similarity = F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared"))
    order = [F.col("similarity").desc(), F.col("shared").desc(), F.col("other").asc()]

    # one more than k, since a set may meet itself
    standing = _best(grouped, ["group"], [F.col("n"), F.col("owner")], k + 1).select(
        F.col("group").alias("b"), F.col("owner").alias("other"), F.col("n").alias("other_n"))
    by_group = _best(grouped.select(F.col("group").alias("a"), "n").distinct().join(between, "a").join(standing, "b")
                     .withColumn("similarity", similarity), ["a", "n"], order, k + 1)
    by_common = (grouped.withColumnRenamed("group", "a").join(by_group, ["a", "n"]).where("owner <> other")
                 .select("owner", "other", "n", "other_n", "shared"))

    # sets that share a rare member: what they share of the common ones comes on top
    direct = _pairs(held.join(frequent, "member", "left_anti"), "owner", "a < b").withColumnRenamed("shared", "rare")
    of_a, of_b = (grouped.select(F.col("owner").alias(side), F.col("group").alias(f"group_{side}")) for side in "ab")
    both = (direct.join(of_a, "a", "left").join(of_b, "b", "left")
            .join(between.select(F.col("a").alias("group_a"), F.col("b").alias("group_b"), "shared"), ["group_a", "group_b"], "left")
            .select("a", "b", (F.col("rare") + F.coalesce("shared", F.lit(0))).alias("shared"))
            .join(sizes.select(F.col("owner").alias("a"), F.col("n").alias("n_a")), "a")
            .join(sizes.select(F.col("owner").alias("b"), F.col("n").alias("n_b")), "b"))
    either_way = both.select(F.explode(F.array(
        F.struct(F.col("a").alias("owner"), F.col("b").alias("other"), F.col("n_a").alias("n"), F.col("n_b").alias("other_n"), "shared"),
        F.struct(F.col("b").alias("owner"), F.col("a").alias("other"), F.col("n_b").alias("n"), F.col("n_a").alias("other_n"), "shared"),
    )).alias("_pair")).select("_pair.*")
    by_rare = _best(either_way.withColumn("similarity", similarity), ["owner"], order, k)

    # a pair found both ways counts with all that it shares
    found = (by_rare.select(by_common.columns).unionByName(by_common)
             .groupBy("owner", "other", "n", "other_n").agg(F.max("shared").alias("shared")))
    return _best(found.withColumn("similarity", similarity), ["owner"], order, k).select(
        F.col("owner").alias(owner), F.col("_place").alias("rank"), "other", "shared", "similarity")
