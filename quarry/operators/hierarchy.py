"""Totals over everyone below a person, at any depth.

Each person has one manager at most, so links form trees, some of which hang
from a loop. The links are doubled: after round k every person points to the one
2 ** k levels up and holds the totals of everyone fewer than 2 ** k levels down.
A chain of a thousand levels takes ten rounds, and a round is a grouped sum and
two joins over one row per person, however many people a manager has.

Members of a loop are all below each other. Their totals are put together from
what hangs below each member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store_table

MONEY = "decimal(28,2)"
TOTALS = ["people", "paid", "amount"]


def _doubled(state: DataFrame, step: int) -> DataFrame:
    """Totals and links after one more round; ``step`` is how far links reach before it."""
    below = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
        F.max("levels").alias("_levels"), *[F.sum(c).alias(f"_{c}") for c in TOTALS])
    further = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
    return state.join(below, "id", "left").join(further, "up", "left").select(
        "id", F.col("_up").alias("up"), F.greatest("levels", F.col("_levels") + step).cast("int").alias("levels"),
        *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(MONEY if c == "amount" else "long").alias(c) for c in TOTALS])


def _loops(members: DataFrame) -> DataFrame:
    """(id, loop, place): the least id of each member's loop, and how many steps up from the member it is."""
    state = store_table(members.select("id", F.col("boss").alias("up"), F.struct(
        F.col("id").alias("loop"), F.lit(0).alias("place")).alias("least")), "loops")
    size, step = state.count(), 1
    while step < size:
        further = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.struct(
            F.col("least.loop").alias("loop"), (F.col("least.place") + step).alias("place")).alias("_least"))
        state = store_table(state.join(further, "up").select(
            "id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")), "loops")
        step *= 2
    return state.select("id", "least.*")


def _loop_totals(people: DataFrame, members: DataFrame, totals: DataFrame) -> DataFrame:
    """Totals of loop members, themselves included. Only the members of a loop pass through its window."""
    outside = totals.join(members, "id", "left_anti").join(people.select("id", "boss"), "id")
    hanging = outside.groupBy(F.col("boss").alias("id")).agg(
        F.max(F.col("levels") + 1).alias("levels"), *[F.sum(c).alias(c) for c in TOTALS])
    own = people.join(members, "id", "left_semi")
    rings = own.select("id", F.when(F.col("value").isNotNull(), 1).otherwise(0).alias("_paid"),
                       F.coalesce("value", F.lit(0)).alias("_amount")).join(hanging, "id", "left").join(_loops(own), "id")
    whole = Window.partitionBy("loop")
    farther = whole.orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    nearer = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce("levels", F.lit(0)) + F.col("place")
    size = F.count(F.lit(1)).over(whole)
    return rings.select(
        "id", (F.greatest(F.max(reach).over(farther), F.max(reach).over(nearer) + size) - F.col("place")).cast("int").alias("levels"),
        F.sum(1 + F.coalesce("people", F.lit(0))).over(whole).alias("people"),
        F.sum(F.col("_paid") + F.coalesce("paid", F.lit(0))).over(whole).alias("paid"),
        F.sum(F.col("_amount") + F.coalesce("amount", F.lit(0))).over(whole).cast(MONEY).alias("amount"))


def totals_below(table: DataFrame, key: str, manager: str, value: str) -> DataFrame:
    """Per ``key`` with anyone below: ``direct``, ``people``, ``levels`` and ``total`` of the non-NULL ``value``.

    ``key`` is unique. A manager that isn't in the table ends the chain. Nobody is
    below themselves; ``levels`` is the most steps that anyone needs to get here.
    """
    raw = table.select(F.col(key).alias("id"), F.col(manager).alias("boss"), F.col(value).cast(MONEY).alias("value"))
    known = raw.select(F.col("id").alias("boss"), F.lit(True).alias("_known"))
    people = store_table(raw.join(known, "boss", "left").select(
        "id", F.when(F.col("_known"), F.col("boss")).alias("boss"), "value"), "people")
    state = people.select("id", F.col("boss").alias("up"), F.lit(0).alias("levels"), F.lit(1).cast("long").alias("people"),
                          F.when(F.col("value").isNotNull(), 1).otherwise(0).cast("long").alias("paid"),
                          F.coalesce("value", F.lit(0)).cast(MONEY).alias("amount"))
    step, before = 1, None
    while True:
        state = store_table(_doubled(state, step), "levels")
        step *= 2
        # Links that lead into a loop never end. They all point at its members once their number stays the same.
        links = tuple(state.agg(F.count("up"), F.count_distinct("up")).first())
        if not links[0] or links == before:
            break
        before = links
    if links[0]:
        members = store_table(state.select(F.col("up").alias("id")).filter("id IS NOT NULL").distinct(), "loop-members")
        state = state.drop("up").join(members, "id", "left_anti").unionByName(_loop_totals(people, members, state.drop("up")))
    direct = people.filter("boss <> id").groupBy(F.col("boss").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    return state.filter("people > 1").join(people.select("id", "value"), "id").join(direct, "id").select(
        F.col("id").alias(key), "direct", (F.col("people") - 1).alias("people"), "levels",
        F.when(F.col("paid") > F.when(F.col("value").isNotNull(), 1).otherwise(0),
               F.col("amount") - F.coalesce("value", F.lit(0))).cast(MONEY).alias("total"))
