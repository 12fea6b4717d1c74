"""Choose items in order when some exclude each other."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import shared_dir


def first_claimants(claims: DataFrame) -> DataFrame:
    """The items (column `item`) that get all they claim when served in order.

    `claims` has a row (item, place, claim) for each thing an item needs; places
    order the items and are unique. An item is chosen unless an earlier chosen
    one has a claim in common. Each pass chooses every item that comes first in
    all its claims and drops those that lose one to it, so many items with one
    claim take a single pass, without pairs of items. A chain in which each item
    only shares claims with the next takes a pass for every two of its items.
    """
    shared_dir(claims.sparkSession)
    left, chosen = claims.distinct().checkpoint(), []
    while not left.isEmpty():
        first = left.groupBy("claim").agg(F.min("place").alias("first"))
        served = left.join(first, "claim").groupBy("item").agg(F.bool_and(F.col("place") == F.col("first")).alias("ok"))
        chosen.append(served.where("ok").select("item").checkpoint())
        taken = left.join(chosen[-1], "item", "left_semi").select("claim").distinct()
        done = left.join(taken, "claim", "left_semi").select("item").distinct()
        left = left.join(done, "item", "left_anti").checkpoint()
    return reduce(DataFrame.union, chosen) if chosen else left.select("item")
