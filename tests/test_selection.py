"""Serving items in order compared with a plain loop over them."""

import random

from paddock.functions.selection import first_claimants


def one_by_one(claims):
    chosen, taken = set(), set()
    wanted = {}
    for item, place, claim in claims:
        wanted.setdefault((place, item), set()).add(claim)
    for (_, item), needs in sorted(wanted.items()):
        if not needs & taken:
            chosen.add(item)
            taken |= needs
    return chosen


def check(spark, claims):
    got = first_claimants(spark.createDataFrame(claims, "item string, place long, claim string")).collect()
    assert len(got) == len({row.item for row in got})
    assert {row.item for row in got} == one_by_one(claims)


def test_thousands_with_one_claim(spark):
    check(spark, [(f"i{i}", i, "shared") for i in range(5000)] + [(f"i{i}", i, f"own{i}") for i in range(5000)])


def test_chain(spark):
    check(spark, [(f"i{i}", i, f"c{i + k}") for i in range(30) for k in (0, 1)])


def test_random_claims(spark):
    rng = random.Random(3)
    places = rng.sample(range(4000), 4000)
    check(spark, [(f"i{i}", places[i], f"c{rng.randrange(2500)}") for i in range(4000) for _ in range(rng.randint(1, 3))])


def test_no_claims(spark):
    check(spark, [])
