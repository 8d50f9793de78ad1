import random

import pytest

from quarry.operators.hierarchy import totals_below


def plain_totals(rows):
    """Every person's chain of managers walked one by one."""
    boss = {k: m for k, m, _ in rows}
    below = {}
    for person in boss:
        at, steps = boss[person], 1
        seen = {person}
        while at in boss and at not in seen:
            below.setdefault(at, {})[person] = steps
            seen.add(at)
            at, steps = boss[at], steps + 1
    pay = {k: v for k, _, v in rows}
    out = []
    for k, people in below.items():
        paid = [pay[p] for p in people if pay[p] is not None]
        out.append((k, sum(s == 1 for s in people.values()), len(people), max(people.values()), sum(paid) if paid else None))
    return sorted(out)


def made_up_links(kind):
    rnd = random.Random(6)

    def pay():
        return rnd.choice([None, 1000, 2500, 40])
    if kind == "chain":
        return [(i, i + 1, pay()) for i in range(1000)]
    if kind == "trees":
        return [(i, rnd.choice([None, 9999, *([rnd.randrange(i)] * 30)]) if i else None, pay()) for i in range(600)]
    if kind == "hot":
        return [(i, 0 if i % 3 else 1, pay()) for i in range(2, 900)] + [(0, None, 5), (1, 0, 5)]
    loops = [(i, (i + 1) % 37, pay()) for i in range(37)] + [(50, 51, 1), (51, 50, None), (60, 60, 2), (70, 71, 3), (71, 70, 4)]
    return loops + [(i, rnd.choice([rnd.randrange(37), 50, 60, *range(100, i)]), pay()) for i in range(100, 400)]


@pytest.mark.parametrize("kind", ["chain", "trees", "hot", "loops"])
def test_equals_walking_every_chain(spark, kind):
    rows = made_up_links(kind)
    table = spark.createDataFrame(rows, "id long, boss long, pay int")
    assert sorted(map(tuple, totals_below(table, "id", "boss", "pay").collect())) == plain_totals(rows)


def test_nobody(spark):
    assert totals_below(spark.createDataFrame([], "id long, boss long, pay int"), "id", "boss", "pay").count() == 0
