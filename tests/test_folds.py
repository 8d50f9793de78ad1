from quarry.operators.udf import GEOMETRIC_MEAN, LONGEST_RISE, Fold, fold_ordered


def test_hot_key_is_folded_by_several_tasks(spark):
    values = [1 + (i * 7919 % 101) / 50 for i in range(4000)]
    rows = [("hot" if i % 10 else f"k{i % 50}", i, x) for i, x in enumerate(values)]
    product = Fold(1.0, lambda s, x: s * x % 1e6, lambda a, b: a * b % 1e6, lambda s: s, "double")
    joined = Fold("", lambda s, x: s + f"{x:.2f},", lambda a, b: a + b, lambda s: s, "string")  # shows the order
    df = spark.createDataFrame(rows, "k string, at long, x double").repartition(7)
    folds = {"mean": GEOMETRIC_MEAN, "rise": LONGEST_RISE, "text": joined, "product": product}
    got = {r.k: r for r in fold_ordered(df, "k", ["at"], "x", folds).collect()}
    for key in {k for k, _, _ in rows}:
        mine = [x for k, _, x in rows if k == key]
        longest = run = 1
        for a, b in zip(mine, mine[1:]):
            run = run + 1 if b > a else 1
            longest = max(longest, run)
        assert got[key].text == "".join(f"{x:.2f}," for x in mine)
        assert (got[key]["values"], got[key].rise) == (len(mine), longest)
    # The number of merges shows in how many stretches the values were folded.
    merges = Fold(0, lambda s, x: s, lambda a, b: a + b + 1, lambda s: s, "int")
    got = {r.k: r.merges for r in fold_ordered(df, "k", ["at"], "x", {"merges": merges}).collect()}
    assert got["hot"] >= 2
