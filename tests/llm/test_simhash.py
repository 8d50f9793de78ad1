import random

import xxhash

from quarry.llm.simhash import document_near_duplicates, fingerprint, near_duplicates, one_per_group, ring


def plain_fingerprint(text, width=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, distance=4):
    """The least id that links reach from each row, over all pairs."""
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                group[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(key, least.get(top(i), key))
    return {(key, prints[i], least[top(i)]) for i, (key, _) in enumerate(rows)}


def made_up_rows():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "Ab", "ab", "x y"]
    rows, n = [], 0
    for size in (3, 40, 300, 700):
        for _ in range(12):
            base = [rnd.choice(words) for _ in range(size)]
            for _ in range(rnd.choice([1, 1, 5, 20])):
                copy = list(base)
                for _ in range(rnd.randint(0, 3)):
                    copy[rnd.randrange(size)] = rnd.choice(words)
                rows.append((1000 - n, rnd.choice([" ", "\t", "\n "]).join(copy)))
                n += 1
    return rows + [(5000, None), (4999, " \n"), (4000, ""), (3, "One TWO"), (2, "one two")]


def test_fingerprint_of_odd_texts():
    for text in (None, "", " ", "a", "A b c", "one two three four", "É é x\x1fy", "word " * 70_000):
        assert fingerprint(text) & (2 ** 64 - 1) == plain_fingerprint(text)


def test_some_start_of_the_ring_covers_every_near_pair():
    rnd = random.Random(1)
    for distance in (1, 3, 4, 6):
        starts = ring(distance)
        for _ in range(2000):
            differ = sum(1 << b for b in rnd.sample(range(64), distance))
            assert any(all((differ & m).bit_count() <= most for m, most in chains)
                       and any(not differ & m for m in buckets) for buckets, chains in starts)


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, fingerprint STRING")
    got = {(r.doc_id, r.fingerprint & (2 ** 64 - 1), r.component_id) for r in near_duplicates(df).collect()}
    assert got == plain_components(rows)
    kept = one_per_group(df.unionAll(df.limit(9)))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in got})


def test_empty_table_and_odd_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert near_duplicates(none).count() == 0
    rows = spark.read.parquet(f"{odd}/documents.parquet").count()
    out = document_near_duplicates(spark, odd).collect()
    assert len(out) == rows and all(len(r.fingerprint) == 16 and r.component_id <= r.doc_id for r in out)
