import random
import re

from quarry.llm.decontaminate import decontaminate, document_contamination, find_passages

SCHEMA = "doc_id LONG, text STRING, passages STRING"


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        size = min(width, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    rnd = random.Random(3)
    pick = lambda n: " ".join(rnd.choice("aa bb cc Dd é1 x-y".split()) for _ in range(n))
    items = [(i, pick(rnd.randint(1, 9) + 2)) for i in range(6)] + [(7, "Zebra"), (8, None), (9, " .. "), (7, "Zebra")]
    docs = [(i, pick(rnd.randint(0, 60))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "a ZEBRA, twice: zebra!"), (42, "a ZEBRA, twice: zebra!"), (None, "É1" * 5000)]
    return docs, items


def test_hits_match_brute_force_also_in_blocks(spark):
    docs, items = made_up_rows()
    df = spark.createDataFrame([(*d, "kept") for d in docs], SCHEMA)
    bench = spark.createDataFrame(items, "item_id LONG, text STRING")
    for block_bytes in (1 << 20, 60):
        found = find_passages(df, bench, 5, "found", block_bytes=block_bytes).collect()
        assert len(found) == len(docs)
        for r in found:
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == expected(r.text, items, 5), r.text
            assert r.passages == "kept"


def test_clean_documents_stay_and_spans_leave(spark):
    df = spark.createDataFrame([(1, "né one two three four five six", "x"), (2, "one two", "x"), (3, None, "x")], SCHEMA)
    bench = spark.createDataFrame([(1, "TWO three, four")], "item_id LONG, text STRING")
    assert {r.doc_id for r in decontaminate(df, bench, 3).collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in decontaminate(df, bench, 3, drop=False).collect()}
    assert cut == {1: "né one   five six", 2: "one two", 3: None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id LONG, text STRING")
    df = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    assert decontaminate(df, none).count() == 1
    assert decontaminate(df.limit(0), none).count() == 0


def test_query_on_odd_rows(spark, odd):
    out = document_contamination(spark, odd).collect()
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    assert len(out) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert len(items) and any(r.contaminated for r in out)
