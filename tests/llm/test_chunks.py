import hashlib
import random

import numpy as np

from quarry.llm import chunks


def test_chunks_rejoin_and_follow_the_content():
    rnd = np.random.default_rng(4)
    text = rnd.integers(97, 123, 300_000, np.uint8).tobytes()
    for data in (b"", b"a", b"a" * 100_000, text):
        ends = chunks.boundaries(data, 1024, block=5000)
        assert ends == chunks.boundaries(data, 1024) == sorted(set(ends))
        assert (ends[-1] if ends else 0) == len(data)
        assert all(b - a <= 8192 for a, b in zip([0, *ends], ends))
    parts = {c for _, c in chunks.cut_text(text.decode(), 1024)[1]}
    shifted = {c for _, c in chunks.cut_text("zz" + text.decode(), 1024)[1]}
    assert len(parts & shifted) > 0.95 * len(parts)


def made_up_rows():
    rnd = random.Random(6)
    texts = ["".join(rnd.choice("abcdé \n") for _ in range(n)) for n in (0, 1, 5, 5000, 60_000)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for i in range(60):
        t = rnd.choice(texts)
        at = rnd.randint(0, len(t))
        rows.append((100 - i, t[:at] + rnd.choice(["", " ", "\t\n", "\x0b", "x", "\x1f"]) + t[at:]))
    return rows + [(500, None), (501, " \r\x0c"), (501, " \r\x0c"), (None, "abc"), (7, "ab c")]


def check_groups(out, rows):
    plain = lambda t: (t or "").translate({ord(c): None for c in "\t\n\x0b\x0c\r "})
    groups = {}
    for key, t in rows:
        groups.setdefault(plain(t), []).append((-len(t or ""), key is None, key))
    expected = sorted(map(str, (
        (key, min(groups[plain(t)])[2], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
        for key, t in rows)))
    assert sorted(str((r[0], r.keep_id, r.group_size, r.text_sha256)) for r in out) == expected
    assert sum(r.kept for r in out) == len(groups)
    assert all(r[0] == r.keep_id for r in out if r.kept)


def test_groups_match_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, recipe STRING").repartition(3)
    check_groups(chunks.exact_duplicates(df, mean=512).collect(), rows)
    assert chunks.exact_duplicates(df.limit(0)).count() == 0


def test_colliding_digests_keep_their_contents_apart(spark, monkeypatch):
    """Digests of one byte, made up for the test, collide all the time."""
    plain = chunks.cut_text
    monkeypatch.setattr(chunks, "cut_text", lambda t, mean: (
        plain(t, mean)[0], [(d[:1], c) for d, c in plain(t, mean)[1]]))
    rows = made_up_rows()
    check_groups(chunks.exact_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING"), mean=512).collect(), rows)


def test_query_on_odd_rows(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    check_groups(chunks.document_exact_duplicates(spark, odd).collect(), rows)
