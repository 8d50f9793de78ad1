import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.alignment import PairCounts, align_tokenizers, byte_letters, document_alignment
from quarry.sources.tables import read_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(rows):
    """Both tokenizers over whole texts, and plain loops over tokens and links."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = byte_letters()

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
    groups, counts = [], Counter()
    for _, text in rows:
        plain = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        mine = []
        if text and b"".join(t for _, t in a) == plain == b"".join(t for _, t in b):
            while a:
                x, y = [a.pop(0)], [b.pop(0)]
                while (m := sum(len(t) for _, t in x)) != (n := sum(len(t) for _, t in y)):
                    (x if m < n else y).append((a if m < n else b).pop(0))
                mine.append(([i for i, _ in x], [i for i, _ in y]))
        groups.append(mine)
        counts.update({(i, j) for x, y in mine for i in x for j in y})
    top = {}
    for (i, _), n in counts.items():
        top[i] = max(n, top.get(i, 0))
    out = []
    for (key, _), mine in zip(rows, groups):
        links = [(i, counts[i, j]) for x, y in mine for i in x for j in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in mine)
        out.append((key, sum(len(x) for x, _ in mine), sum(len(y) for _, y in mine), len(mine), len(links),
                    sum(n == top[i] for i, n in links), sum(n for _, n in links),
                    hashlib.sha256(text.encode()).hexdigest() if mine else ""))
    return sorted(out, key=str)


def odd_rows():
    """Made-up texts of words, odd white space, special names and characters of several scripts."""
    rnd = random.Random(2)
    bits = ["the", "don't", "naïve", "日本語の文", "🙂🙂", "x" * 50, "====", "<|endoftext|>", "</s>", "<0x41>", "12345", "▁",
            "é", "\x1c", "　", "\xa0", "ß"]
    white = [" ", " ", " ", " ", "  ", "\n", "\n ", " \n  ", "\t", "\r\n", "", "   "]
    texts = ["".join(rnd.choice(bits[:11] if k % 4 else bits) + rnd.choice(white) for _ in range(rnd.randrange(40)))
             for k in range(150)]
    return [*enumerate(texts), (200, None), (201, ""), (202, " "), (203, "   "), (204, " a "), (None, "the end"),
            (205, "the end"), (205, "the end"), (206, "word " * 30_000)]


@pytest.mark.parametrize("held", [4_000_000, 20])
def test_equals_plain_loops(spark, held):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = align_tokenizers(docs, *FILES, held=held).collect()
    assert sorted(map(tuple, got), key=str) == plain_alignment(rows)


def test_documents(spark, small):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small, "documents").collect()]
    assert sorted(map(tuple, document_alignment(spark, small).collect()), key=str) == plain_alignment(rows)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_hashed_counts():
    rnd = np.random.default_rng(4)
    pairs = np.unique(rnd.integers(0, 1 << 40, 30_000))
    made = PairCounts.of(pairs, np.arange(len(pairs)) + 1)
    assert sorted(made.index(pairs)) == list(range(len(pairs)))  # perfect and minimal
    assert (made.find(pairs) == np.arange(len(pairs)) + 1).all()
    assert not made.find(pairs + (1 << 41)).any()
    assert not PairCounts.of(pairs[:0], pairs[:0]).find(pairs).any()
