import os
import random

from quarry.llm.wordpiece import TokenCounter, count_tokens, document_tokens, read_pieces


def greedy(word, pieces):
    """Tokens of a word by trying the longest piece first at every place."""
    data, at, n = b" " + word, 0, 0
    while at < len(data):
        end = len(data)
        while end > at + 1 and data[at:end] not in pieces:
            end -= 1
        at, n = end, n + 1
    return n


def test_counts_match_longest_match_on_random_vocabularies():
    rnd = random.Random(2)
    text = lambda n: bytes(rnd.choice(b"ab c") for _ in range(n))
    for _ in range(60):
        pieces = {text(rnd.randint(1, 7)) for _ in range(rnd.randint(0, 40))}
        counter = TokenCounter(list(pieces), remembered=5)
        for _ in range(60):
            word = text(rnd.randint(1, 30)).replace(b" ", b"a")
            assert counter[word] == greedy(word, pieces), (pieces, word)


def test_counts_on_a_public_vocabulary(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", " \n", "Hello wörld, hello!", "Hello wörld, hello!", "x" * 200_000, "日本 語\x00"]
    df = spark.createDataFrame([(t, "kept") for t in texts], "text STRING, n_tokens STRING")
    known = set(pieces)
    for r in count_tokens(df, pieces).collect():
        words = (r.text or "").encode().split()
        assert r.tokens.n_words == len(words) and r.n_tokens == "kept"
        if len(words) != 1:
            assert r.tokens.n_tokens == sum(greedy(w, known) for w in words)
    assert count_tokens(df.limit(0), pieces).count() == 0


def test_query_covers_every_row(spark, odd):
    out = document_tokens(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert out.filter("n_tokens < n_words").count() == 0
