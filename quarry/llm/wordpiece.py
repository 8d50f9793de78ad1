"""Token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie with failure links. At each node two things are
known ahead: how many tokens are final once the next character doesn't fit, and
from which node matching goes on. A text is thus read once, character by
character, without going back and without building any piece.

A word is matched with a leading blank where it starts, as byte-level
vocabularies have it, so the same trie serves word starts and continuations.

Defined results: a null or blank text has no words and no tokens; a byte that no
vocabulary entry covers counts as one token.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import per_worker
from quarry.sources.tables import read_table

COUNTS = T.StructType([T.StructField("n_words", T.LongType(), False), T.StructField("n_tokens", T.LongType(), False)])


class TokenCounter(dict):
    """Tokens by word. Words met before are looked up; at most ``remembered`` short ones are kept."""

    def __init__(self, pieces: list[bytes], remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered
        children, whole = {}, [False]  # node 0 is the root; a child has the key node * 256 + byte
        for piece in {*pieces, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in children:
                    children[key] = len(whole)
                    whole.append(False)
                node = children[key]
            whole[node] = True
        self.children, self.failure, self.popped = children, [0] * len(whole), [0] * len(whole)
        # Parents come before children by depth, so links to shorter strings are ready.
        level = [children[b] for b in range(256)]
        below: dict[int, list[tuple[int, int]]] = {}
        for key, child in children.items():
            below.setdefault(key >> 8, []).append((key & 255, child))
        for node in level:
            self.popped[node] = 1
        while level:
            deeper = []
            for parent in level:
                for byte, child in below.get(parent, ()):
                    if whole[child]:
                        self.popped[child] = 1
                    else:
                        at, popped = self._next(self.failure[parent], byte)
                        self.failure[child], self.popped[child] = at, self.popped[parent] + popped
                    deeper.append(child)
            level = deeper

    def _next(self, node: int, byte: int) -> tuple[int, int]:
        """The node after ``byte``, and the tokens that became final on the way."""
        done = 0
        while (node << 8 | byte) not in self.children:
            done += self.popped[node]
            node = self.failure[node]
        return self.children[node << 8 | byte], done

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        children, failure, popped = self.children, self.failure, self.popped
        for byte in b" " + word:
            after = children.get(node << 8 | byte)
            while after is None:
                count += popped[node]
                node = failure[node]
                after = children.get(node << 8 | byte)
            node = after
        while node:
            count += popped[node]
            node = failure[node]
        if len(word) <= 32:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str | None) -> tuple[int, int]:
        words = (text or "").encode().split()
        return len(words), sum(map(self.__getitem__, words))


def read_pieces(path: str) -> list[bytes]:
    """The byte strings of a rank file: a base64 entry and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes], name: str = "tokens", text: str = "text") -> DataFrame:
    """``docs`` with the struct ``name``: n_words and n_tokens of the whole text.

    The vocabulary is broadcast: it is as large as the tokenizer's file, not as
    the data.
    """
    held = docs.sparkSession.sparkContext.broadcast(pieces)
    count = F.udf(lambda t: per_worker(held, TokenCounter).count(t), COUNTS, useArrow=False)
    return docs.withColumn(name, count(text))


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary is a rank file, by default one of TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = count_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "source", "text"), read_pieces(path))
    return docs.select("doc_id", "source", F.col("tokens")["n_words"].alias("n_words"),
                       F.col("tokens")["n_tokens"].alias("n_tokens"))
