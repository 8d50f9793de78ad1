"""Alignment of two tokenizers, with the number of documents that link each pair of their tokens.

Both tokenizers cut a text into tokens. Where tokens of both end at the same
byte, the text is cut into groups; within a group every token of the first is
linked to every token of the second.

The first pass aligns all documents and counts the documents of each linked pair:
tasks add up their own, and the sums are added up across tasks. Frequent pairs
then go into dense count vectors indexed by a minimal perfect hash, with the
pair kept beside each count, so that a strange pair isn't taken for a known one.
The second pass aligns the documents again and looks the counts up.

What is broadcast is bounded: at most ``held`` pairs, and one number for each
token of the first tokenizer. A pair that isn't among them occurs in one document
only, or is looked up by a join if ``held`` is too small for all others.

Neither tokenizer joins a character that isn't white space with a blank after it,
so texts are cut there, and each distinct word is aligned once per batch.

Defined results: null and empty texts have no tokens, nor do texts that a
tokenizer alters; their numbers are 0 and ``groups_sha256`` is ''. Each row
counts as one document, repeated rows too.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import per_worker, stored
from quarry.sources.tables import read_table

NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = ("row long, " + ", ".join(f"{n} long" for n in NUMBERS)
           + ", groups_sha256 string, rest array<struct<pair: long, links: long, top: long>>")
VECTOR = "bucket long, sizes array<long>, bits binary, pairs binary, counts binary"
WORD_END = re.compile(r"(?<=\S)(?= +[^ ])")
# How byte-level vocabularies of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_WHITE = re.compile(r"\s(?: |\Z)")
BUCKETS = 64


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of whole numbers."""
    x = values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PairCounts:
    """Counts in a vector whose places come from a minimal perfect hash of the pairs.

    Each level of the hash has a bit for every place that one pair alone hits.
    Pairs that collide go on to the next level. A pair's index is the number of
    set bits before its own.
    """

    def __init__(self, sizes, bits: np.ndarray, pairs: np.ndarray, counts: np.ndarray):
        self.sizes, self.bits, self.pairs, self.counts = sizes, bits, pairs, counts
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> PairCounts:
        """The vector of distinct ``pairs`` with their counts."""
        sizes, levels, left = [], [], pairs
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = (mixed(left, len(sizes) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[place]]
        bits = np.concatenate(levels) if levels else np.empty(0, "<u8")
        made = cls(sizes, bits, np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64))
        index = made.index(pairs)
        made.pairs[index], made.counts[index] = pairs, counts
        return made

    def index(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair, -1 for pairs that no level places."""
        out, left, base = np.full(len(pairs), -1), np.arange(len(pairs)), 0
        for level, size in enumerate(self.sizes, 1):
            place = (mixed(pairs[left], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[place >> 6] + lower)[hit]
            left, base = left[~hit], base + size
        return out

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs that aren't held."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        index = self.index(pairs)
        return np.where((index >= 0) & (self.pairs[index] == pairs), self.counts[index], 0)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one after U+0100."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, files: tuple[str, bytes]):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        self.b = SentencePieceProcessor(model_proto=files[1])
        model, letters = json.loads(files[0])["model"], byte_letters()
        vocabulary = model["vocab"]
        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        ranks = [vocabulary[m.replace(" ", "", 1)] for m in merged]
        if ranks != sorted(ranks):
            raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
        # Special tokens have no merge and aren't single bytes. Texts never yield them.
        common = {p: i for p, i in vocabulary.items() if len(p) == 1} | {m.replace(" ", "", 1): i for m, i in zip(merged, ranks)}
        spelled = {bytes(letters[c] for c in p): i for p, i in common.items()}
        self.a = Encoding("byte_level", pat_str=WORDS, mergeable_ranks=spelled, special_tokens={})
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in spelled.items():
            self.bytes_a[i] = piece
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.long_a, self.long_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        # Pieces that span a blank after another character would tie words together.
        self.whole = any(re.search("[^▁]▁", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the blank before it."""
        if self.whole:
            return [text]
        if ODD_WHITE.search(text) or text[0] == " ":
            return [w[1:] for w in WORD_END.split(" " + text)]
        return text.split(" ")

    def tokens(self, words: list[str], together: int = 1000) -> tuple[np.ndarray, ...]:
        """The ids of all words in both vocabularies, and each word's number of ids: none if they don't spell it.

        Words go to the tokenizers as texts of ``together`` words. Where such a
        text can't be cut into its words again, they go one by one.
        """
        inner = [w for w in words if w and not w[-1].isspace()]
        texts = [inner[i:i + together] for i in range(0, len(inner), together)] if not self.whole else []
        found = self._encoded(texts)
        alone = [[w] for w in (words if self.whole else [w for w in words if not w or w[-1].isspace()])]
        alone += [[w] for ws, f in zip(texts, found) if f is None for w in ws]
        held = [(ws, f) for ws, f in zip(texts, found) if f is not None]
        none = np.empty(0, np.int64), np.zeros(1, np.int64)
        held += [(ws, f or (*none, *none)) for ws, f in zip(alone, self._encoded(alone))]
        words[:] = [w for ws, _ in held for w in ws]
        return tuple(np.concatenate(part) for part in zip((none[0], none[0], none[0], none[0]), *[f for _, f in held]))

    def _encoded(self, texts: list[list[str]]) -> list[tuple[np.ndarray, ...] | None]:
        joined = [" ".join(ws) for ws in texts]
        first = [self.a.encode_ordinary(" " + t) for t in joined]
        second, out = self.b.encode(joined, num_threads=1), []
        for ws, text, *ids in zip(texts, joined, first, second):
            plain, parts = (" " + text).encode(), []
            ends = np.cumsum([len(w) + 1 for w in ws] if text.isascii() else [len(w.encode()) + 1 for w in ws])
            for i, spelled, size in zip(ids, (self.bytes_a, self.bytes_b), (self.long_a, self.long_b)):
                i = np.array(i, np.int64)
                stops = np.cumsum(size[i])
                last = np.searchsorted(stops, ends)
                if b"".join([spelled[k] for k in i.tolist()]) == plain and (stops[last] == ends).all():
                    parts += [i, np.diff(last + 1, prepend=0)]
            out.append(tuple(parts) if len(parts) == 4 else None)
        return out


class Alignment:
    """The aligned words of some texts. ``pair`` and ``word`` say for each link what it links and where."""

    def __init__(self, aligner: Aligner, texts: list[str | None]):
        index: dict[str, int] = {}
        places = [[index.setdefault(w, len(index)) for w in aligner.words(t)] if t else [] for t in texts]
        words = list(index)
        a, self.n_a, b, self.n_b = aligner.tokens(words)
        moved = np.empty(len(words), np.int64)  # the tokenizers take the words in another order
        moved[[index[w] for w in words]] = np.arange(len(words))
        places = [moved[p] if p else moved[:0] for p in places]
        self.texts = [p if self.n_a[p].all() else p[:0] for p in places]
        self.text = np.repeat(np.arange(len(texts)), [len(p) for p in self.texts])
        self.place = np.concatenate(self.texts)
        end_a, end_b = np.cumsum(aligner.long_a[a]), np.cumsum(aligner.long_b[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        size_a, size_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
        first_b = np.cumsum(size_b) - size_b
        times = size_b[group_a]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        self.a = np.repeat(a, times)
        self.pair = self.a * len(aligner.bytes_b) + b[np.repeat(first_b[group_a], times) + step]
        of_token = np.repeat(np.arange(len(words)), self.n_a)
        self.word = np.repeat(of_token, times)
        last = np.cumsum(size_a) - 1
        self.n_groups = np.bincount(of_token[last], minlength=len(words)) if len(cuts) else self.n_a
        self.ids, self.sizes, self.names = (a, b), (size_a, size_b), aligner.names

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        total = np.concatenate(([0], np.cumsum(of_word[self.place])))
        ends = np.cumsum([len(p) for p in self.texts])
        return total[ends] - total[ends - [len(p) for p in self.texts]]

    def per_word(self, of_link: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(of_link, dtype=np.int64)))
        ends = np.searchsorted(self.word, np.arange(len(self.n_a) + 1))
        return total[ends[1:]] - total[ends[:-1]]

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs and the number of texts that hold each."""
        pairs, number = np.unique(self.pair, return_inverse=True)
        used = np.unique(self.text * len(self.n_a) + self.place)
        text, word = np.divmod(used, max(len(self.n_a), 1))
        first = np.searchsorted(self.word, np.arange(len(self.n_a) + 1))
        times = (first[1:] - first[:-1])[word]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        held = np.repeat(text, times) * len(pairs) + number[np.repeat(first[word], times) + step]
        counts = np.bincount(np.unique(held) % max(len(pairs), 1), minlength=len(pairs))
        return pairs[counts > 0], counts[counts > 0]

    def digests(self) -> list[str]:
        """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        names = self.names
        a, b = ([names[i] for i in ids.tolist()] for ids in self.ids)
        groups, i, j = [], 0, 0
        for m, n in zip(*(s.tolist() for s in self.sizes)):
            if m == n == 1:
                groups.append(f"{a[i]}|{b[j]}")
            else:
                groups.append(f"{','.join(a[i:i + m])}|{','.join(b[j:j + n])}")
            i, j = i + m, j + n
        words, i = [], 0
        for n in self.n_groups.tolist():
            words.append(";".join(groups[i:i + n]))
            i += n
        return [hashlib.sha256(";".join([words[w] for w in p.tolist()]).encode()).hexdigest() if len(p) else ""
                for p in self.texts]


def portions(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[list, list]]:
    """(rows, texts) with some ``size`` characters each, or one longer text."""
    rows, texts, held = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            text = text.as_py()
            rows.append(row)
            texts.append(text)
            held += len(text or "") + 100
            if held > size:
                yield rows, texts
                rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def pair_counts(docs: DataFrame, files) -> DataFrame:
    """(pair, n): the linked pairs of all documents and how many documents hold each."""
    def run(batches):
        aligner = per_worker(files, Aligner)
        for _, texts in portions(batches):
            pairs, counts = Alignment(aligner, texts).document_counts()
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
    return docs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_vectors(counts: DataFrame) -> DataFrame:
    """One row for each bucket of pairs, with its ``PairCounts``."""
    def build(table: pa.Table) -> pa.Table:
        made = PairCounts.of(table["pair"].to_numpy(), table["n"].to_numpy())
        return pa.table({"bucket": table["bucket"][:1], "sizes": pa.array([made.sizes], pa.list_(pa.int64())),
                         "bits": [made.bits.tobytes()], "pairs": [made.pairs.tobytes()],
                         "counts": [made.counts.astype(np.int64).tobytes()]})
    return counts.withColumn("bucket", F.col("pair") % BUCKETS).groupBy("bucket").applyInArrow(build, VECTOR)


class Lookup:
    """Counts of pairs out of all buckets."""

    def __init__(self, rows: list):
        self.buckets = {r.bucket: PairCounts(r.sizes, np.frombuffer(r.bits, "<u8"), np.frombuffer(r.pairs, np.int64),
                                             np.frombuffer(r.counts, np.int64)) for r in rows}

    def find(self, pairs: np.ndarray) -> np.ndarray:
        out, bucket = np.zeros(len(pairs), np.int64), pairs % BUCKETS
        for b, held in self.buckets.items():
            mine = np.flatnonzero(bucket == b)
            out[mine] = held.find(pairs[mine])
        return out


def aligned_rows(docs: DataFrame, files, vectors, tops, complete: bool) -> DataFrame:
    """Each document's numbers; links of pairs that aren't held go to ``rest`` unless they occur in one document only."""
    def run(batches):
        aligner, lookup, top = per_worker(files, Aligner), per_worker(vectors, Lookup), tops.value
        for rows, texts in portions(batches):
            made = Alignment(aligner, texts)
            pairs, number = np.unique(made.pair, return_inverse=True)
            found = lookup.find(pairs)
            count = np.where(found == 0, 1, found)[number] if complete else found[number]
            best = (count == top[made.a]) & (count > 0)
            links = np.bincount(made.word, minlength=len(made.n_a))
            numbers = [made.per_text(w) for w in (
                made.n_a, made.n_b, made.n_groups, links, made.per_word(best), made.per_word(count))]
            rest = [None] * len(rows)
            if not complete:
                open_links = count == 0
                first = np.searchsorted(made.word, np.arange(len(made.n_a) + 1))
                for i, words in enumerate(made.texts):
                    at = [np.arange(first[w], first[w + 1]) for w in words]
                    at = np.concatenate([np.empty(0, np.int64), *at]).astype(np.int64)
                    at = at[open_links[at]]
                    left, which, times = np.unique(made.pair[at], return_index=True, return_counts=True)
                    rest[i] = [{"pair": p, "links": n, "top": t} for p, n, t in zip(
                        left.tolist(), times.tolist(), top[made.a[at][which]].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), *[pa.array(n.astype(np.int64)) for n in numbers],
                 pa.array(made.digests(), pa.string()),
                 pa.array(rest, pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64()), ("top", pa.int64())])))],
                ["row", *NUMBERS, "groups_sha256", "rest"])
    return docs.mapInArrow(run, ALIGNED)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text",
                     held: int = 4_000_000) -> DataFrame:
    """Per row its id, tokens, groups, links, and the counts behind the links.

    ``byte_level`` is the file of a byte-level BPE, ``pieces`` that of a piece
    model that writes blanks as U+2581. ``n_best`` counts the links whose pair is
    the most frequent one of its first token.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    aligner = Aligner(files.value)
    width, ids = len(aligner.bytes_b), len(aligner.bytes_a)
    # The row's id travels with it, so nothing depends on the order in which rows are read.
    rows = docs.select(F.col(id_column).alias("row"), F.col(text).alias("text"))
    counts = stored(pair_counts(rows, files), "pair_counts")
    powers = [1 << k for k in range(1, 63)]
    above = counts.agg(*[F.count_if(F.col("n") >= p).alias(str(p)) for p in powers]).first()
    least = next(p for p in powers if above[str(p)] <= held)
    vectors = spark.sparkContext.broadcast(count_vectors(counts.filter(F.col("n") >= least)).collect())
    top = np.zeros(ids, np.int64)
    for r in counts.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("n").alias("n")).collect():
        top[r.a] = r.n
    found = aligned_rows(rows, files, vectors, spark.sparkContext.broadcast(top), least == 2)
    if least == 2:
        return found.select(F.col("row").alias(id_column), *NUMBERS, "groups_sha256")
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "aligned")
    rare = counts.filter(F.col("n") < least)
    rest = found.select("number", F.explode("rest").alias("r")).select("number", "r.*").join(rare, "pair")
    sums = rest.groupBy("number").agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("links")).otherwise(0)).alias("best"),
                                      F.sum(F.col("n") * F.col("links")).alias("sum"))
    return found.join(sums, "number", "left").select(
        F.col("row").alias(id_column), *NUMBERS[:4], (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two public vocabularies cut every document, and how common the links between their tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
