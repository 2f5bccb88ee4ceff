"""Byte-level BPE encoding with a lexicon automaton for frequent words.

Frequent words of the corpus are encoded once and compiled into a minimal
acyclic transducer: words share prefixes and suffixes, and the outputs along a
path add up to the word's number, which points to its token ids.  The arrays
are written to one file that Spark ships to every executor, where all workers
map the same copy into memory.  Words outside the lexicon are merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import json
import os
import re
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import map_batches, read_table, texts_of

LEXICON_WORDS = 100_000
# How the vocabulary cuts text into words before merging.
SPLIT = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same for ASCII text, where the standard library's expressions are faster.
SPLIT_ASCII = r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"


class Lexicon:
    """A minimal acyclic transducer from byte strings to numbers 0, 1, 2, ... in sorted order, and their token ids.

    Arcs are kept in one sorted array of state * 256 + byte, so that a step is
    a binary search and many words step at once.
    """

    ARRAYS = ("arcs", "target", "output", "final", "offsets", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """Compile ``entries``; states that accept the same endings are merged as soon as they are complete."""
        words = sorted(entries)
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (accepts, ((byte, state), ...))
        path: list[list] = [[False, []]]

        def close(down_to: int) -> None:
            while len(path) > down_to + 1:
                accepts, arcs = path.pop()
                key = (accepts, tuple(arcs))
                if key not in known:
                    known[key] = len(states)
                    states.append(key)
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

        last = b""
        for word in words:
            same = len(os.path.commonprefix([last, word]))
            close(same)
            for byte in word[same:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(0)
        states.append((path[0][0], tuple(path[0][1])))
        below = []  # words that each state accepts; targets come before their sources
        arcs = []
        for state, (accepts, out) in enumerate(states):
            count = int(accepts)
            for byte, target in out:
                arcs.append((state * 256 + byte, target, count))
                count += below[target]
            below.append(count)
        table = np.array(arcs, np.int64).reshape(-1, 3)
        ids = [entries[w] for w in words]
        return cls({
            "arcs": table[:, 0].copy(), "target": table[:, 1].copy(), "output": table[:, 2].copy(),
            "final": np.array([s[0] for s in states]),
            "offsets": np.cumsum([0, *map(len, ids)]), "ids": np.array([*chain(*ids)], np.int64),
        })

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 for words outside the lexicon."""
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        state = np.full(len(words), len(self.final) - 1)
        number = np.zeros(len(words), np.int64)
        live, depth = np.arange(len(words)), 0
        while len(live := live[size[live] > depth]) and len(self.arcs):
            step = state[live] * 256 + text[start[live] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, step), len(self.arcs) - 1)
            found = self.arcs[arc] == step
            state[live] = np.where(found, self.target[arc], -1)
            number[live] += self.output[arc]
            live, depth = live[found], depth + 1
        ends = (state >= 0) & (size <= depth) & self.final[state]
        return np.where(ends, number, -1)

    def look_up(self, words: list[bytes]) -> list[list[int] | None]:
        numbers = self.numbers(words)
        return [self.ids[self.offsets[n] : self.offsets[n + 1]].tolist() if n >= 0 else None for n in numbers.tolist()]

    def save(self, path: str) -> None:
        """One file: a JSON line that says where each array lies, then the arrays."""
        body, places = io.BytesIO(), {}
        for name in self.ARRAYS:
            values = getattr(self, name)
            places[name] = [values.dtype.str, len(values), body.tell()]
            body.write(values.tobytes() + bytes(-values.nbytes % 8))
        head = json.dumps(places).encode()
        with open(path, "wb") as out:
            out.write(head + b" " * (-(len(head) + 1) % 8) + b"\n" + body.getvalue())

    @classmethod
    def load(cls, path: str) -> Lexicon:
        with open(path, "rb") as file:
            head = file.readline()
        whole = np.memmap(path, np.uint8, "r", offset=len(head))
        part = lambda kind, n, at: whole[at : at + n * np.dtype(kind).itemsize].view(kind)
        return cls({name: part(*place) for name, place in json.loads(head).items()})


@dataclass
class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary.

    ``ranks`` gives the rank of each pair of token ids that can be joined (see
    ``pair``), and ``joined`` the id of the result by rank.
    """

    tokens: dict[int, bytes]
    ranks: dict[int, int]
    joined: list[int]
    special: dict[str, int]

    LONG = 200  # bytes from which a heap pays off
    WIDTHS = (8, 12, 16, 24)  # bytes of the words that are merged together

    def __post_init__(self):
        self.single = {token[0]: i for i, token in self.tokens.items() if len(token) == 1}
        tokens = self.tokens | {i: t.encode() for t, i in self.special.items()}
        self.bytes_of = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.digits_of = [*map(str, range(len(self.bytes_of)))]
        pairs = np.fromiter(self.ranks, np.int64, len(self.ranks))
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.fromiter(self.ranks.values(), np.int64, len(order))[order], len(self.joined))
        self._joined = np.array(self.joined, np.int64)
        self._byte_ids = np.array([self.single.get(b, -1) for b in range(256)])

    @staticmethod
    def pair(a: int, b: int) -> int:
        return a << 32 | b

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read a tokenizer description in JSON. Its strings show printable Latin-1 bytes as
        themselves and the other bytes, in order, as the characters from U+0100 on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}
        described = json.loads(text)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ids = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        return cls(
            {i: bytes(map(byte_of.__getitem__, t)) for t, i in ids.items()},
            {cls.pair(ids[a], ids[b]): k for k, (a, b) in enumerate(merges)},
            [ids[a + b] for a, b in merges],
            special,
        )

    def merge(self, word: bytes) -> list[int]:
        """Token ids of a word: always join the adjacent pair of least rank, the leftmost first."""
        parts = [*map(self.single.__getitem__, word)]
        if len(parts) > self.LONG:
            return self._merge_long(parts)
        rank, never, joined = self.ranks.get, len(self.joined), self.joined
        ranks = [rank(a << 32 | b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            k = ranks.index(least)
            parts[k] = new = joined[least]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] << 32 | new, never)
            if k < len(ranks):
                ranks[k] = rank(new << 32 | parts[k + 1], never)
        return parts

    def merge_many(self, words: list[bytes]) -> list[list[int]]:
        """``merge`` of each word. Words of similar length take each step together, one row of an array for each."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        merged: list[list[int]] = [[]] * len(words)
        shortest = 1
        for width in self.WIDTHS:
            here = np.flatnonzero((size >= shortest) & (size <= width))
            if len(here):
                for k, ids in zip(here.tolist(), self._merge_rows([words[k] for k in here.tolist()], size[here], width)):
                    merged[k] = ids
            shortest = width + 1
        for k in np.flatnonzero(size >= shortest).tolist():
            merged[k] = self.merge(words[k])
        return merged

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; pairs that never join, and pairs with an id of -1, rank last."""
        pairs = np.where(right < 0, -1, left << 32 | right)
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], len(self.joined))

    def _merge_rows(self, words: list[bytes], size: np.ndarray, width: int) -> Iterator[list[int]]:
        column = np.arange(width)
        text = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        parts = np.where(column < size[:, None], self._byte_ids[text], -1)
        ranks = np.full(parts.shape, len(self.joined))
        ranks[:, :-1] = self._ranks_of(parts[:, :-1], parts[:, 1:])
        done, count, rows = parts.copy(), size.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            live = least < len(self.joined)
            if not live.all():
                done[rows[~live]] = parts[~live]
                rows, parts, ranks, at, least = rows[live], parts[live], ranks[live], at[live], least[live]
            every, new = np.arange(len(rows)), self._joined[least]
            moved = column[:-1] > at[:, None]
            parts[:, :-1] = np.where(moved, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(moved | (column[:-1] == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            parts[:, -1], ranks[:, -1] = -1, len(self.joined)
            parts[every, at] = new
            ranks[every, at] = self._ranks_of(new, parts[every, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._ranks_of(parts[inner, at[inner] - 1], new[inner])
            count[rows] -= 1
        return (ids[:n] for ids, n in zip(done.tolist(), count.tolist()))

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with the candidate pairs in a heap: n log n steps for n bytes."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (r := self.ranks.get(self.pair(parts[left], parts[right]))) is not None:
                heapq.heappush(heap, (r, left))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while heap:
            r, k = heapq.heappop(heap)
            right = after[k]
            if parts[k] < 0 or right == len(parts) or self.ranks.get(self.pair(parts[k], parts[right])) != r:
                continue  # one side has been joined to something else since
            parts[k], parts[right] = self.joined[r], -1
            after[k] = after[right]
            if after[k] < len(parts):
                before[after[k]] = k
            offer(before[k], k)
            offer(k, after[k])
        return [p for p in parts if p >= 0]


def _about(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """Lists of consecutive texts that reach ``characters`` together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some


class Encoder:
    """Encodes texts with a lexicon for frequent words and exact merges for the rest."""

    REMEMBERED = 400_000  # words whose ids a worker keeps at once, about
    CHARACTERS = 2_000_000  # of texts that are encoded together

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.words, self.ascii_words = regex.compile(SPLIT).findall, re.compile(SPLIT_ASCII).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.seen: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each text. Texts are taken some at a time, so that their new words are looked up together."""
        for some in _about(texts, self.CHARACTERS):
            cut = [self._cut(text) for text in some]
            self._learn(set(chain.from_iterable(cut)))
            for words in cut:
                yield [*chain.from_iterable(map(self.seen.__getitem__, words))]

    def _cut(self, text: str) -> list[str]:
        words = self.ascii_words if text.isascii() else self.words
        pieces = self.special.split(text) if self.special else [text]
        if len(pieces) == 1:
            return words(text)
        return [w for k, piece in enumerate(pieces) for w in ([piece] if k % 2 else words(piece))]

    def _learn(self, words: set[str]) -> None:
        if len(self.seen) > self.REMEMBERED:
            self.seen = {}
        new = [*(words - self.seen.keys())]
        raw = [w.encode() for w in new]
        known = self.lexicon.look_up(raw)
        merged = iter(self.vocabulary.merge_many([data for data, ids in zip(raw, known) if ids is None]))
        for word, ids in zip(new, known):
            self.seen[word] = tuple(next(merged) if ids is None else ids)
        for word in words & self.vocabulary.special.keys():
            self.seen[word] = (self.vocabulary.special[word],)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(documents: DataFrame, most: int) -> list[str]:
    """The ``most`` frequent words of all texts, cut as the vocabulary cuts them.

    Words are counted exactly and fall into levels of about equal counts.  Only
    the sizes of the levels and the chosen words reach the driver.  Which words
    of the last level still fit is left open.
    """
    word = F.explode(F.regexp_extract_all("text", F.lit(SPLIT), F.lit(0))).alias("word")
    counts = documents.select(word).groupBy("word").agg(F.floor(F.log2(F.count(F.lit(1))) * 8).alias("level"))
    counts = counts.persist(StorageLevel.DISK_ONLY)
    try:
        room, last = most, -1
        for level, size in sorted(counts.groupBy("level").count().collect(), reverse=True):
            if size > room:
                last = level
                break
            room -= size
        chosen = counts.where(F.col("level") > last).collect() + counts.where(F.col("level") == last).limit(room).collect()
        return [r.word for r in chosen]
    finally:
        counts.unpersist()


def ship_lexicon(spark: SparkSession, documents: DataFrame, vocabulary: Vocabulary, most: int) -> str:
    """Build the lexicon of ``documents`` and send it to all executors; returns the file's name there."""
    words = [w.encode() for w in frequent_words(documents, most)]
    lexicon = Lexicon.build(dict(zip(words, vocabulary.merge_many(words))))
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{os.urandom(8).hex()}.bin")
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


_encoders: dict[str, Encoder] = {}  # one for each lexicon that this worker has opened


def encode_documents(documents: DataFrame, tokenizer_json: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Per row of ``documents``: doc_id, its token ids, and the text decoded from them.

    ``tokenizer_json`` is the vocabulary file.  Special tokens written out in a
    text become their own ids; none are added.  Null texts are encoded as
    empty.  The lexicon holds the ``lexicon_words`` most frequent words, which
    bounds its size; it changes the speed only, never the ids.
    """
    return _encoded(
        documents, tokenizer_json, lexicon_words, "doc_id long, ids array<int>, decoded string",
        lambda _, ids, decoded: {"ids": ids, "decoded": decoded},
    )


def _encoded(documents: DataFrame, tokenizer_json: str, lexicon_words: int, schema: str, columns) -> DataFrame:
    spark = documents.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file:
        description = file.read()
    shared = spark.sparkContext.broadcast(description)
    name = ship_lexicon(spark, documents, Vocabulary.parse(description), lexicon_words)

    def work(batch: pa.RecordBatch) -> dict:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(Vocabulary.parse(shared.value), Lexicon.load(SparkFiles.get(name)))
        encoder = _encoders[name]
        rows = []
        for ids in encoder.encode(texts_of(batch)):
            rows.append(columns(encoder.vocabulary, ids, encoder.decode(ids)))
        return {"doc_id": batch.column("doc_id")} | {c: [r[c] for r in rows] for c in schema_columns}

    schema_columns = [part.split()[0] for part in schema.split(", ")][1:]
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), work, schema)


def token_digests(documents: DataFrame, tokenizer_json: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 digests of the comma-joined ids and of the decoded text."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _encoded(
        documents, tokenizer_json, lexicon_words,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda vocabulary, ids, decoded: {
            "n_tokens": len(ids),
            "ids_sha256": digest(",".join(map(vocabulary.digits_of.__getitem__, ids))),
            "decoded_sha256": digest(decoded),
        },
    )


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the whole document table with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary)
