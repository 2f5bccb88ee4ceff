"""Token ids in compact binary files.

Ids are packed into 64-bit words.  The top four bits of a word, its selector,
say how many ids the other sixty hold and how wide they are.  An id of more
than sixty bits is escaped: its word holds the id's place in a list of plain
numbers.  Every document starts a new word, and so does every 1,024th id in it;
the file says where, so that all blocks are decoded at once, or any by itself.

A file is a line of JSON that tells where each array lies, then the arrays.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import map_stream, read_table
from provenant.operators.sequence import running_aggregate
from provenant.workspace import new_run_folder

BLOCK = 1024  # ids
TOGETHER = 1 << 17  # ids that are packed at once, about
IDS_PER_FILE = 1 << 24
END_OF_TEXT = 2

# Ids in a word and bits of each, by selector. Selector 0 marks an escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD = np.uint64((1 << 60) - 1)


def block_ends(sizes: np.ndarray) -> np.ndarray:
    """Where the blocks of consecutive documents with ``sizes`` ids end, counted in ids."""
    blocks = -(-sizes // BLOCK)
    first = np.repeat(np.cumsum(blocks) - blocks, blocks)
    within = (np.arange(len(first)) - first + 1) * BLOCK
    return np.repeat(np.cumsum(sizes) - sizes, blocks) + np.minimum(within, np.repeat(sizes, blocks))


def pack(ids: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Pack the ids of consecutive documents: ``words``, ``escapes``, and the word at which each block starts."""
    ends = np.append(0, block_ends(sizes))
    cuts = [0, *np.searchsorted(ends, np.arange(TOGETHER, ends[-1], TOGETHER)).tolist(), len(ends) - 1]
    packed = [_pack_blocks(ids[ends[a] : ends[b]].astype(np.uint64), ends[a : b + 1] - ends[a]) for a, b in zip(cuts, cuts[1:]) if a < b]
    words, escapes, blocks = ([part[k] for part in packed] for k in range(3))
    before = np.cumsum([0, *map(len, words)]).tolist()
    words = np.concatenate([*words, np.zeros(0, np.uint64)])
    escaped = np.flatnonzero(words >> np.uint64(60) == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return {
        "words": words, "escapes": np.concatenate([*escapes, np.zeros(0, np.uint64)]),
        "blocks": np.concatenate([*map(np.add, blocks, before), np.zeros(0, np.int64)]),
    }


def _pack_blocks(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escaped ids and first words of blocks that lie between neighbouring ``ends``."""
    starts, ends = ends[:-1], ends[1:]
    end = np.repeat(ends, ends - starts)
    # The last selector wide enough for each id, with room after each block for ids that fit anywhere.
    place = np.arange(len(ids)) + np.repeat(np.arange(len(starts)) * COUNTS[-1], ends - starts)
    narrowest = np.full(len(ids) + len(starts) * COUNTS[-1], len(COUNTS) - 1, np.uint8)
    narrowest[place] = sum((ids <= (1 << int(width)) - 1).view(np.uint8) for width in WIDTHS[1:])
    selector = (narrowest >= 1).view(np.uint8)
    for s in range(2, len(COUNTS)):  # the last that fits all ids of a word holds the most
        if more := COUNTS[s] - COUNTS[s - 1]:
            narrowest = np.minimum(narrowest[:-more], narrowest[more:])
        selector[: len(narrowest)] += narrowest >= s
    selector = selector[place]
    taken, at, live = [], starts, ends
    while len(at):  # one word of every block at a time
        taken.append(at)
        at = at + COUNTS[selector[at]]
        more = at < live
        at, live = at[more], live[more]
    first = np.sort(np.concatenate(taken))
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(COUNTS)):
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(rows) else 0):
            source = first[rows] + k
            inside = source < end[first[rows]]
            words[rows[inside]] |= ids[source[inside]] << np.uint64(k * WIDTHS[s])
    return words, ids[first[chosen == 0]], np.searchsorted(first, starts)


def unpack(words: np.ndarray, escapes: np.ndarray, blocks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All ids of documents with ``sizes`` ids, packed by ``pack``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selector]
    ends = block_ends(sizes)
    if len(blocks):  # the last word of a block may hold fewer ids than it has room for
        room = np.add.reduceat(held, blocks)
        held[np.append(blocks[1:], len(words)) - 1] -= room - np.diff(ends, prepend=0)
    first = np.cumsum(held) - held
    ids = np.zeros(int(held.sum()), np.uint64)
    for s in range(1, len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(rows) else 0):
            inside = rows[held[rows] > k]
            ids[first[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[s]) & mask
    escaped = np.flatnonzero(selector == 0)
    ids[first[escaped]] = escapes[(words[escaped] & PAYLOAD).astype(np.int64)]
    return ids


def to_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    places, at = {}, 0
    for name, values in arrays.items():
        places[name] = [values.dtype.str, len(values), at]
        at += values.nbytes + -values.nbytes % 8
    head = json.dumps(places).encode()
    body = (part for values in arrays.values() for part in (values.tobytes(), bytes(-values.nbytes % 8)))
    return b"".join([head, b" " * (-(len(head) + 1) % 8), b"\n", *body])


def from_bytes(data: bytes) -> dict[str, np.ndarray]:
    head = data.index(b"\n") + 1
    return {n: np.frombuffer(data, kind, size, head + at) for n, (kind, size, at) in json.loads(data[:head]).items()}


class Encoder:
    """Encodes with a byte-level vocabulary that drops white space, so that each distinct word is encoded once.

    Punctuation after a letter counts as a word of its own.  Most new words are then a run of letters.  The vocabulary
    writes each of these letters in its own way, whatever stands beside it, so such words go straight to its model.
    The others are encoded together, with a zero byte between them to tell their ids apart.
    """

    REMEMBERED = 1_000_000  # words whose ids a worker keeps at once, about
    CHARACTERS = 1 << 22  # of text whose words are looked up at once, about
    ALPHABETS = range(0x41, 0x530)  # Latin, Greek and Cyrillic
    PUNCTUATION = ".,;:!?"

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.mark = self._ids_of("\0")
        if len(self.mark) != 1 or len(self._ids_of("\0 \t\n\v\f\r\0")) != 2:
            raise ValueError("the vocabulary must be byte-level and drop white space")
        self.spelling = self._spelling()
        self.letters = "".join(map(chr, self.spelling))
        self.plain = re.compile(f"[{self.letters}]+" if self.letters else "(?!)").fullmatch
        self.seen: dict[str, bytes] = {}

    def _spelling(self) -> dict[int, str]:
        """How the model is given each letter that stays together with letters and apart from the punctuation after it."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = [*filter(str.isalpha, map(chr, self.ALPHABETS))]
        kept_whole = re.compile(f"[{''.join(letters)}]+([{self.PUNCTUATION}]|$)").search
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        if cutter is None or any(map(kept_whole, added)):
            return {}

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        found = {}
        for letter in letters:
            own = pieces(letter)
            if pieces(f"a{letter}{letter}a") == [f"a{own[0] * 2}a"] and all(pieces(letter + sign) == [*own, sign] for sign in self.PUNCTUATION):
                found[ord(letter)] = own[0]
        return found

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of consecutive texts, and how many each text has, some texts at a time.  A null counts as empty."""
        texts = texts.fill_null("")
        upto = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(upto, upto[start] + self.CHARACTERS, "right")) - 1)
            yield self._encode(texts[start:end])
            start = end

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.letters:
            texts = pc.replace_substring_regex(texts, f"([{self.letters}])([{self.PUNCTUATION}])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.seen) > self.REMEMBERED:
            self.seen = {}
        found = [*map(self.seen.get, distinct)]
        if new := [k for k, ids in enumerate(found) if ids is None]:
            self._learn([distinct[k] for k in new])
            for k in new:
                found[k] = self.seen[distinct[k]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        each = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[each]))
        shift = (np.cumsum(sizes) - sizes)[each] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, sizes[each]) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.append(0, np.cumsum(words.value_lengths().to_numpy()))])

    def _learn(self, words: list[str]) -> None:
        seen, tokenize = self.seen, self.model.tokenize
        others = []
        for word in words:
            if self.plain(word):
                seen[word] = array("I", [token.id for token in tokenize(word.translate(self.spelling))]).tobytes()
            else:
                others.append(word)
        joined = [word for word in others if "\0" not in word]
        ids = self._ids_of("\n\0\n".join([*joined, ""]))
        ends = (4 * np.flatnonzero(ids == self.mark)).tolist()
        data = ids.tobytes()
        seen.update(zip(joined, (data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))))
        seen.update((word, self._ids_of(word).tobytes()) for word in others if "\0" in word)


@lru_cache(maxsize=1)
def _encoder(description: str) -> Encoder:
    """The encoder of this worker, which keeps its words from task to task."""
    return Encoder(description)


def write_files(
    documents: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_OF_TEXT, ids_per_file: int = IDS_PER_FILE
) -> DataFrame:
    """Encode all texts and write their ids, each text followed by ``end_id``, as files under ``folder``.

    Documents lie in the files in ascending order of doc_id, nulls first; rows
    with the same doc_id are all kept.  A null text counts as empty.  The
    vocabulary must drop white space.  Returns a row per file: its name, how
    many documents and ids it has, and ``first``, the ids in all files before it.
    The same rows are kept in ``folder``/index.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def save(name: str, keys: list, sizes: list[np.ndarray], ids: list[np.ndarray]) -> dict:
        size = np.concatenate(sizes)
        arrays = {
            "doc_id": np.array([k or 0 for k in keys], np.int64), "no_doc_id": np.array([k is None for k in keys]),
            "sizes": size, **pack(np.concatenate(ids), size),
        }
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/files")
        attempt = f"{root}/.{name}-{uuid.uuid4().hex}"  # a repeated task replaces the file as a whole
        with store.open_output_stream(attempt) as out:
            out.write(to_bytes(arrays))
        store.move(attempt, f"{root}/files/{name}")
        return {"file": [name], "documents": [len(keys)], "ids": [int(size.sum())]}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, part, number = _encoder(shared.value), TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0
        for batch in batches:
            names = iter(batch.column("doc_id").to_pylist())
            for found, size in encoder.encode(batch.column("text")):
                found, size, start = np.insert(found, np.cumsum(size), end_id), size + 1, 0
                ends = np.cumsum(size)
                while start < len(size):
                    full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + ids_per_file - held)) + 1
                    keys.extend(islice(names, min(full, len(size)) - start))
                    sizes.append(size[start:full])
                    ids.append(found[ends[start] - size[start] : ends[min(full, len(size)) - 1]])
                    held += len(ids[-1])
                    start = full
                    if held >= ids_per_file:
                        yield save(f"part-{part:06d}-{number:06d}.ids", keys, sizes, ids)
                        keys, sizes, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield save(f"part-{part:06d}-{number:06d}.ids", keys, sizes, ids)

    # The second key spreads rows that share a doc_id over the partitions.
    spread = F.monotonically_increasing_id()
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text").withColumn("row", spread)
        .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    )
    files = map_stream(ordered, work, "file string, documents long, ids long").checkpoint()
    index = running_aggregate(files, ["file"], "ids", "first", include_current=False)
    index.withColumn("first", F.coalesce("first", F.lit(0)).cast("long")).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.parquet(f"{folder}/index")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read what ``write_files`` wrote: doc_id, ``start`` (ids of all documents before it), n_tokens, and its ids.

    ``ids`` are little-endian unsigned 32-bit integers, ready for a training job to map.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield decode(os.path.basename(path.as_py()), from_bytes(content.as_py()))

    def decode(file: str, found: dict[str, np.ndarray]) -> dict:
        sizes = found["sizes"]
        ids = unpack(found["words"], found["escapes"], found["blocks"], sizes).astype("<u4")
        ends = np.cumsum(sizes)
        return {
            "file": [file] * len(sizes),
            "doc_id": [None if none else key for key, none in zip(found["doc_id"].tolist(), found["no_doc_id"].tolist())],
            "place": ends - sizes, "n_tokens": sizes, "ids": [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)],
        }

    index = spark.read.parquet(f"{folder}/index")
    if index.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    files = spark.read.format("binaryFile").load(f"{folder}/files").select("path", "content")
    rows = map_stream(files, work, "file string, doc_id long, place long, n_tokens long, ids binary")
    return rows.join(index.select("file", "first"), "file").select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole document table as token files with the vocabulary in ``TOKENIZER_DIR``, and read them back."""
    folder = new_run_folder(spark, "token-files")
    write_files(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
