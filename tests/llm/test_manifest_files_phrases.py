"""Merkle manifest, token files and phrases against brute force on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from provenant.llm import manifest, phrases, token_files
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, tree string, word string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang); the last two columns clash with names used inside the operators."""
    return spark.createDataFrame([(k, t, lang, "web", None if t is None else len(t), "x", "y") for k, t, lang in rows], DOCUMENTS)


# ------------------------------------------------------------------ manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*fields)


def fold(nodes, place):
    """Root of a tree, and the siblings of one leaf on the way there."""
    siblings = []
    while len(nodes) > 1:
        run = place // 8 * 8
        siblings += [d for k, d in enumerate(nodes[run : run + 8], run) if k != place]
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        place //= 8
    return nodes[0], siblings


@pytest.mark.parametrize("block_levels", [4, 1])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    sizes = {None: 9, "de": 1, "en": 75, "fr": 8, "é": 2} | {f"l{k}": 1 for k in range(6)}
    rows = [(k * 7 % 1000 + 1000 * n, f"Text {k} É", lang) for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    rows += [(5000, None, "en"), (5001, "", "en"), (None, "no id", "en"), (5002, "same", "en"), (5002, "same", "en")]
    random.Random(2).shuffle(rows)
    table = documents(spark, rows)
    found = manifest.build(manifest.leaves_of(table, F.col("doc_id") % 3 == 0), block_levels).collect()
    assert len(found) == len(rows)

    trees = {}
    for key, text, lang in rows:
        leaf = plain_leaf((key, "web", lang, None if text is None else len(text), text))
        trees.setdefault(lang, []).append((key is not None, key or 0, leaf))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf for *_, leaf in sorted(trees[lang])] for lang in order}
    subroots = [fold(leaves[lang], 0)[0] for lang in order]
    expected = Counter()
    for n, lang in enumerate(order):
        root, upper = fold(subroots, n)
        for k, leaf in enumerate(leaves[lang]):
            subroot, lower = fold(leaves[lang], k)
            expected[leaf, subroot, root, *lower, *upper] += 1
    assert Counter((r.leaf, r.subroot, r.root, *r.siblings) for r in found) == expected
    texts = {k: t for k, t, _ in rows}
    for r in found:
        damaged = r.key is not None and r.key % 3 == 0 and texts[r.key] and texts[r.key] != texts[r.key].lower()
        assert (r.version[-1] != r.root) == bool(damaged)
    assert manifest.build(manifest.leaves_of(table.limit(0), F.lit(True))).isEmpty()


# --------------------------------------------------------------- token files


def test_packing_is_an_exact_round_trip():
    draw = np.random.default_rng(5)
    parts = [np.zeros(200), np.ones(61), draw.integers(0, 50_000, 5000), draw.integers(0, 9, 3000), [2**60, 2**64 - 1, 2**60 - 1, 0], [7]]
    ids = np.concatenate([np.array(p, np.uint64) for p in parts])
    for sizes in ([len(ids)], [0, 1, 0, 1023, 1025, 1024, len(ids) - 3073, 0], [1] * len(ids)):
        sizes = np.array(sizes)
        packed = token_files.from_bytes(token_files.to_bytes(token_files.pack(ids, sizes)))
        assert np.array_equal(token_files.unpack(**packed, sizes=sizes), ids)
    assert len(token_files.pack(np.zeros(1024, np.uint64), np.array([1024]))["words"]) == 18
    none = np.zeros(0, np.int64)
    assert len(token_files.unpack(**token_files.pack(none, none), sizes=none)) == 0


def test_token_files_hold_what_the_library_encodes(spark, tmp_path):
    from tokenizers import Tokenizer

    draw = random.Random(3)
    odd = ["", None, " ", "Ünï  ΣΑΣ Σ́x", "a\x1cb\x85c\xa0d", "x<|endoftext|>y <|startoftext|>", "漢字" * 300, "e ́ don't 12", "b" * 3000, "w " * 20_000]
    odd += ["".join(chr(draw.choice([32, 39, 10, 9, 65, 101, 115, 0x301, 0x663, 0x3A3, 0x4E2D, 0x1F600])) for _ in range(80)) for _ in range(60)]
    rows = [(k * 37 % 101, text, None) for k, text in enumerate(odd)] + [(None, "no id", None), (5000, "twice", None), (5000, "twice", None)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_files(documents(spark, rows), vocabulary, f"file://{tmp_path}/a", ids_per_file=500)
    found = token_files.read_files(spark, f"file://{tmp_path}/a").orderBy("start").collect()
    library, start = Tokenizer.from_file(vocabulary), 0
    for row, (key, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(rows) and len(os.listdir(tmp_path / "a" / "files")) > 8
    token_files.write_files(documents(spark, rows).limit(0), vocabulary, str(tmp_path / "b"))
    assert token_files.read_files(spark, str(tmp_path / "b")).isEmpty()


def test_words_are_encoded_once_whatever_punctuation_follows():
    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    list(encoder.encode(pa.array(["river été . , !?"])))
    known = set(encoder.seen)
    list(encoder.encode(pa.array(["river, river. été! river?", "été, river!?"])))
    assert set(encoder.seen) - known == {"!", "?"}


@pytest.mark.parametrize("parts_punctuation, added", [(True, None), (False, None), (True, "b."), (True, "Ab")])
def test_encoder_equals_the_library(parts_punctuation, added):
    from tokenizers import Tokenizer, pre_tokenizers

    library = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    if not parts_punctuation:
        plain_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), plain_bytes])
    if added:
        library.add_tokens([added])
    draw = random.Random(8)
    pieces = ["Ab", "b", "the", "İ", "Σ", "ς", "ǅ", "ŉ", "H\u0331", "\u0301", "\u0338", "é", "Ж", "ª", "٣", "7", "漢", "'s", "'", "<|endoftext|>", "\0"]
    texts = ["".join(draw.choices([*pieces, *".,;:!?= \n\v\x1c"], k=draw.randint(0, 40))) for _ in range(400)] + [None]
    encoder = token_files.Encoder(library.to_str())
    encoder.CHARACTERS = 2000
    assert bool(encoder.letters) == (parts_punctuation and not added)
    ids, sizes = map(np.concatenate, zip(*encoder.encode(pa.array(texts))))
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert sizes.tolist() == [*map(len, expected)]
    assert ids.tolist() == [k for each in expected for k in each]


# ------------------------------------------------------------------- phrases


def brute_force_phrases(rows, least, most):
    counts, n = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for mark in ".,;:!?\n\v\f\r":
            lowered = lowered.replace(mark, "\n")
        for piece in lowered.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            n[lang] += len(words)
            seen = counts.setdefault(lang, Counter())
            for size in range(1, 5):
                seen.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in often.items():
            inside = [b for q, b in often.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least, most, stretch", [(3, 40, 500), (2, 100_000, 1 << 20)])
def test_phrases_against_brute_force(spark, least, most, stretch):
    draw = random.Random(9)
    words = ["new", "York", "CITY", "of", "the", "é", "ab\x01", "b,", "c.", "x\ty", "hot-dog", "z\n", "  ", " "]
    rows = [(k, " ".join(draw.choices(words, k=draw.randint(0, 40))), draw.choice(["en", "de", None, "und"])) for k in range(300)]
    rows += [(1000, None, "en"), (1001, "", "xx"), (1002, "of the " * 500, "en"), (1003, "same phrase here", "de")] + [(1004, "in new york city", "en")] * 50
    found = phrases.mine(documents(spark, rows), least=least, most=most, stretch_words=stretch).collect()
    assert sorted(map(tuple, found)) == brute_force_phrases(rows, least, most)
    assert phrases.mine(documents(spark, rows).limit(0)).isEmpty()


@pytest.mark.parametrize("bits, share_bits", [(6, 2), (32, 5), (40, 0), (64, 3)])
def test_filters_keep_every_key_and_count(bits, share_bits):
    draw = np.random.default_rng(bits)
    key = lambda n: draw.integers(0, (1 << bits) - 1, n, np.uint64, endpoint=True)
    left, right = key(500), key(500)
    again = draw.integers(0, 500, 3000)
    shuffled = phrases.permute(left[again], right[again], bits)
    parts = [[*phrases.QuotientFilter.count(bits, *(half[k::3] for half in shuffled)).shares(share_bits)] for k in range(3)]
    whole = Counter()
    for share in range(1 << share_bits):
        same = [data for part in parts for k, data in part if k == share] * 200
        if same:
            merged = phrases.QuotientFilter.merge(phrases.QuotientFilter.from_bytes(d, bits, share, share_bits) for d in same)
            assert np.all(np.diff(merged.left.astype(object)) >= 0)
            back = phrases.restore(merged.left, merged.right, bits)
            whole.update(dict(zip(zip(*map(np.ndarray.tolist, back)), merged.counts.tolist())))
    expected = Counter(zip(left[again].tolist(), right[again].tolist()))
    assert whole == {pair: 200 * n for pair, n in expected.items()}
