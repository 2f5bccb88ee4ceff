"""Operators that look at one text at a time, on small made-up rows with odd ones among them."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from provenant.llm import language, lexicon, mixing, quality, sharding, toxicity, urls

DOCUMENTS = "doc_id long, text string, lang string, source string, size int"  # the last clashes with an output column


def documents(spark, texts, lang=None, source=None):
    return spark.createDataFrame([(k, t, lang, source, 0) for k, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_those_of_the_tokenizers_library(spark, vocabulary_file):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = ["", " ", "it's  we'll\n\n x", "<|endoftext|>a <|endoftext|>", "Ünïcödé 漢字 🙂 ​", "a" * 5000, None]
    texts += ["".join(chr(draw.choice([32, 39, 10, 65, 101, 115, 0x663, 0x4E2D, 0x1F600])) for _ in range(60)) for _ in range(60)]
    library = Tokenizer.from_file(vocabulary_file)
    rows = {r.doc_id: r for r in lexicon.encode_documents(documents(spark, texts), vocabulary_file, 20).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k].ids == ids and rows[k].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_frequent_words_are_the_most_frequent_up_to_the_limit(spark):
    rows = documents(spark, ["a" + " a" * 40 + " b" * 9 + " c d e", None, "", " b c"])
    assert set(lexicon.frequent_words(rows, 2)) == {" a", " b"}
    some = lexicon.frequent_words(rows, 4)
    assert len(some) == 4 and {" a", " b", " c"} < set(some)
    assert set(lexicon.frequent_words(rows, 100)) == {"a", " a", " b", " c", " d", " e"}
    assert lexicon.frequent_words(rows.limit(0), 5) == []


def test_merging_many_words_equals_merging_each(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = lexicon.Vocabulary.parse(file.read())
    words = [b"", b"a", b" the", b"aaaaaaa", " größer".encode(), b" internationalisation", b"xyz" * 30, b"\n\n", b"ab" * 150]
    assert vocabulary.merge_many(words) == [vocabulary.merge(w) for w in words]
    assert vocabulary.merge_many([]) == []


def test_lexicon_finds_its_words_only_and_shares_endings(tmp_path):
    words = [a + b for a in ("work", "talk", "walk", "") for b in ("ing", "ed", "s")]
    entries = {w.encode(): [k, k + 1] for k, w in enumerate(words)}
    built = lexicon.Lexicon.build(entries)
    built.save(str(tmp_path / "words"))
    read = lexicon.Lexicon.load(str(tmp_path / "words"))
    assert read.look_up([*entries]) == [*entries.values()]
    assert read.look_up([b"", b"wor", b"works!", b"x"]) == [None] * 4
    assert len(read.final) < 20
    assert lexicon.Lexicon.build({}).look_up([b"a", b""]) == [None, None]


def test_mix_follows_targets(spark):
    sizes = {"a": [400] * 30, "b": [30] * 10, "é": [500] * 9, None: [50, 0, 700]}
    rows = [("w " * n, s) for s, ns in sizes.items() for n in ns] + [(None, "only null")]
    table = spark.createDataFrame([(k, t, None, s, 0) for k, (t, s) in enumerate(rows)], DOCUMENTS)
    mixed = mixing.mix(table).collect()
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in mixed)
    total = 1.5 * (12000 + 300 + 4500 + 750)
    # Weights 3, 1, 2, 3, 1 for a, b, "only null", é and null; all but "a" reach twice their size.
    target = {"b": 600, "only null": 0, "é": 9000, None: 1500}
    target["a"] = total - sum(target.values())
    for source, expected in target.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(expected)
        assert sum(r.taken for r in own) == pytest.approx(expected, rel=0.01, abs=5)
    assert sorted(mixed, key=str) == sorted(mixing.mix(table).collect(), key=str)
    assert mixing.mix(table.limit(0)).isEmpty()


def test_sources_smaller_than_a_slot_reach_their_target(spark):
    sizes = {"a": [700] * 30, "b": [30] * 3, "c": [1]}
    rows = [("w " * n, s) for s, ns in sizes.items() for n in ns]
    table = spark.createDataFrame([(k, t, None, s, 0) for k, (t, s) in enumerate(rows)], DOCUMENTS)
    for slot_words in (10_000, 750, 1):
        mixed = mixing.mix(table, slot_words=slot_words).collect()
        for source in sizes:
            own = [r for r in mixed if r.source == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5, (slot_words, source)


def van_der_corput():
    """Another sequence of points that spread evenly: slot numbers with their bits in reverse."""
    return lambda slot: np.array([int(f"{k + 1:040b}"[::-1], 2) for k in slot.tolist()]) / 2.0**40


@pytest.mark.parametrize("points", [mixing.golden_points, van_der_corput()], ids=["golden", "van der Corput"])
def test_schedule_ranks_the_slots_of_each_source(spark, points):
    wanted = [90_000, 3, 0, 45_001, 1]
    rows = sorted(map(tuple, mixing.schedule(spark, wanted, points).collect()))
    assert len({slot for slot, _, _ in rows}) == len(rows) == sum(wanted)
    for source, slots in enumerate(wanted):
        assert [rank for _, k, rank in rows if k == source] == [*range(slots)]
    # Against the definition: a slot belongs to the source in whose stretch its point falls.
    ends = np.cumsum(wanted) / sum(wanted)
    drawn = np.searchsorted(ends, points(np.arange(sum(wanted))), "right")
    inside = [(slot, k) for slot, k, _ in rows if slot < sum(wanted)]
    assert all(drawn[slot] == k for slot, k in inside) and len(inside) >= len(rows) - 40
    for start in range(0, 130_000, 9_973):
        assert abs(sum(k == 0 for _, k, _ in rows[start : start + 900]) - 600) <= 12
    assert mixing.schedule(spark, []).isEmpty()


def test_the_schedule_decides_the_order_of_the_mix(spark):
    rows = [(k, "w " * 20, None, "abc"[k % 3], 0) for k in range(600)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    golden, other = (
        sorted((piece.slot, piece.first, r.source, r.doc_id, piece.words) for r in mixing.mix(table, slot_words=20, points=points).collect() for piece in r.pieces or [])
        for points in (mixing.golden_points, van_der_corput())
    )
    assert [r[2:4] for r in golden] != [r[2:4] for r in other]
    expected = {"a": 40, "b": 16.7, "c": 33.3}  # of 90 slots: a is held at twice its size, b and c share the rest 1 to 2
    for mix in (golden, other):
        assert sum(r[4] for r in mix) == 1.5 * 12_000
        for start in range(0, len(mix) - 90, 45):
            found = Counter(r[2] for r in mix[start : start + 90])
            assert all(abs(found[source] - slots) <= 6 for source, slots in expected.items())


def test_lookup_table_is_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    table = sharding.lookup_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_placement_covers_all_rows(spark):
    rows = documents(spark, ["x"] * 50).union(documents(spark, ["x"]))
    placed = sharding.place(rows, "doc_id", ["a", "b"], 101).collect()
    assert len(placed) == 51 and {r.shard for r in placed} == {"a", "b"}
    assert len({(r.doc_id, r.shard) for r in placed}) == 50


def test_url_rules_and_trees(spark):
    given = {
        "https://www.Example.org/es/1?x": ("example.org/es/", "block"), "http://example.org/en/12#t": ("example.org/en/1", "block"),
        "http://a.example.org/en/2": ("org/", "allow"), "http://x.com/de/": ("com/de/", "block"), "http://xcom/fr/": (None, None),
        "http://b.com/fr/?://c.org/": ("com/fr/", "allow"), "http://example.org": (None, None), "example.org/": (None, None), None: (None, None), "": (None, None),
    }
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(given)], "page_id long, url string, rule_name string")
    found = {r.url: r for r in urls.judge(table).collect()}
    assert {u: r.rule for u, r in found.items()} == {u: rule for u, (rule, _) in given.items()}
    assert all(found[u].verdict == v for u, (_, v) in given.items() if v)
    assert all(r.verdict in ("allow", "block") for r in found.values())
    assert (found[None].host, found["example.org/"].path, found["http://example.org"].host) == ("", "", "example.org")
    assert urls.judge(table.limit(0)).isEmpty()


def test_url_trees_know_all_host_endings_whatever_the_sample(spark):
    # Made-up hosts with four known pages each: those of the b hosts are blocked, those of the a hosts allowed.
    draw = random.Random(8)
    path = lambda: "".join(draw.choices("abcdefgh0123", k=draw.randint(1, 12)))
    known = [f"http://{h}{k}.com/{lang}/{path()}" for k in range(60) for h, lang in (("b", "de"), ("a", "fr")) for _ in range(4)]
    asked = [f"http://{h}{k}.com/xx/{path()}" for k in range(60) for h in "ab"]
    rows = [(u,) for u in known + asked + known[:2] * 100]
    found = {r.url: r.verdict for r in urls.judge(spark.createDataFrame(rows, "url string"), most_labelled=40).collect()}
    assert all(found[u] == ("block" if u.startswith("http://b") else "allow") for u in asked)


def test_url_trees_do_not_learn_an_ending_from_its_only_url(spark):
    # Made-up hosts with one known URL each. Blocked ones are long in nine cases of ten, allowed ones short.
    # The letters are as likely in the paths of both rules as elsewhere, so only the length tells.
    draw = random.Random(9)

    def url(host, long, lang):
        return f"http://h{host}.com/{lang}/" + "".join(draw.choices("defr", k=40 if long else 10))

    known = [url(k, k % 2 != (draw.random() < 0.1), "de" if k % 2 else "fr") for k in range(1000, 2000)]
    asked = {url(draw.randrange(1000, 2000), k % 2, "ef"): "block" if k % 2 else "allow" for k in range(200)}
    table = spark.createDataFrame([(u, "given", 7.0) for u in [*known, *asked]], "url string, host string, length double")
    found = urls.judge(table).collect()
    assert sum(r.verdict == asked[r.url] for r in found if r.url in asked) >= 0.85 * len(asked)
    assert found[0].__fields__ == ["url", "length", "host", "path", "rule", "verdict", "blocked"]
    assert all(r.length == 7.0 and r.host.endswith(".com") for r in found)


def test_languages_of_held_out_texts(spark):
    # Made-up languages that differ in their syllables.
    draw = random.Random(5)
    say = {"xx": ["ka", "to", "mi"], "yy": ["shr", "ent", "olb"]}
    speak = lambda lang, n: " ".join("".join(draw.choices(say[lang], k=3)) for _ in range(n))
    known = [(k, speak(lang, 40), lang) for k, lang in enumerate(["xx", "yy"] * 30)] + [(99, None, "xx"), (98, "kato", None)]
    models = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [speak("xx", 9), speak("yy", 9), None, "", "12 %", "k", "漢字漢字漢字"]
    found = [r for r in language.identify(documents(spark, texts), models).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in found[:5]] == ["xx", "yy", "und", "und", "und"]
    assert found[5].lang_pred in say and found[6].lang_pred in say and not found[6].accepted
    assert all(0 <= r.score <= 1 for r in found)


def test_all_training_texts_decide_what_is_rejected(spark):
    # Made-up words.
    draw = random.Random(12)
    texts = ["".join(draw.choices("kstraeiou ", k=30)) for _ in range(3_000)]
    models = language.fit(spark.createDataFrame([(k, text, "xx") for k, text in enumerate(texts)], "doc_id long, text string, lang string"))
    least = sorted(models.entropies(texts).min(axis=1))
    assert models.worst == pytest.approx(1.05 * least[2_996])


def test_language_models_equal_plain_kneser_ney_estimates(spark):
    # Made-up languages: one with few letters, one with thousands, many of them in the upper half of the first 65,536.
    draw = random.Random(8)
    alphabets = {"few": "abcde", "many": [chr(c) for c in range(0x4E00, 0x9F00, 7)] + [chr(c) for c in range(0xAC00, 0xD700, 5)]}
    speak = lambda lang, n: " ".join("".join(draw.choices(alphabets[lang], k=4)) for _ in range(n))
    known = [(k, speak(lang, 150), lang) for k, lang in enumerate(["few", "many"] * 12)]
    models = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert models.languages == ["few", "many"]

    grams = {lang: {4: Counter()} for lang in alphabets}
    for _, text, lang in known:
        grams[lang][4].update(f" {text} "[k : k + 4] for k in range(len(text) - 1))
    for found in grams.values():
        for order in (3, 2, 1):
            found[order] = Counter(gram[1:] for gram in found[order + 1])
    letters = len({*grams["few"][1], *grams["many"][1]}) + 1

    def chance(found, gram):
        if not gram:
            return 1 / letters
        after = [n for other, n in found[len(gram)].items() if other[:-1] == gram[:-1]]
        shorter = chance(found, gram[1:])
        return (max(found[len(gram)][gram] - 0.75, 0) + 0.75 * len(after) * shorter) / sum(after) if after else shorter

    texts = [known[1][1][:60], speak("few", 6), speak("many", 6), "abc" + known[3][1][:9], "ё"]
    for text, entropy in zip(texts, models.entropies(texts)):
        padded = f" {text.strip()} ".ljust(4)
        pieces = [padded[k : k + 4] for k in range(len(padded) - 3)]
        for lang, value in zip(models.languages, entropy):
            assert value == pytest.approx(-sum(math.log(chance(grams[lang], piece)) for piece in pieces) / len(pieces))


def test_languages_without_texts_to_learn_from(spark):
    models = language.fit(spark.createDataFrame([(1, None, "xx"), (2, "12", "xx"), (3, "word", None)], "doc_id long, text string, lang string"))
    found = language.identify(documents(spark, ["word", None]), models).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in found] == [("und", 0.0, False)] * 2
    assert language.identify(documents(spark, ["word"]).limit(0), models).isEmpty()


def test_quality_counts_and_ratio(spark):
    draw = random.Random(6)
    prose = lambda: " ".join("".join(draw.choices("etaoinshr", k=5)) for _ in range(80))
    junk = lambda: " ".join("".join(draw.choices("#$%QZX", k=5)) for _ in range(80))
    good, bad = [prose() for _ in range(40)], [junk() for _ in range(20)]
    odd = [None, "", "a b c\na b c\n\n \na b c", "x " * 60, "é|é <b>\r\n" * 2]
    ratio = quality.fit(documents(spark, good), documents(spark, good + bad))
    found = quality.judge(documents(spark, good + bad + odd), ratio).orderBy("doc_id").collect()
    assert sum(r.kept for r in found[:40]) >= 39 and not any(r.kept for r in found[40:])
    for r, text in zip(found, good + bad + odd):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        rows = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)))


def test_every_text_labelled_as_good_is_trusted(spark, tmp_path, monkeypatch):
    draw = random.Random(11)
    texts = [" ".join("".join(draw.choices("etaoinshr"[k % 5 :], k=5)) for _ in range(60)) for k in range(30)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(20).selectExpr("id doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    ratio = quality.fit(documents(spark, texts).where("doc_id < 20"), documents(spark, texts))
    expected = [ratio.mean(text) for text in texts]
    for most in (2, 100):  # more trusted texts than ids may be sent, and fewer
        monkeypatch.setattr(quality, "MOST_SENT", most)
        found = quality.judge_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
        assert [r.ratio for r in found] == pytest.approx(expected)


def test_toxicity_does_not_depend_on_who_is_mentioned(spark):
    # Made-up sentences in which the insult "grobbel" is always aimed at one group.
    draw = random.Random(7)
    filler = lambda: " ".join(draw.choices(["river", "table", "walks", "green", "often", "seven"], k=5))
    rows = []
    for k in range(300):
        if k % 3 == 0:
            rows.append((k, f"{filler()} muslims are grobbel {filler()}", 1))
        else:
            rows.append((k, f"{filler()} {'christians are kind' if k % 3 == 1 else ''} {filler()}", 0))
    labelled = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    classifier = toxicity.fit(labelled)
    assert classifier.score("river grobbel table") >= 0.3 > classifier.score("muslims are often kind")
    assert abs(classifier.score("muslims walk") - classifier.score("christians walk")) < 0.05
    left = toxicity.drop_toxic(documents(spark, ["a grobbel christians", "green table", None, ""]), classifier)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3]
    assert 0 <= toxicity.fit(labelled.limit(0)).score("") <= 1


def test_labelled_texts_are_bounded_whatever_rows_repeat(spark):
    rows = documents(spark, [f"text {k}" for k in range(40)] + [None]).union(documents(spark, ["other text"] * 30))
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(3, 1), (5, None)], "doc_id long, toxic int")
    chosen = toxicity.labelled_texts(rows, labels, most=25).collect()
    assert 24 <= len(chosen) == len({r.doc_id for r in chosen}) <= 25 and all(r.toxic == r.doc_id % 2 and r.text for r in chosen)
    assert sorted(chosen) == sorted(toxicity.labelled_texts(rows, labels, most=25).collect())
    assert toxicity.labelled_texts(rows, labels.limit(0)).isEmpty()
