"""Near duplicates, shared passages and similar vectors against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from provenant.llm import embeddings, lines, simhash
from provenant.llm.groups import connected_components, spanning_links

DOCUMENTS = "doc_id long, text string, component_id string"  # the last clashes with an output column


def components(ids, linked):
    """Least reachable id of each id, by plain search."""
    left, found = set(ids), {}
    while left:
        least = min(left)
        todo = [least]
        left.discard(least)
        while todo:
            a = todo.pop()
            found[a] = least
            near = {b for b in left if linked(a, b)}
            left -= near
            todo += near
    return found


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)]
    rows = connected_components(spark.createDataFrame(chain + star + [(200, 200)], "a long, b long")).collect()
    assert dict(rows) == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}}


def test_spanning_links_ask_about_each_pair_once():
    asked = []
    row, root = spanning_links(np.array([0, 4, 5, 8]), lambda i, j: asked.extend(zip(i, j)) or (i + j) % 2 == 1)
    assert sorted(asked) == [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3), (5, 6), (5, 7), (6, 7)]
    assert dict(zip(row.tolist(), root.tolist())) == {1: 0, 2: 0, 3: 0, 6: 5, 7: 5}


@pytest.mark.parametrize("limit", [4096, 5])
def test_fingerprints_link_exactly_up_to_three_bits(spark, limit):
    draw = random.Random(4)
    seeds = [draw.getrandbits(64) for _ in range(40)] + [0]
    prints = {s ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for s in seeds for _ in range(12)}
    rows = [(k, p - (p >> 63 << 64)) for k, p in enumerate(sorted(prints))]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "id long, bits long"), limit=limit)
    found = dict(connected_components(links).collect())
    bits = dict(rows)
    expected = components(bits, lambda a, b: ((bits[a] ^ bits[b]) & (1 << 64) - 1).bit_count() <= 3)
    assert {k: found.get(k, k) for k in bits} == expected


def test_near_duplicates_of_odd_documents(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(1, text), (2, text.upper()), (3, text + " tail"), (4, None), (5, " \n"), (6, "one two"), (7, "One  TWO"), (None, text)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], DOCUMENTS)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert {k: r.component_id for k, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, None: 1}
    assert found[4].fingerprint == "0" * 16
    assert simhash.near_duplicates(documents.limit(0)).isEmpty()


def test_shared_passages_leave_the_later_document(spark):
    passage = [" ".join(f"p{k}w{j}" for j in range(20)) for k in range(4)]
    short = "stock phrase that all documents have"
    texts = {
        1: ["first", *passage, short],
        2: ["second", "", *passage, "own", short],
        3: [*passage[2:], short],  # 40 words: too few
        4: [passage[0], passage[1], "between", passage[2], passage[3]],
        5: [*passage, *passage],
        6: [short],
    }
    rows = [(k, "\n".join(t), None) for k, t in texts.items()] + [(7, None, None), (8, "", None)]
    found = {r.doc_id: r.text for r in lines.delete_shared_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found[1] == rows[0][1] and found[3] == rows[2][1] and found[4] == rows[3][1] and found[6] == short
    assert found[2] == "\n".join(["second", "", "own", short])
    assert found[5] == "\n".join(passage)  # its own repeat is no other document's
    assert found[7] is None and found[8] == ""


def left_of(spark, texts):
    """The lines that are left of each text; doc_ids count from 1."""
    rows = [(k, "\n".join(t), None) for k, t in enumerate(texts, 1)]
    found = {r.doc_id: r.text for r in lines.delete_shared_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    return [found[k].split("\n") if found[k] else [] for k in range(1, len(texts) + 1)]


def made_up_line(name, words):
    return " ".join(f"{name}{k}" for k in range(words))


def test_a_passage_is_found_though_each_of_its_lines_occurs_earlier(spark):
    a, b, c = (made_up_line(name, 20) for name in "abc")
    assert left_of(spark, [[a], [b], [c], [a, b, c], ["own", a, b, c]]) == [[a], [b], [c], [a, b, c], ["own"]]


def test_passages_are_found_in_any_order_and_between_repeated_lines(spark):
    p, q = ([made_up_line(f"{name}{k}w", 20) for k in range(3)] for name in "pq")
    assert left_of(spark, [[*p, "between", *q], ["own", *q, "other", *p]]) == [[*p, "between", *q], ["own", "other"]]
    start, short, end = made_up_line("s", 30), "four words in all", made_up_line("e", 30)
    assert left_of(spark, [[start, short, end], [short, "own", start, short, end]])[1] == [short, "own"]
    # The long line w is in two passages, each from another document.
    a, b, c, d, w = (made_up_line(name, 60) for name in "abcdw")
    assert left_of(spark, [[a, w, b], [c, w, d], [a, w, b, "own", c, w, d]])[2] == ["own"]


@pytest.mark.parametrize("limit", [4096, 10])
def test_similar_vectors_against_brute_force(spark, limit):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 24))
    vectors = [(c + 0.04 * draw.standard_normal(24)).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, kept string")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table, limit=limit).collect()}

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        if not x or not y or len(x) != len(y) or None in x + y or not any(x) or not any(y):
            return False
        return float(np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)) >= 0.95

    ids = range(len(vectors))
    expected = {a: sum(linked(a, b) for b in ids if a != b) for a in ids}
    total = sum(expected.values())
    assert all(found[k].n_links <= expected[k] for k in ids)
    assert sum(r.n_links for r in found.values()) >= 0.9 * total
    assert {k: r.component_id for k, r in found.items()} == components(ids, linked)
