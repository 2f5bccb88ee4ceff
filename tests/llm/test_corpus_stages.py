"""Stages of the training corpus on small made-up documents with null and repeated ids."""

import random
from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", s, len(t)) for k, t, s in rows], DOCUMENTS)


def prose(seed, words=200):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshr", k=6)) for _ in range(words))


def test_near_duplicates_leave_one_row_whatever_the_ids(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (5, c, "s"), (5, c, "s"), (5, d, "s"), (7, d, "s"), (None, e, "s"), (9, e, "s")]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(None, a), (None, b), (5, c), (5, d), (9, e)])


def test_mix_takes_repeated_rows_and_rows_without_id_once_for_each_pass(spark):
    # With one source, the mix has 1.5 words for each word of the input.
    rows = [(1, prose(1), "s")] * 6 + [(None, prose(2), "s")] * 2 + [(1, prose(3), "s"), (None, prose(4), "s")]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect()
    assert sum(len(r.text.split()) for r in mixed) == 1.5 * 200 * len(rows)
    taken = Counter((r.doc_id, r.text) for r in mixed)
    assert all(n <= taken[k, text] for (k, text, _), n in Counter(rows).items())
