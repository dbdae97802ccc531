"""Stages of the corpus pipeline in a row, on made-up documents."""

import random

from corpus_pipeline import one_of_each, without_repeats


def words(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def test_one_row_of_repeated_and_nameless_documents_survives(spark):
    texts = {name: words(name) for name in ("repeated", "nameless", "shared", "other", "single")}
    rows = [(1, texts["repeated"]), (1, texts["repeated"]), (None, texts["nameless"]), (None, texts["nameless"]),
            (2, texts["shared"]), (2, texts["other"]), (3, texts["single"])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = without_repeats(spark, one_of_each(spark, docs, ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted({(i or 0, t) for i, t in rows})


def test_cuts_keep_the_other_characters_and_columns(spark):
    # Made-up texts: a shared passage between characters that differ in one of two bytes, and a replacement character of the text's own.
    shared = words("shared", 60)
    rows = [(1, f"\ufffd{words('a')}é{shared}é", "x"), (2, f"{words('b')}ĩ{shared}è\ufffd", "y"), (3, words("c"), None)]
    docs = spark.createDataFrame([(i, t, len(t), p) for i, t, p in rows], "doc_id long, text string, n_chars long, part string")
    left = {r.doc_id: r for r in without_repeats(spark, docs, "").collect()}
    assert left[1].text == f"\ufffd{words('a')}" and left[2].text == f"{words('b')}\ufffd" and left[3].text == words("c")
    assert [left[i].part for i in (1, 2, 3)] == ["x", "y", None] and left[1].n_chars == len(left[1].text)
