"""Text operators against brute force, on small made-up rows with odd ones among them."""

import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

from wagerlens.llm import jaccard_join, repeats
from wagerlens.llm.bpe import PATTERN, decode_ids, encode_texts, read_ranks
from wagerlens.llm.jaccard_join import group_texts
from wagerlens.llm.language_model import score_texts
from wagerlens.llm.mixing import mix_sources
from wagerlens.llm.quality import select_quality
from wagerlens.llm.repeats import LENGTH, remove_repeats

DOCS = "doc_id long, text string, source string, part string"
draw = np.random.default_rng(3)
VOCABULARY = ["".join(draw.choice(list("abcdeé"), 5)) for _ in range(300)]


def sentence(n):
    return " ".join(draw.choice(VOCABULARY, n))


BASE = sentence(200)
WORDS = BASE.split()
CAPITALS = BASE.translate({c: c - 32 for c in range(97, 123)})
TEXTS = [BASE, BASE, CAPITALS, " ".join(["new", *WORDS[1:]]), " ".join(WORDS[:100]), sentence(30) + BASE[:400],
         None, None, "", " \n\t ", "one", "one", "two words", "a" * 700, "ab " * 300, sentence(3000), sentence(60)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "big" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("common", [1, 5000])
def test_repeated_strings_are_cut_everywhere(docs, common):
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for row in remove_repeats(docs, common).collect():
        own, gone = data[row.doc_id], np.zeros(len(data[row.doc_id]), bool)
        for i in range(len(own) - LENGTH + 1):
            if count[own[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert bytes(row.remaining) == np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), gone.sum(), spans)


@pytest.mark.parametrize("letter", [0, 97])
def test_every_string_has_an_anchor(letter):
    # Made-up texts of one letter: zero bytes must not count as missing hashes.
    data, offsets = np.full(900, letter, np.uint8), np.array([0, 350, 350, 450, 900])
    places, starts, strings, anchor = repeats.anchors(data, offsets)
    assert list(starts) == [0, 450] and list(strings) == [151, 251]
    assert len(places) == 251 + 351 and set(anchor) == set(places)


@pytest.mark.parametrize("letters", [2, 60])
def test_suffixes_are_sorted_in_few_scans(monkeypatch, letters):
    rng, scans, argsort = np.random.default_rng(letters), [], np.argsort
    monkeypatch.setattr(repeats.np, "argsort", lambda *a, **k: scans.append(1) or argsort(*a, **k))
    data, ends = rng.integers(65, 65 + letters, 20_000).astype(np.uint8), np.array([300, 7_000, 20_000])
    wanted = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip([0, *ends], ends)])
    found = repeats.suffix_array(data, ends, wanted)
    strings = [data[i:i + LENGTH].tobytes() for i in found]
    assert sorted(found) == list(wanted) and strings == sorted(strings)
    # A few for each of the 256 bytes, however many suffixes follow from others.
    assert len(scans) < 3 * 256


def test_similar_texts_form_groups(docs):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets, root = [grams(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_texts(docs, 4, 85).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_language_model_counts_and_beats_single_words(docs):
    rows = {r.doc_id: r for r in score_texts(docs, "doc_id % 4 <> 1", "doc_id % 4 = 2").collect()}
    tokens = [(t or "").translate({c: c + 32 for c in range(65, 91)}).split() + [None] for t in TEXTS]
    count = Counter(w for i, ws in enumerate(tokens) if i % 4 != 1 for w in ws)
    total = sum(count.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in count for w in own), total)
    assert rows[1].score > rows[1].base_score
    assert {r.part for r in rows.values()} == {"clash"}


def test_token_ids_match_the_tokenizer_and_decode_exactly(docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert list(row.ids) == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_sources_reach_their_target_mix(spark):
    rows = [(i, str(i), None if i % 10 == 0 else "big", "x") for i in range(20_000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), {None: 1.0, "big": 1.0})
    found = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert found[None] == pytest.approx(10_000, rel=0.05) and found["big"] == pytest.approx(10_000, rel=0.05)


def test_good_texts_are_selected(spark):
    # Made-up junk: one word over and over.
    rows = [(i, sentence(80) if i % 4 else " ".join([VOCABULARY[i % 300]] * 80), None, "x") for i in range(800)]
    rows += [(1000, None, None, "x"), (1001, " ", None, "x")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 3)], "doc_id long, quality int")
    found = {r.doc_id: r.selected for r in select_quality(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert not found[1000] and not found[1001]
    assert np.mean([found[i] == bool(i % 4) for i in range(800)]) > 0.97


def test_empty_tables_give_empty_results(nothing, spark):
    ranks = {bytes([b]): b for b in range(256)}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (remove_repeats(nothing), group_texts(nothing), score_texts(nothing, "true", "false"),
                   encode_texts(nothing, ranks), mix_sources(nothing), select_quality(nothing, labels)):
        assert result.count() == 0


def test_families_of_long_texts_are_dealt_out_by_their_ngrams(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GRAMS_PER_TASK", 2000, raising=False)
    loads, written = [], jaccard_join.written

    def watched(df, name):
        out = written(df, name)
        if name == "family-sizes":
            loads.extend(r.load for r in out.collect())
        return out

    monkeypatch.setattr(jaccard_join, "written", watched)
    body = [f"w{i}" for i in range(1000)]
    near = spark.createDataFrame([(i, " ".join([f"new{i}", *body])) for i in range(8)], "doc_id long, text string")
    assert {r.component_id for r in group_texts(near).collect()} == {0}
    assert max(loads) > 3
