"""Token alignment against a brute-force walk over both tokenizers' tokens, on made-up texts."""

from collections import Counter

import pytest

from wagerlens.llm import alignment
from wagerlens.llm.alignment import Tokenizers, align_tokens
from wagerlens.llm.queries import tokenizer_file

TEXTS = ["The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog.", None, "", " ",
         "  two  spaces\n\n x", "\n start", "tab\there \x1c x\x85y　 z", "<|endoftext|> a<s>b", "é" * 3 + "   ab",
         "a" * 3000, "I'm  'll it's", "​zero width", "ﬁ ligature", "naïve café 東京 🎲", "the the the " * 400]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def spans(vocabulary, ids):
    end = 0
    for i in ids:
        begin, end = end, end + int(vocabulary.lengths[i])
        yield i, begin, end


def brute_force(both, text):
    """Counts, groups and links of one text, or nothing if a tokenizer changes its bytes."""
    if not text:
        return None
    ids = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    if any(v.joined(i).tobytes() != (" " + text).encode() for v, i in zip((both.first, both.second), ids)):
        return None
    a, b = list(spans(both.first, ids[0])), list(spans(both.second, ids[1]))
    links = [(i, j) for i, p, q in a for j, r, s in b if p < s and r < q]
    groups, begin = [], 0
    for end in sorted({x[2] for x in a} & {x[2] for x in b}):
        groups.append("|".join(",".join(str(i) for i, p, q in side if p >= begin and q <= end) for side in (a, b)))
        begin = end
    return len(a), len(b), len(groups), links, ";".join(groups)


@pytest.mark.parametrize("pairs_per_part", [1, alignment.PAIRS_PER_PART])
def test_links_and_counts(spark, files, monkeypatch, pairs_per_part):
    monkeypatch.setattr(alignment, "PAIRS_PER_PART", pairs_per_part)
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, part string, n_a int")
    both = Tokenizers(*files)
    expected = [brute_force(both, t) for t in TEXTS]
    count = Counter(link for x in expected if x for link in set(x[3]))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    found = {r.doc_id: r for r in align_tokens(docs, *files).collect()}
    assert len(found) == len(TEXTS)
    for i, x in enumerate(expected):
        row = found[i]
        got = row.n_a, row.n_b, row.n_groups, row.n_links, row.groups, row.n_best, row.count_sum
        assert row.part == "kept"
        assert got == ((0, 0, 0, 0, "", 0, 0) if x is None else (
            *x[:3], len(x[3]), x[4], sum(count[k] == best[k[0]] for k in x[3]), sum(count[k] for k in x[3])))


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_runs_merge_in_any_order():
    runs = [alignment.np.array(x) for x in ([1, 5], [1, 2, 9], [5])] * 50
    keys, counts = alignment.merged([(r, alignment.np.ones_like(r)) for r in runs])
    assert keys.tolist() == [1, 2, 5, 9] and counts.tolist() == [100, 50, 100, 50]
