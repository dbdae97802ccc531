"""Embedding and web-page operators against brute force, on made-up rows."""

import hashlib

import numpy as np

from wagerlens.llm.near_vectors import near_vectors
from wagerlens.llm.topk import top_inner_products
from wagerlens.llm.url_filter import judge_urls
from wagerlens.llm.warc import MAGIC, read_archive, write_archive
from wagerlens.session import run_folder

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(spark):
    draw = np.random.default_rng(7)
    center = draw.normal(size=16)
    rows = [(i, [float(x) for x in np.float32(center + draw.normal(size=16) * 0.1)], i % 2) for i in range(60)]
    rows += [(60 + i, [float(x) for x in np.float32(draw.normal(size=16))], 0) for i in range(200)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [0.0] * 16]
    return spark.createDataFrame(rows + [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None)]
                                 + [(401, rows[0][1], 0)], VECTORS), rows + [(401, rows[0][1], 0)], len(odd) + 1


def test_near_vectors_are_counted_and_grouped(spark):
    table, fine, odd = vectors(spark)
    x = np.array([v for _, v, _ in fine])
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([label for *_, label in fine])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [found[i].n_links for i, *_ in fine] == near.sum(1).tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i in [*range(300, 306), 400])
    assert len(found) == len(fine) + odd


def test_highest_products_are_exact(spark):
    table, fine, _ = vectors(spark)
    zero = [(305, [0.0] * 16, 0), (400, fine[0][1], 0)]
    ids = np.array([i for i, *_ in fine + zero])
    x = np.floor(256 * np.array([v for _, v, _ in fine + zero]))
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:5]
        expected |= {(ids[q], rank + 1, ids[j], int(score[j])) for rank, j in enumerate(best)}
    queries = table.filter("vec_id % 50 = 0")
    assert {tuple(r) for r in top_inner_products(table.filter("vec_id < 301 or vec_id > 304"), queries).collect()} == expected


def test_archives_survive_payloads_that_look_like_records(spark):
    trap = f"x{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nend"
    html = [None, "", "short", "short", "é" * 60, "é" * 60, trap, MAGIC * 3, "tail" + MAGIC]
    folder = run_folder(spark, "warc-test")
    write_archive(spark.createDataFrame([(i, f"http://a/{i}\r\n", h) for i, h in enumerate(html)],
                                        "page_id long, url string, html string").coalesce(2), folder)
    found = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in
             read_archive(spark, folder).collect()}
    data = [(h or "").encode() for h in html]
    expected = {i: (len(d), hashlib.sha256(d).hexdigest(), "response", None) for i, d in enumerate(data)}
    expected[5] = (*expected[5][:2], "revisit", 4)
    assert found == expected


def test_rules_decide_first_and_links_spread_trust_and_distrust(spark):
    pages = [(1, "http://good.example/x", '<a href="http://friend.example/">'), (2, "http://bad.example/x", None),
             (3, "http://Links.To.Bad/y?q", '<a href="//bad.example/z">'), (4, "http://friend.example/", ""),
             (5, None, None), (6, "no scheme", ""), (7, "http://sub.good.example/x/deep#f", "")]
    rules = [("allow", "good.example", "/"), ("block", "bad.example", "/"), ("block", "good.example", "/x/")]
    found = {r.page_id: r for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [found[i].verdict for i in range(1, 8)] == ["allow", "block", "block", "allow", "allow", "allow", "block"]
    assert found[3].host == "links.to.bad" and found[3].path == "/y" and found[3].rule is None
    assert found[4].trust > 0 and found[7].rule == "good.example/x/"


def test_scores_converge_to_the_exact_solution(spark):
    # Made-up hosts: a ring, a chain that leaves it, and a page that links to nobody.
    links = {"a": ["b"], "b": ["c", "d"], "c": ["a"], "d": ["e"], "e": ["f"], "f": [], "outside": ["a"]}
    names = sorted(links)
    html = {h: "".join(f'<a href="http://{t}.x/">t</a>' for t in out) for h, out in links.items()}
    pages = spark.createDataFrame([(i, f"http://{h}.x/p", html[h]) for i, h in enumerate(names)], "page_id long, url string, html string")
    found = {r.host[:-2]: r for r in judge_urls(pages, [("allow", "a.x", "/"), ("block", "f.x", "/")]).collect()}
    step = np.array([[(t in links[h]) / max(len(links[h]), 1) for h in names] for t in names])
    back = np.array([[(h in links[t]) / max(sum(h in o for o in links.values()), 1) for h in names] for t in names])
    for seed, matrix, score in (("a", step, "trust"), ("f", back, "distrust")):
        exact = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, 0.15 * np.array([h == seed for h in names]))
        assert np.allclose([getattr(found[h], score) for h in names], exact, atol=1e-5)
    assert {h: found[h].verdict for h in names} == {
        h: "allow" if h == "a" or h != "f" and found[h].distrust <= found[h].trust else "block" for h in names}
    assert found["b"].verdict == "allow" and found["e"].verdict == found["outside"].verdict == "block"
