"""Near duplicates, components, vectors, benchmark passages and URLs against brute force over small rows."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from geotrends.llm import decontamination, embeddings, simhash, urls
from geotrends.llm.components import connected_components


def groups_of(nodes, links):
    """Smallest member of each node's group, by plain union."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


def test_components_of_a_long_path_a_star_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (None, 5), (5, None), (3, 2), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [e for e in edges if None not in e and e[0] != e[1]]
    assert found == groups_of({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [rng.choice("the one Über cat sat ÉT on mat 12 a-b".split()) + str(rng.randrange(30)) for _ in range(150)]
        for change in range(8):
            copy = list(words)
            for _ in range(change // 2):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(rng.choice([" ", "\t\n"]).join(copy))
    texts += [None, "", " \n", "one", "two words", "TWO\twords", texts[0], "long " * 70000]
    rows = [(len(texts) - i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups_of(prints, links)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_three_bits_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    for _ in range(300):
        left = int(rng.integers(0, 1 << 63))
        right = left
        for bit in rng.choice(64, 3, replace=False).tolist():
            right ^= 1 << bit
        anchors = [{(half, int(h ^ f)) for half in (0, 1) for h in [np.uint32(x >> 32 * half & 0xFFFFFFFF)]
                    for f in simhash.FLIPS[simhash.syndromes(np.array([h]))[0]]} for x in (left, right)]
        assert anchors[0] & anchors[1]


def test_a_large_anchor_group_keeps_its_links():
    prints = np.array(sorted({(1 << a) | (1 << b) for a in range(20) for b in range(20)}), np.uint64)
    far = np.array([(1 << 63) - 1], np.uint64)
    a, b = simhash._near_pairs(np.concatenate([prints, far]), np.zeros(len(prints) + 1, int), 3)
    assert len(a) == len(prints) - 1
    assert set(groups_of(range(len(prints)), list(zip(a.tolist(), b.tolist()))).values()) == {0}


def test_a_crowded_anchor_is_split_without_losing_links(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(32) for _ in range(150)}
    prints |= {p ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(32) for p in prints}
    prints = [p | 5 << 32 for p in sorted(prints)]
    for half, rows in ((1, prints), (0, [(p & 0xFFFFFFFF) << 32 | 5 for p in prints])):
        signed = [p - (1 << 64) if p >> 63 else p for p in rows]
        copies = spark.createDataFrame([(half << 32 | 5, p, i) for i, p in enumerate(signed)] + [(7, 7, -1), (7, 6, -2)], "anchor long, print long, doc long")
        split = simhash.split_crowds(copies, 100)
        sizes = {r.anchor: r["count"] for r in split.groupBy("anchor").count().collect()}
        assert sizes.pop(7) == 2 and len(sizes) > 300 and max(sizes.values()) < len(rows) / 4
        links = split.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(simhash.linked_at_anchors(3), "a long, b long")
        found = groups_of([*range(len(rows)), -1, -2], [tuple(r) for r in links.collect()])
        wanted = [(a, b) for a, b in combinations(range(len(rows)), 2) if (rows[a] ^ rows[b]).bit_count() <= 3]
        assert found == groups_of([*range(len(rows)), -1, -2], [*wanted, (-1, -2)])


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 40)
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    vectors = [(centres[i % 30] + rng.normal(0, 0.12, 8)).tolist() for i in range(400)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], [0.0] * 8, None, [1.0, None] + [0.0] * 6, [math.nan] + [1.0] * 7,
                [math.inf] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], []]
    labels = [i % 3 if i < 400 else 0 for i in range(len(vectors))]
    labels[5] = None
    rows = [(i, v, l, "x") for i, (v, l) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell string")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}

    def close(a, b):
        if labels[a] is None or labels[a] != labels[b] or not (vectors[a] and vectors[b]) or len(vectors[a]) != len(vectors[b]):
            return False
        if any(x is None or not math.isfinite(x) for x in vectors[a] + vectors[b]) or not (any(vectors[a]) and any(vectors[b])):
            return False
        x, y = np.array(vectors[a]), np.array(vectors[b])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    links = [p for p in combinations(range(len(vectors)), 2) if close(*p)]
    assert len(links) > 300
    assert {i: r.component_id for i, r in found.items()} == groups_of(range(len(vectors)), links)
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in links) for i in range(len(vectors))}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def plain_passages(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, met = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for at in range(max(1, len(own) - 12) if own else 0):
            window = own[at:at + 13]
            for place in range(len(doc) - len(window) + 1):
                if doc[place:place + len(window)] == window:
                    hit |= set(range(place, place + len(window)))
                    met |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(met)


def test_passages_match_a_plain_search_in_one_pass_and_in_several(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice("Ab cd éf 12 gh".split()) + rng.choice("xyz") for _ in range(n))
    items = [(i, line(20)) for i in range(8)] + [(9, "Short, item!"), (9, line(15)), (10, None), (11, " . "), (None, line(14)), (12, "short item")]
    texts = [line(30) + "; " + items[i % 8][1].upper().replace("É", "é") + " " + line(i) for i in range(12)]
    texts += [None, "", "a SHORT item and a short-item", items[12][1], "-".join(items[0][1].split()[3:16])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, passages int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for part_chars in (10_000, 150):
        found = {r.doc_id: r.passages for r in decontamination.mark_passages(docs, bench, part_chars=part_chars).collect()}
        for i, text in enumerate(texts):
            assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == plain_passages(text, items), i
        assert [texts[14][s.start:s.end] for s in found[14]["spans"]] == ["SHORT item", "short-item"]
    none = decontamination.mark_passages(docs, bench.limit(0)).select(F.sum("passages.n_hit")).first()[0]
    assert none == 0


def test_contamination_query_digest(spark, small):
    rows = decontamination.contamination_job(spark, small).where("contaminated").collect()
    assert rows and all(r.n_items > 0 and r.items_sha256 != hashlib.sha256(b"").hexdigest() for r in rows)


def test_urls_follow_rules_and_redirects(spark):
    rules = [("com", "/", "allow"), ("bad.org", "/x/", "block"), ("ok.bad.org", "/x/", "allow")]
    addresses = ["http://A.com/p?q", "https://sub.bad.org/x/1", "https://ok.bad.org/x/1", "https://notbad.org/x/1", "https://bad.org",
                 "https://mirror.net/a", "https://www.mirror.net/a/?utm_source=f#top", "https://far.net/b", "https://mixed.net/c", None,
                 "no address", "", "https://bad.org/x/1"]
    links = [("https://far.net/b", "http://hop.net/"), ("http://hop.net/", "https://sub.bad.org/x/1"), ("https://mirror.net/a", "https://bad.org/x/9"),
             ("https://www.mirror.net/a/?utm_source=f", "https://MIRROR.net/a"),
             ("https://mixed.net/c", "https://bad.org/x/8"), ("https://mixed.net/c", "https://ok.bad.org/x/1"), (None, "https://bad.org/x/1"), ("x", "y")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(addresses)], "page_id int, url string, rule string")
    edges = spark.createDataFrame(links, "source string, target string")
    found = {r.page_id: r for r in urls.judge_urls(pages, edges, rules).collect()}
    assert [found[i].verdict for i in range(13)] == ["allow", "block", "allow", "allow", "allow", "block", "block", "block", "allow",
                                                   "allow", "allow", "allow", "block"]
    assert (found[0].host, found[0].path, found[0].rule) == ("a.com", "/p", "com/")
    assert (found[9].host, found[9].path, found[9].rule) == ("", "", None)
    assert urls.judge_urls(pages.limit(0), edges).count() == 0


def test_alike_addresses_without_links_are_apart(spark):
    alike = ["https://a.net/es/", "https://a.net/es", "http://a.net/es", "https://www.a.net/es?utm_source=x", "https://a.net/es#top"]
    pages = spark.createDataFrame([(u,) for u in alike], "url string")
    found = {r.url: r.verdict for r in urls.judge_urls(pages, spark.createDataFrame([], "source string, target string")).collect()}
    assert found == dict(zip(alike, ["block", "allow", "allow", "allow", "allow"]))


def test_links_of_pages(spark):
    html = """<head><LINK href='/real' rel="canonical"><meta http-equiv="refresh" content="0; url=https://b.org/x"><link rel=icon href=/i></head>"""
    pages = spark.createDataFrame([("http://a.org/p?x", html), ("http://c.org", None), (None, html), ("http://d.org", "")], "url string, html string")
    found = {(r.source, r.target) for r in urls.page_links(pages.where("url is not null")).collect()}
    assert found == {("http://a.org/p?x", "http://a.org/real"), ("http://a.org/p?x", "https://b.org/x")}
