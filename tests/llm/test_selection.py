"""Target resampling, hard negatives and main text of pages against brute force, with odd rows."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotrends.llm import html_text, negatives, resampling
from geotrends.llm.page_samples import labelled_pages


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target, share=25, least=20):
    found = {d: plain_features(t) for d, t in docs}
    source, aim = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in plain_features(t)[1])
    all_source, all_aim = sum(source.values()), sum(aim.values())
    rows = {}
    for d, (words, features) in found.items():
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_aim + 10000)))) for b in features]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        place = int(hashlib.sha256(f"7:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        rows[d] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((place + 0.5) / 2 ** 32))), None, words]
    order = sorted((d for d in rows if rows[d][4] >= least), key=lambda d: (-rows[d][2], d))
    for place, d in enumerate(order[:share * len(order) // 100], 1):
        rows[d][3] = place
    return rows


def test_resampling_matches_plain_counts(spark):
    # Made-up texts for the test.
    rng = np.random.default_rng(3)
    vocabulary = ["the", "Über", "été", "x1", "語" * 40, "long" * 30, "9", "End"]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary, rng.integers(1, 60)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " .,- "), (203, "a" * 100_000), (204, "word " * 100_000), (205, docs[0][1]), (None, docs[1][1])]
    target = ["the 9 été the 9", None, "Über x1", ""]
    found = resampling.resample(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string"),
                                spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"], r.n_words] for r in found.collect()}
    assert got == plain_resample(docs, target)


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)] * 8, "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    found = resampling.resample(docs, none).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 8


def test_joined_crc_equals_that_of_the_joined_text():
    right = b"x" * 70_001
    got = resampling.joined_crc(np.array([zlib.crc32(b"left")], np.uint32), np.array([zlib.crc32(right)], np.uint32), np.array([len(right)]))
    assert got.tolist() == [zlib.crc32(b"left" + right)]


def plain_negatives(rows, every):
    """All scores of every anchor, sorted."""
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, vector in usable:
        if anchor % every:
            continue
        scores = sorted((-int(v @ vector), i, label) for i, label, v in usable if len(v) == len(vector))
        for positive, best, _ in [s for s in scores if s[2] == own and s[1] != anchor][:5]:
            fit = [s for s in scores if s[2] != own and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, best, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_values", [200, 1 << 20])
def test_negatives_match_all_products(spark, monkeypatch, block_values):
    # Made-up vectors for the test: many lengths, copies, a hot label, and rows that can't take part.
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 30])).tolist(), int(rng.choice([0, 0, 0, 1, 2]))) for i in range(250)]
    rows += [(300 + i, rows[i % 3][1], i % 2) for i in range(40)]
    rows += [(400, [0.0] * 6, 0), (401, [0.0] * 6, 1), (410, None, 1), (420, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (430, [float("nan")] * 6, 1),
             (440, rows[0][1], None), (450, [1.0, 2.0], 0), (451, [1.0, 1.9], 0), (452, [1.0, 1.0], 1), (None, rows[0][1], 1), (460, [], 1)]
    data = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = negatives.mine_negatives(data, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_no_negatives_without_anchors_or_rows(spark):
    data = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert negatives.mine_negatives(data, F.lit(False)).count() == 0
    assert negatives.mine_negatives(data.limit(0), F.lit(True)).count() == 0


def test_focus_ranges_leave_out_most_rows_and_no_fitting_one():
    rng = np.random.default_rng(5)
    group = negatives.LengthGroup(np.arange(4000), np.floor(256 * rng.normal(size=(4000, 8))).astype(np.int64))
    anchor = np.array([900, 20, -30, 10, 0, 5, 40, 1])
    scores = group.vectors @ anchor
    least = np.sort(scores)[-20]
    rows = group.feasible(anchor, least)
    assert set(np.flatnonzero(scores >= least)) <= set(rows) and len(rows) < 1000


def article_blocks(page):
    """Blocks inside the article element of a page, by its known layout."""
    inner = re.search("<article>(.*?)</article>", page, re.S)[1]
    blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", inner)]
    return [b for b in blocks if b]


def test_main_text_of_given_pages_is_their_article(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = {r.page_id: r for r in html_text.extract_text_job(spark, small).collect()}
    for page in pages.collect():
        text = "\n\n".join(article_blocks(page.html)) if page.html else ""
        assert (got[page.page_id].text, got[page.page_id].n_chars) == (text, len(text))


def test_main_text_of_labelled_pages_that_training_did_not_see():
    model, pages = html_text.default_model(), labelled_pages(200, seed=77)
    trees = [html_text.read_page(p) for p in pages]
    wanted = [[t for t, kept in zip(tree.texts, tree.labels) if kept and t] for tree in trees]
    got = model.main_texts(pages)
    assert sum(a == b for a, b in zip(got, wanted)) >= 0.9 * len(pages)


# Made-up pages for the test.
PAGES = {
    """<body><header class="top"><h1>Site</h1><nav><a href=/>Home</a></nav></header><div class="notice">We use cookies.</div>
       <article><h1>Title</h1><p>One &amp; <b>two</b>,<br>three.<div class="ad">Buy</div><p>Fo<i>ur</i></article>
       <section class="comments"><p>I disagree with all of this, as a reader.</p></section><aside>Beside</aside>
       <form><label>Mail</label><button>Join</button></form><footer>Foot</footer>""": "Title\n\nOne & two, three.\n\nFour",
    "Text without tags, 1 < 2 &lt; 3": "Text without tags, 1 < 2 < 3",
    "": "", None: "", " \n ": "", "<script>let a = '<p>no</p>'</script>": "", "<article><p>never closed": "never closed",
    "<article><p>" + "word " * 200_000: ("word " * 200_000).strip(),
}


def test_main_text_of_odd_pages(spark):
    rows = spark.createDataFrame([(h, "clash") for h in [*PAGES, *PAGES]], "html string, text string")
    found = html_text.extract_text(rows).collect()
    assert [r.text for r in found] == [*PAGES.values()] * 2
    assert all(r.n_chars == len(r.text) for r in found)
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_messages_give_the_exact_probabilities():
    model = html_text.train(labelled_pages(30), rounds=5)
    tree = html_text.read_page("<article><h1>a</h1><div class=ad>b</div></article>c")
    forest = model.forest([tree])
    own = np.bincount(forest.nodes, model.weights[forest.features], len(tree.tags))
    likely, total = np.zeros(len(own)), 0.0
    for states in np.ndindex(*[2] * len(own)):
        weight = math.exp(own @ states + sum(model.pairs[forest.kinds[i], states[p], states[i]] for i, p in enumerate(tree.parents) if p >= 0))
        likely, total = likely + weight * np.array(states), total + weight
    assert model.marginals(forest)[0][:, 1] == pytest.approx(likely / total)
