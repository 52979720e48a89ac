"""Text operators over small rows, against plain versions, the tokenizer's library and held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from geotrends.llm import chat, language, personal_data, pieces, quality, sampling


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())


def test_language_on_held_out_documents_and_odd_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = language.language_id_job(spark, small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total > 20
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 -- 7", "a"), (4, "x", "a"), (5, "the " * 60000, "a")]
    odd = spark.createDataFrame(rows, "doc_id int, text string, score string")
    network = language.fit(docs)
    assert [r.lang_pred == "und" for r in language.identify(odd, network).orderBy("doc_id").collect()] == [True, True, True, False, False]
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}
    assert language.fit(docs.limit(0)) is None


def test_signs_that_are_no_letters_have_no_language(spark):
    network = language.train(["the cat sat on the mat " * 9, "der hund und die katze " * 9] * 2, ["en", "de"] * 2, steps=5)
    rows = spark.createDataFrame([("²",), ("½ 12",), ("Ⅷ ①",), ("é",), ("語",)], "text string")
    assert [r.lang_pred == "und" for r in language.identify(rows, network).collect()] == [True, True, True, False, False]


def test_the_most_frequent_of_very_many_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LABELS", 2)
    rows = spark.createDataFrame([(i, "abc" if i % 5 else "rare", "x") for i in range(40)] + [(99, "once", "x"), (98, None, "x")], "key int, lang string, text string")
    assert {r.lang for r in sampling.bounded_sample(rows, "lang", "key", 5).collect()} == {"abc", "rare"}


def test_pair_lookup_gives_the_network_s_own_output():
    texts = ["the cat sat on the mat " * 9, "der hund und die katze " * 9] * 4
    network = language.train(texts, ["en", "de"] * 4, steps=30)
    text = "die katze sat " * 40
    hidden = network.pooled(language.windows_of(text))[1]
    plain = language.softmax(hidden @ network.out + network.out_bias).mean(axis=0)
    assert np.allclose(network.classifier()(text), plain, atol=1e-5)


def test_quality_on_held_out_documents_and_odd_texts(spark, small):
    scored = quality.quality_job(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id").where("held_out")
    right, total = scored.agg(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert right >= 0.9 * total > 10
    odd = spark.createDataFrame([(None,), ("",), (" \n ",), ("a",), ("$$$ " * 50000,)], "text string")
    values = np.random.default_rng(0).normal(size=(60, len(quality.STATISTICS)))
    model = quality.train(values, np.arange(60) % 2 == 0, (0.5, 0.5))
    # A column with the result's name is replaced.
    assert all(0 <= r.score <= 1 for r in quality.score(odd.withColumn("score", F.lit("clash")), model).collect())
    assert {r.score for r in quality.score(odd, None).collect()} == {0.5}


def plain_personal_data(text):
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in match[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_plain_personal_data_matches_the_patterns():
    rng = random.Random(4)
    for _ in range(20000):
        text = "".join(rng.choice("a1@.-+ 5(_90é") for _ in range(rng.randrange(45)))
        assert personal_data.find_spans(text)[0] == plain_personal_data(text), text


# All identifiers below are made up for this test.
@pytest.mark.parametrize(("text", "kind", "part"), [
    ("é mail jane (at) example [dot] com now", "email", "jane (at) example [dot] com"),
    ("jane at example dot org", "email", "jane at example dot org"),
    ("to jаne@exаmple.com!", "email", "jаne@exаmple.com"),
    ("plus one five five five one two three four five six seven", "phone", "plus one five five five one two three four five six seven"),
    ("card ４１１１ 1111 1111 1111.", "card", "４１１１ 1111 1111 1111"),
])
def test_disguised_personal_data_maps_back_to_the_source(text, kind, part):
    plain, spans = personal_data.find_spans(text)
    assert plain == []
    assert [(k, text[a:b]) for k, a, b in spans] == [(kind, part)]


def test_texts_that_only_look_disguised_stay_clean(spark):
    texts = ["we met at noon. dot the i", "one two three", "f(at) least", "1 2 3 [.] x", None, "", "meet at one or two or three"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", personal_data.personal_spans(F.col("text")).alias("s"), personal_data.redacted(F.col("text")).alias("r")).collect()
    assert all(r.s == [] and r.r == r.text for r in rows)
    assert personal_data.redact("a b@c.de f", personal_data.find_spans("a b@c.de f")[1]) == "a [EMAIL] f"


def test_pieces_equal_the_library_s_in_one_piece_and_in_chunks(spark, library):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab the\nioné 中.,<s>▁  ") for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    texts += ["".join(rng.choice("aehtins") for _ in range(150)), " " * 90, "", None, texts[0]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, part int")
    for chunk in (17, 64, 1 << 15):
        rows = pieces.encode_texts(docs, chunk_chars=chunk).orderBy("doc_id", "part").collect()
        found = {i: [] for i in range(len(texts))}
        for r in rows:
            found[r.doc_id] += r.ids
        assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}
    model = pieces.PieceModel(pieces.read_model())
    assert all(model.decode(found[i]) == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def brute_cost(roles):
    """Least repair cost by trying every sequence of states."""
    every = product(range(1, len(chat.STATES)), repeat=len(roles))
    return min(sum(chat.STEP[r][a, b] for r, a, b in zip(roles, (0, *path), path)) for path in every)


def test_chats_become_legal_at_least_cost():
    rng = random.Random(8)
    for _ in range(300):
        roles = [rng.choice([None, *chat.ROLES]) for _ in range(rng.randrange(1, 8))]
        path = chat.repair(roles)
        assert sum(chat.STEP[r][a, b] for r, (a, b, _) in zip(roles, path)) == brute_cost(roles)
        shown = re.findall(r"<\|im_start\|>(\w+)", chat.render(["t"] * len(roles), path, True))
        assert all(pair in chat.LEGAL for pair in zip(["start", *shown], shown))
        cut = rng.randrange(len(roles) + 1)
        parts = [p for p in (roles[:cut], roles[cut:]) if p]
        states = chat.cut_states([(1, i, chat.transfer(p).ravel().tolist()) for i, p in enumerate(parts)])
        text = "".join(chat.render(["t"] * len(p), chat.repair(p, *states[1, i][:2]), states[1, i][2]) for i, p in enumerate(parts))
        assert sum(chat.STEP[r][a, b] for i, p in enumerate(parts) for r, (a, b, _) in zip(p, chat.repair(p, *states[1, i][:2]))) == brute_cost(roles)
        assert text.count("<|im_start|>") == text.count("<|im_end|>")


def test_a_long_conversation_is_cut_over_tasks(spark):
    # Turns made up for this test.
    rows = [(1, i, ("user", "assistant")[i % 2], f"t{i}", 0) for i in range(3000)] + [(2, 0, "assistant", "hi", 0), (2, 0, "assistant", "hi", 0)]
    rows += [(None, None, None, None, 0), (3, 1, "user", "a", 0), (3, None, "System", "first", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat.format_chats(turns).orderBy("conv_id", "part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = {c: "".join(r.text for r in found if r.conv_id == c) for c in (None, 1, 2, 3)}
    assert len([r for r in found if r.conv_id == 1]) > 1
    assert whole[1] == "".join(f"<|im_start|>{r[2]}\n{r[3]}<|im_end|>\n" for r in rows[:3000])
    assert whole[3] == "<|im_start|>system\nfirst<|im_end|>\n<|im_start|>user\na<|im_end|>\n"
    assert whole[2].count("hi") == 1 and whole[None] == "<|im_start|>user\n<|im_end|>\n"
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_parts_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    # Made-up chats for the test.
    monkeypatch.setattr(chat, "PART_TURNS", 7)
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), f"t{t}") for c in range(30) for t in range(rng.choice([2, 7, 8, 40]))]
    turns, results = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), []
    for partitions in ("1", "3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(sorted(map(tuple, chat.format_chats(turns).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1] == results[2]
    sizes = Counter(c for c, *_ in rows)
    assert {(c, p) for c, p, *_ in results[0]} == {(c, p) for c, n in sizes.items() for p in range(-(-n // 7))}
