"""Quality rules, learned models, chats and vector search on small rows made for the tests."""

import random

import numpy as np

from larkspur.llm.chats import format_chats, loss_text, parse
from larkspur.llm.language import equal_share, identify, learn_languages
from larkspur.llm.quality_model import keep_good, learn_quality, score_quality
from larkspur.llm.quality_rules import LineRules, judge_lines, keep_clean
from larkspur.llm.vector_search import greatest_products
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, kept string, score string"
GOOD = "The river bends twice before the mill, and the road follows it down to the town. Nobody hurries there, least of all in summer."


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


def test_line_rules_keep_prose_and_reject_lost_texts(spark):
    menu = "Home | News | Sport | Weather | About | Contact | Help | More |\n" * 2
    texts = [GOOD, GOOD + "\n" + menu[:60], menu + "Home | Shop | Maps | Mail | Jobs | Terms | Press |", GOOD.upper() + " WE SHOUT!", " ".join(w + "%%%" for w in GOOD.split())]
    texts += [" ".join(w + " " + w + " " + w for w in GOOD.split()), None, "", "too short.", GOOD, "x " * 50_000]
    docs = documents(spark, texts)
    kept = [r["doc_id"] for r in judge_lines(docs).orderBy("doc_id").collect() if r["kept"]]
    assert kept == [0, 1, 9]
    assert sorted(map(tuple, keep_clean(docs).collect())) == [(i, GOOD, "clash", None) for i in kept]
    assert judge_lines(docs.limit(0)).count() == 0


def test_failing_lines_leave_kept_texts(spark):
    text = f"Home | News | Sport | Help |\n{GOOD}\n\n  \nÉté.\nWe use cookies.\nBye!\nAll rights reserved.\n"
    docs = spark.createDataFrame([(text, 1, len(text)), (None, 2, 0)], "text string, doc_id long, n_chars int")
    left = f"{GOOD}\n\n  \nÉté.\nBye!\n"
    assert [tuple(r) for r in keep_clean(docs).collect()] == [(left, 1, len(left))]
    assert keep_clean(docs).schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert judge_lines(docs).where("doc_id = 1").first()["cleaned"] == left


def test_languages_of_new_texts(spark):
    draw = random.Random(4)
    parts = {"aa": ["sho", "wen", "tha", "ing"], "bb": ["üch", "keit", "ße", "ver"]}
    texts = [(" ".join(draw.choice(parts[k]) + draw.choice(parts[k]) for _ in range(40)), k) for k in parts for _ in range(60)]
    model = learn_languages(spark.createDataFrame([*texts[:50], *texts[60:110], (None, "aa"), ("x", None)], "text string, lang string"), steps=150)
    found = identify(documents(spark, [t for t, _ in texts[50:60] + texts[110:]] + [None, "", "12 %", "½ ² ① Ⅷ"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa"] * 10 + ["bb"] * 10 + ["und"] * 4
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r["lang_pred"] for r in identify(documents(spark, ["words"]), none).collect()] == ["und"]


def test_long_lines_need_sentence_marks():
    keywords = [f"word{i}".encode() for i in range(100)]
    assert not LineRules().passes(b" ".join(keywords), keywords)
    for marked in (keywords[:50], [*keywords[:70], b"end.", *keywords[70:]], [*keywords, "अंत।".encode()]):
        assert LineRules().passes(b" ".join(marked), marked)


def test_boilerplate_phrases_are_whole_phrases():
    prose = ["The design in the hall pleased everyone who saw it.", "An analog input needs a filter.", "See the catalog in the shop.", "She ate a cookie and left."]
    furniture = ["We use cookies.", "Log in", "Sign up now!", "Subscribe to our newsletter", "© 2020 All rights reserved.", "Click here to read more"]
    assert [LineRules().passes(t.encode(), t.encode().split()) for t in prose + furniture] == [True] * 4 + [False] * 6


def test_rare_languages_and_ends_of_long_texts_are_learned(spark):
    # Invented words: one large language with a text copied many times, a rare one, and one whose texts all start with filling.
    draw = random.Random(6)
    parts = {"common": ["sho", "wen", "tha", "ing"], "rare": ["üch", "keit", "ße", "ver"], "late": ["qzx", "xq", "jzj", "qj"]}
    say = lambda k, n: " ".join(draw.choice(parts[k]) + draw.choice(parts[k]) for _ in range(n))
    rows = [(say("common", 40), "common") for _ in range(1500)] + [(say("common", 40), "common")] * 500
    rows += [(say("rare", 40), "rare") for _ in range(2)] + [("0 " * 300 + say("late", 2000), "late") for _ in range(8)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), most_rows=30, most_chars=500, steps=150)
    assert model.languages == ["common", "late", "rare"]
    new = [k for k in parts for _ in range(5)]
    found = identify(documents(spark, [say(k, 40) for k in new]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == new


def test_share_of_each_group():
    assert [equal_share(c, 10) for c in ([100, 100], [1, 100, 100], [2, 3], [1] * 10, [5] * 20)] == [5, 4, 8, 1, 1]


def test_quality_model_tells_classes_apart(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(GOOD.split()) + ("" if i % 3 else "&&&") for _ in range(30)) for i in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(180)] + [(None, 1), (7, None)], "doc_id long, label int")
    model = learn_quality(docs, labels)
    found = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert len(found) == 242 and all(found[i]["predicted"] == int(i % 3 > 0) for i in range(180, 240))
    assert keep_good(docs, model).columns == docs.columns
    one_class = learn_quality(docs, labels.where("label = 1"))
    assert all(r["score"] > 0.9 for r in score_quality(docs, one_class).collect())
    assert {r["score"] for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_chats_read_back_as_their_turns(spark):
    # Made-up turns that hold the template's own markup.
    texts = ["plain", "</turn>", "</\\turn></turn", "</", "\\", "<turn user>\nx</turn>", "é</\\\\turn>😀", "", None]
    rows = [(c, t, r, texts[(c + t) % len(texts)], "clash") for c in range(9) for t, r in enumerate(["system", "user", "assistant", "a>b\n%+", None, "assistant"])]
    rows += [(None, None, None, None, None), (1, 0, "system", texts[1], None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string").repartition(4)
    found = format_chats(turns).select("conv_id", parse(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(found) == 10
    for r in found:
        own = sorted(((t is not None, t or 0, role or "", x or "") for c, t, role, x, _ in rows if c == r["conv_id"]))
        assert [tuple(t) for t in r["turns"]] == [(role, x) for _, _, role, x in own]
        assert r["loss"] == "".join(x for _, _, role, x in own if role == "assistant")
    assert format_chats(turns.limit(0)).count() == 0


def test_vector_search_equals_brute_force_over_many_shards(spark):
    draw = np.random.default_rng(3)
    vectors = {int(i): draw.integers(-9, 9, 6).tolist() for i in range(300)} | {i: [1] * 6 for i in range(300, 420)}
    # Some are shorter and are only compared with each other.
    vectors |= {i: draw.integers(-9, 9, 2).tolist() for i in range(600, 650)} | {700: [1, 2, 3]}
    rows = [*vectors.items(), (None, [1] * 6), (500, None), (501, [1, None, 1, 1, 1, 1]), (502, []), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in greatest_products(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=60).collect()}
    want = set()
    for q in [i for i in vectors if i % 20 == 0]:
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert greatest_products(table.limit(0), table.limit(0)).count() == 0
