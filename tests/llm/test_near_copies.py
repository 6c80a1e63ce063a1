"""Near-copy groups against a brute-force comparison of all pairs."""

import random
import re

from larkspur.llm.near_copies import near_copies
from larkspur.llm.staging import components

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, words):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(words, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def brute(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t, _ in rows]
    root = {i: i for i, _ in sets}
    moved = True
    while moved:
        moved = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    moved = True
    return {(i, len(s), root[i], root[i] == i) for i, s in sets}


def made_rows(seed=3):
    """Random texts with near copies of near copies, exact copies and odd texts."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(40)) for _ in range(draw.randrange(5, 120))) for _ in range(40)]
    for _ in range(160):
        words = draw.choice(texts).split()
        for _ in range(draw.randrange(0, 5)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "É é", "x\x0bY z\x85", "a " * 3000, "A a", texts[3].upper()]
    draw.shuffle(texts)
    return [(i * 3, t, "clash") for i, t in enumerate(texts)]


def test_equals_brute_force_with_one_tile_and_with_many(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for words, tile in ((2, 512), (5, 512), (2, 7)):
        got = near_copies(docs, words=words, tile_docs=tile).collect()
        assert len(got) == len(rows)
        assert {tuple(r) for r in got} == brute(rows, words, 80)


def test_empty_table_null_and_repeated_ids(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", None), (5, "a b c", None), (5, "a b c", None), (4, "a b c", None), (5, "x y z", None), (9, "x y z", None)]
    got = sorted(map(tuple, near_copies(spark.createDataFrame(rows, SCHEMA), words=2).collect()), key=repr)
    assert len(got) == 6 and (None, 2, None, False) in got and (4, 2, 4, True) in got and got.count((5, 2, 4, False)) >= 2


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (101, 102), (7, 7)]
    links = spark.createDataFrame(chain, "a long, b long").repartition(6)
    roots = dict(map(tuple, components(links).collect()))
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}
