"""Token ids of whole texts against the tokenizer library itself, from piece-wise encoding and from the compiled automaton."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm.bpe_automaton import TokenAutomaton, encode_and_decode
from larkspur.llm.packing import SentenceEnds, least_costs, pack
from larkspur.llm.token_store import Coder, read_tokens, write_tokens
from larkspur.llm.tokens import PieceEncoder, TextEncoder, tokenizer_file
from larkspur.session import work_dir

SCHEMA = "doc_id long, text string, ids string"


def odd_texts():
    draw = random.Random(1)
    texts = ["", " ", "  a  b", "a   b\n c ", "aaaa aaaaaaa aaa", " <|endoftext|> x<|endoftext|>", "a\x00b \x00c", "été — «ok»    x", "I'll don't \t x\r\n\r\n  y ", "日本語のテキスト。 日本語 語。"]
    texts += ["😀😀 😀", "a" * 3000, " " * 50 + "x", "x\x1c y  z", "1234567 89", "́ ́a é É. ǅ"]
    return texts + ["".join(draw.choice("ab  eth\n's.,1éΣσ") for _ in range(draw.randrange(60))) for _ in range(2000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    definition, texts = tokenizer_file(name), odd_texts()
    want = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert TextEncoder(definition).encode(texts) == want
    assert PieceEncoder(TextEncoder(definition)._encode_pieces, most=5).encode(texts) == want


def test_automaton_equals_the_library_both_ways():
    definition, texts = tokenizer_file("byte_bpe_50k.json"), odd_texts()
    library, automaton = Tokenizer.from_str(definition), TokenAutomaton(definition)
    for text, ids in zip(texts, automaton.encode_pieces(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint32).tolist() == want
        assert automaton.decode(ids).decode() == library.decode(want, skip_special_tokens=False)
    assert automaton.decode(np.array([automaton.ids[0xC3]], np.uint32).tobytes()).decode() == "�"


def test_coder_round_trip_from_any_place():
    draw = np.random.default_rng(1)
    for n, kinds in ((1, 1), (5, 3), (200_000, 40_000), (70_000, 2)):
        ids = np.minimum(draw.zipf(1.3, n) - 1, kinds - 1).astype(np.uint32)
        coder = Coder(np.bincount(ids, minlength=kinds))
        coded = coder.encode(ids)
        for start, stop in ((0, n), (n // 2, n), (n // 3, n // 2 + 1), (n - 1, n)):
            assert (coder.decode(*coded, start, stop) == ids[start:stop]).all()


def test_least_costs_equal_the_plain_recurrence():
    draw = np.random.default_rng(2)
    for _ in range(200):
        length, costs = int(draw.integers(1, 20)), draw.choice([0, 4, 8, 40], int(draw.integers(2, 90)))
        want = [0]
        for j in range(1, len(costs)):
            want.append(costs[j] + length + min(want[max(0, j - length) : j]))
        assert least_costs(costs, length).tolist() == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sentence_ends_in_several_scripts(name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    find = SentenceEnds(tokenizer.get_vocab(), tokenizer.get_vocab_size())
    for text, last in (('He said "go." Then', '"'), ("Why (not?) Yes", ")"), ("这是一句话。下一句", "。"), ("यह एक वाक्य है। दूसरा", "।"), ("Plain end. More", ".")):
        coded = tokenizer.encode(text, add_special_tokens=False)
        found = np.flatnonzero(find(np.array(coded.ids, np.uint32)))
        assert [text[: coded.offsets[i][1]].rstrip()[-1] for i in found] == [last], text


def test_store_packing_and_round_trip_of_odd_rows(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    rows = [(4, "a b. c", "clash"), (None, "no id", None), (2, None, None), (4, "again", None), (9, "", None), (3, "long words. " * 2000, None)]
    for some in (rows, []):
        docs = spark.createDataFrame(some, SCHEMA).repartition(3)
        path = work_dir(spark, "store")
        write_tokens(docs, path, definition, 7)
        read = read_tokens(spark, path).orderBy("start").collect()
        assert [r["doc_id"] for r in read] == sorted((r[0] for r in some), key=lambda i: (i is not None, i))
        at = 0
        for r in read:
            assert r["start"] == at and np.frombuffer(r["ids"], np.uint32)[-1] == 7
            at += r["n_tokens"]
        every = np.concatenate([np.frombuffer(r["ids"], np.uint32) for r in read] or [np.empty(0, np.uint32)])
        for first, last in ((0, 5), (3, at - 2), (at - 1, None)):
            part = read_tokens(spark, path, first, last).orderBy("start").collect()
            assert np.array_equal(np.frombuffer(b"".join(r["ids"] for r in part), np.uint32), every[first:last] if rows is some else every)
            assert not part or part[0]["start"] == first
        pieces = pack(docs, definition, 7).collect()
        assert sum(p["length"] for p in pieces) == at and all(p["offset"] + p["length"] <= 1024 for p in pieces)
        assert sorted((r["doc_id"] or 0, bytes(r["decoded"]).decode()) for r in encode_and_decode(docs, definition).collect()) == sorted((r[0] or 0, r[1] or "") for r in some)


def test_damaged_blocks_are_noticed(spark):
    path, copy = work_dir(spark, "store"), work_dir(spark, "store")
    write_tokens(spark.createDataFrame([(1, "some words", None)], SCHEMA), path, tokenizer_file("byte_bpe_50k.json"), 7)
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{copy}/frequencies")
    spark.read.parquet(f"{path}/blocks").withColumn("words", F.concat("words", F.lit(b"0000"))).write.parquet(f"{copy}/blocks")
    assert read_tokens(spark, path).count() == 1
    with pytest.raises(Exception, match="checksum"):
        read_tokens(spark, copy).collect()
