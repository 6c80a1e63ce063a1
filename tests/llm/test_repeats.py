"""Removed passages against a brute-force search for every string in every earlier document."""

import random

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from larkspur.llm.repeats import BATCHES, _name_hashes, _record, _send_strings, _shared_hashes, remove_repeats, strings_by_bucket

SCHEMA = "doc_id long, text string, kept string"


def brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - length + 1) if i is not None else ():
            first[t[k : k + length]] = min(i, first.get(t[k : k + length], i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1) if i is not None else ():
            if first[t[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def made_rows(seed):
    draw = random.Random(seed)
    passages = ["".join(draw.choice("abcdeé \n") for _ in range(draw.randrange(30, 300))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [draw.choice(passages)[draw.randrange(20) :] if draw.random() < 0.5 else "".join(draw.choice("xyzwvuéß ") for _ in range(draw.randrange(150))) for _ in range(draw.randrange(4))]
        rows.append((draw.randrange(10_000), "".join(parts), "clash"))
    rows += [(7, None, None), (8, "", None), (9, "ab" * 400, None), (3, "ab" * 30, None), (10, "a" * 49, None), (11, "a" * 50, None), (12, "a" * 51, None), (13, "\0" * 60, None), (14, "\0" * 55 + "b", None)]
    rows += [(10_000 + i, rows[i][1], None) for i in range(20)]
    return list({r[0]: r for r in rows}.values())


def test_equals_brute_force(spark):
    for seed, length, sizes in ((1, 50, {}), (2, 50, {"bucket_bytes": 3000, "string_bytes": 5000}), (3, 12, {"string_bytes": 2000})):
        rows = made_rows(seed)
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = remove_repeats(docs, length, **sizes).collect()
        assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got), key=repr) == brute(rows, length)


def test_strings_around_a_common_phrase_are_spread_over_buckets(spark):
    draw = random.Random(8)
    rows = [(i, "".join(chr(draw.randrange(97, 123)) for _ in range(60)) + "a phrase of thirty-odd characters" + "".join(chr(draw.randrange(97, 123)) for _ in range(60)), None) for i in range(800)]
    texts = [t.encode() for _, t, _ in rows]
    batches = [_record(BATCHES, (b, list(range(b * 100, b * 100 + 100)), [len(t) for t in part], [b""] * 100, zstandard.compress(b"".join(part)))) for b, part in enumerate(texts[k : k + 100] for k in range(0, 800, 100))]
    table = spark.createDataFrame(pa.Table.from_batches(batches))
    copies = spark.createDataFrame([], "batch long, copies array<int>")
    sent = strings_by_bucket(table, copies, 50, 1 << 20, 20_000).where("text is not null")
    sizes = [r[0] for r in sent.groupBy("bucket").agg(F.sum(F.octet_length("counts") / 8 * 50)).collect()]
    assert len(sizes) > 10 and max(sizes) < 3 * 20_000
    docs = spark.createDataFrame(rows + [(900 + i, t[20:130], None) for i, t, _ in rows[:9]], SCHEMA).repartition(3)
    got = remove_repeats(docs, string_bytes=20_000).collect()
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got), key=repr) == brute([tuple(r) for r in docs.collect()], 50)


def test_strings_for_many_buckets_leave_a_task_in_few_records():
    draw = random.Random(4)
    text = "".join(chr(draw.randrange(97, 123)) for _ in range(20_000)).encode()
    batch = _record(BATCHES, (0, [1, 2], [len(text)] * 2, [b""] * 2, zstandard.compress(text * 2)))
    named = list(_name_hashes(50, 3)(iter([batch])))
    shared = [row for part in named for k in range(part.num_rows) for one in _shared_hashes(50, 10**6)(iter([part.slice(k, 1)])) for row in one.to_pylist()]
    kind = pa.list_(pa.struct([("bucket", pa.int64()), ("tags", pa.binary()), ("crowded", pa.binary())]))
    whole = batch.append_column("shared", pa.array([[{k: row[k] for k in ("bucket", "tags", "crowded")} for row in shared]], kind))
    sent = list(_send_strings(50, 3, 500)(iter([whole.append_column("copies", pa.array([None], pa.list_(pa.int32())))])))
    assert sum(part.num_rows for part in sent) > 300 and len(sent) <= 2
    strings = sum(len(row["counts"]) // 8 for part in sent for row in part.to_pylist() if row["text"] is not None)
    assert strings > 500


def test_empty_table_null_and_repeated_ids(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "the same sixty characters stand in each of these documents, always"
    rows = [(None, text, None), (4, text, None), (4, text, None), (5, text, None), (5, "x" + text, None)]
    got = sorted(((r[0], r[2], bytes(r[4])) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == sorted([(None, 0, text.encode()), (4, 0, text.encode()), (4, 0, text.encode()), (5, len(text), b""), (5, len(text), b"x")], key=repr)
