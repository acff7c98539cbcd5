"""Passages that repeat across and within documents, and the manifest, against plain versions on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivefit.llm import manifest, passages, periods

ODD = [None, "", " \n\t ", "a", "É b\0c", "x " * 3000, "x " * 2500, "y" * 20000, "\n".join(["same line"] * 40)]


def _without_earlier(docs, window):
    """For (id, text) pairs: text without the words of windows that a smaller id holds, words, and words removed."""
    words = [(i, (text or "").encode().decode().replace("\n", " ").replace("\t", " ").split(" ")) for i, text in docs]
    words = [(i, [w for w in ws if w]) for i, ws in words]
    first = {}
    for i, ws in words:
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k:k + window])
            first[key] = min(i, first.get(key, i))
    result = []
    for i, ws in words:
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k:k + window])] < i:
                gone.update(range(k, k + window))
        result.append((i, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(result)


@pytest.mark.parametrize("window", [13, 6])
def test_repeated_passages_go_from_later_documents(spark, window):
    rng = random.Random(window)
    pool = [[f"w{rng.randint(0, 40)}" for _ in range(rng.randint(5, 60))] for _ in range(12)]
    docs = []
    for k in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            passage = rng.choice(pool)
            cut = rng.randint(0, len(passage))
            words += passage[cut:cut + 40] if rng.random() < 0.5 else [f"é{rng.randint(0, 300)}" for _ in range(20)]
        docs.append((3 * k - 50, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(1000 + k, text) for k, text in enumerate(ODD)] + [(1004, docs[7][1]), (1004, docs[7][1])]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x", 0, 1) for i, t in docs], "doc_id long, text string, id string, part int, key int")
    found = passages.drop_repeats(frame, window=window, part_bytes=1000)
    assert found.columns == [*frame.columns, "_passages"]
    got = sorted((r["doc_id"], *r["_passages"]) for r in found.collect())
    assert got == _without_earlier(docs, window)
    assert passages.drop_repeats(frame.limit(0)).count() == 0


def test_a_document_without_an_id_comes_last(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    assert {r["doc_id"]: r["_passages"]["n_removed"] for r in passages.drop_repeats(docs).collect()} == {None: 20, 5: 0}


def _all_runs(w, min_words, min_copies):
    """Every lag tried at every place; a run that a shorter period explains is left out."""
    found = {}
    for q in range(1, len(w) // min_copies + 1):
        i = q
        while i < len(w):
            start = i - q
            while i < len(w) and w[i] == w[i - q]:
                i += 1
            if i - start >= max(min_words, min_copies * q):
                found.setdefault((start, i), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_trying_every_lag():
    rng = random.Random(5)
    for trial in range(1500):
        words = []
        while len(words) < rng.randint(1, 160):
            back = words[-rng.randint(1, 25):]
            words += (back * 8)[:rng.randint(1, 8 * len(back))] if back and rng.random() < 0.5 else [rng.randint(1, 3)]
        for limits in ((24, 3), (6, 4)):
            assert periods.periodic_runs(np.array(words, np.uint64), *limits) == _all_runs(words, *limits)


def test_runs_collapse_to_one_period(spark):
    verse = "one two three four five six seven eight nine"
    texts = [*ODD, f"start {verse} {verse}\n{verse} end", f"{verse} {verse}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["r"] for r in rows.select("doc_id", periods.collapse_runs("text").alias("r")).sort("doc_id").collect()]
    assert [len(r["runs"]) for r in got] == [0, 0, 0, 0, 0, 1, 1, 0, 1, 1, 0]
    assert [r["text"] for r in got] == ["", "", "", "a", "É b\0c", "x", "x", "y" * 20000, "same line", f"start {verse} end", f"{verse} {verse}"]
    assert tuple(got[9]["strongest"]) == (1, 27, 9) and got[0]["strongest"] is None
    assert rows.limit(0).select(periods.collapse_runs("text")).count() == 0
    with pytest.raises(ValueError):
        periods.collapse_runs("text", min_copies=2)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,levels", [(3, 1), (3, 6), (2, 2)])
def test_proofs_lead_to_the_root(spark, fanout, levels):
    rng = random.Random(levels)
    docs = [(k, rng.choice(ODD), rng.choice(["b", "b", "b", "é", "z", None]), k) for k in range(60)] + [(99, "alone", "only", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, tree int")
    rows = manifest.manifest(frame, ["doc_id", "text"], carry=["tree"], fanout=fanout, levels=levels)
    got = {r["doc_id"]: r for r in rows.withColumn("to", manifest.fold(F.col("leaf"), F.col("proof"))).collect()}
    leaf = lambda d: _sha(f"{len(str(d[0]))}:{d[0]}" + ("-" if d[1] is None else f"{len(d[1].encode())}:{d[1]}"))
    sources = sorted({d[2] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: _root([leaf(d) for d in docs if d[2] == s], fanout) for s in sources}
    root = _root([subroots[s] for s in sources], fanout)
    assert len(got) == len(docs)
    for doc in docs:
        row = got[doc[0]]
        assert (row["leaf"], row["subroot"], row["root"], row["to"], row["tree"]) == (leaf(doc), subroots[doc[2]], root, root, doc[3])


def test_manifest_of_nothing_one_row_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, None, None)], "doc_id long, text string, source string")
    columns = ["doc_id", "text", "source"]
    assert manifest.manifest(frame.limit(0), columns).count() == 0
    one = manifest.manifest(frame.where("doc_id IS NULL"), columns).first()
    assert one["leaf"] == one["subroot"] == one["root"] == _sha("---") and one["proof"] == []
    rows = manifest.manifest(frame, columns).withColumn("to", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 3 and all(r["to"] == r["root"] for r in rows)
