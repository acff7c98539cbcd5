"""Text operators against plain versions of their rules, on rows made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from drivefit.llm import language, lines, mixing, pieces, pii, quality, sharding, simhash

DOCS = "doc_id long, text string, lang string, source string, position long, size long, shard string"


def _docs(spark, texts, lang=None, source=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, lang(k) if lang else None, source(k) if source else None, -1, -1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "a", "a", "É b\0c", "word " * 3000, "x" * 20000, "\n".join(["same line"] * 40)]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    for texts in (ODD, []):
        docs = _docs(spark, texts)
        model = language.LanguageModel.train(docs)
        for result in (
            lines.dedupe_lines(docs), mixing.sample_copies(docs), quality.ledger(docs), pii.personal_data(docs),
            simhash.near_duplicates(docs), sharding.balanced_shards(docs), docs.select("doc_id", pieces.encode("text")),
            docs.select("doc_id", language.detect(model, "text")),
        ):
            assert sorted(r["doc_id"] for r in result.collect()) == list(range(len(texts)))
        for result in (mixing.mix(docs), simhash.keep_one_of_each(docs)):
            assert result.columns == docs.columns


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_shared_lines_go_and_come_back_when_documents_are_deleted(spark):
    rng = random.Random(1)
    pool = [f" Line {k} É" if k % 3 else f"line {k} é\t" for k in range(30)] + ["", "  "]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(60)]
    docs = _docs(spark, texts)
    found = Counter(key for text in texts for key in {_key(line) for line in text.split("\n")})
    index = lines.LineIndex.empty(spark, min_docs=10, shards=4).insert(docs)
    got = {r["doc_id"]: r["_lines"] for r in index.drop_frequent(docs, max_broadcast_bytes=200).collect()}
    for k, text in enumerate(texts):
        kept = [line for line in text.split("\n") if not _key(line) or found[_key(line)] < 10]
        assert (got[k]["text"], got[k]["n_lines"]) == ("\n".join(kept), text.count("\n") + 1)
    extra = _docs(spark, ["only here\nline 1 é"] * 12)
    back = index.insert(extra).delete(extra)
    assert sorted(back.references.collect()) == sorted(index.references.collect())
    again = {r["doc_id"]: r["_lines"]["text"] for r in back.drop_frequent(docs).collect()}
    assert again == {k: v["text"] for k, v in got.items()}


def test_fingerprints_link_within_the_bit_distance(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = set(base)
    for value in base[:20]:
        for _ in range(10):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            prints.add(value)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    group = {p: p for p in signed}
    for _ in signed:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    want = {p: group[p] for pair in near for p in pair}
    got = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert {r["fp"]: r["group"] for r in got} == want


def test_a_fingerprint_is_the_same_however_the_text_is_sliced(monkeypatch):
    rng = random.Random(4)
    for size in (1, 9, 50):
        monkeypatch.setattr(simhash, "SLICE", size)
        for _ in range(50):
            text = "".join(rng.choice(["a", "B", "é", " ", "  ", "\n", "\xa0", " Cd "]) for _ in range(rng.randint(0, 80)))
            words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("B", "b").replace("C", "c"))
            shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
            hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
            want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
            assert simhash.text_fingerprint(text, 4) == want


def test_fingerprint_of_a_long_text_needs_little_memory(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 1 << 16)
    text = "some words of a long text\n" * 40_000
    tracemalloc.start()
    simhash.text_fingerprint(text, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 12 * len(text)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = _docs(spark, ["w " * rng.randint(0, 40) for _ in range(3000)], source=lambda k: ["a", "b", "b", "c", None][k % 5])
    rows = mixing.sample_copies(docs).collect()
    taken, target, total = Counter(), {}, sum(r["size"] for r in rows)
    for r in rows:
        assert r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 80 for s, t in target.items())
    assert sorted(rows) == sorted(mixing.sample_copies(docs.repartition(7)).collect())
    assert mixing.mix(docs).count() == sum(r["copies"] for r in rows)


def test_filters_get_more_shards_when_they_fill(spark, monkeypatch):
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 8)
    docs = _docs(spark, ["\n".join(f"line {k}" for k in range(30))] * 10)
    index = lines.LineIndex.empty(spark, shards=1).insert(docs.where("doc_id < 9"))
    assert index.shards == 1 and index.insert(docs.where("doc_id = 9")).shards == 4
    grown = index.insert(docs.where("doc_id = 9"))
    assert {r["_lines"]["n_dropped"] for r in grown.drop_frequent(docs).collect()} == {30}
    back = grown.delete(docs.where("doc_id = 9"))
    assert {r["_lines"]["n_dropped"] for r in back.drop_frequent(docs.where("doc_id < 9")).collect()} == {0}


def test_more_fingerprints_get_longer_keys():
    assert [simhash.blocks_for(n, 4) for n in (0, 1_000_000, 10_000_000, 1_000_000_000)] == [6, 6, 7, 8]


def test_share_out_passes_on_what_full_sources_cannot_take():
    assert mixing.share_out([10, 100, 0], [5, 2, 1], 165, 2) == [20, 145, 0]


def test_rules_and_repeated_words():
    assert quality.measure("a b c a b c d\nx\nx\n\n")[:1] == (9,)
    assert quality.measure("a b c a b c d\nx\nx\n\n")[5:] == (1, 6)
    assert quality.measure("a a a a")[6] == 4


def test_ablation_counts_what_a_rule_alone_rejects(spark):
    rows = spark.createDataFrame([(quality.mask("few_words"),), (quality.mask("few_words", "capitals"),), (0,)], "failures long")
    got = {r["rule"]: (r["failed"], r["freed"]) for r in quality.ablation(rows, quality.STANDARD).collect()}
    assert got["few_words"] == (2, 1) and got["capitals"] == (1, 0)


def test_equal_texts_share_a_shard_and_shards_are_even(spark):
    texts = [["copied everywhere", f"text {k % 700}", f"own text {k}"][k % 3] for k in range(2003)]
    rows = sharding.balanced_shards(_docs(spark, texts)).collect()
    slots = Counter(r["shard"] for r in rows)
    assert max(slots.values()) - min(slots.values()) <= 1 and len(slots) == 8
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in slots.items() for k in range(n)}
    where = {}
    for r in rows:
        where.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(where.pop("copied everywhere")) <= 5
    assert sum(len(shards) > 1 for shards in where.values()) <= 8


def test_copies_meet_when_every_document_has_some(spark):
    for texts in ([f"pair {k // 2}" for k in range(40000)], ["everywhere" if k % 3 == 0 else f"pair {k // 6} {k % 3}" for k in range(12000)]):
        where = {}
        rows = sharding.balanced_shards(_docs(spark, texts)).collect()
        for r in rows:
            where.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert set(Counter(r["shard"] for r in rows).values()) == {len(texts) // 8}
        assert len(where.pop("everywhere", ())) <= 4
        assert sum(len(shards) > 1 for shards in where.values()) <= 7


def test_personal_data_matches_plain_patterns(spark):
    # Addresses and numbers here are made up for the test.
    texts = ["a@b.example x+y@c.example.org_d@e.f", "1.2.3.4.5 256.1.1.1 007.0.0.1", "4111 1111 1111 1111, 4111-1111-1111-1112",
             "é +1 (017) 555-7713. +12", "1" * 50000, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'] * 3
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
           for r in pii.personal_data(_docs(spark, texts)).collect()}
    assert got[0] == [("email", "a@b.example"), ("email", "x+y@c.example.org"), ("email", "_d@e.f")]
    assert got[1] == [("ip", "1.2.3.4"), ("ip", "007.0.0.1")]
    assert got[2] == [("card", "4111 1111 1111 1111")]
    assert got[3] == [("phone", "+1 (017) 555-7713")]
    assert got[4] == []
    assert got[5] == [("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962")]


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.LanguageModel.train(docs.where(~held_out))
    seen = docs.where(held_out & F.col("lang").isNotNull()).select("lang", language.detect(model, "text").alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in seen) >= 0.97 * len(seen)
    parts = {r["lang"]: r["text"] for r in docs.where("length(text) > 800 AND NOT text rlike '[#|!]'").collect()}
    mixed = parts["de"][:400] + "\n" + parts["es"][:400]
    lang, score, spans = language.label_text(model, mixed, 12.0)
    assert [s["lang"] for s in spans] == ["de", "es"] and abs(spans[0]["end"] - 401) < 40
    assert language.label_text(model, "12 + 3", 12.0) == ("und", 0.0, [])


def test_scripts_decide_what_a_model_can_know(spark):
    # Sentences made up for the test.
    known = {"de": "das ist ein kurzer satz über häuser", "en": "this is a short sentence about houses"}
    others = {"ka": "ეს არის მოკლე წინადადება სახლებზე", "km": "នេះគឺជាប្រយោគខ្លី", "am": "ይህ አጭር ዓረፍተ ነገር ነው",
              "th": "นี่คือประโยคสั้น", "hi": "यह एक छोटा वाक्य है", "zh": "这是一个短句", "ja": "これはみじかいぶんです"}
    train = lambda texts: language.LanguageModel.train(_docs(spark, [t for t in texts.values() for _ in range(5)], lambda k: list(texts)[k // 5]))
    european = train(known)
    for text in others.values():
        assert language.known_share(european, text) == 0 and language.label_text(european, text, 12.0)[1] == 0
    assert language.known_share(european, known["de"]) == 1
    world = train(known | others)
    assert {lang: language.label_text(world, text, 12.0)[0] for lang, text in (known | others).items()} == {lang: lang for lang in known | others}
    for text in ("½", "² 3 ①", "Ⅷ"):
        assert language.label_text(world, text, 12.0) == ("und", 0.0, []) and language.known_share(world, text) == 0


def test_short_and_grouped_personal_data_is_found(spark):
    # Names, numbers and passwords here are made up for the test.
    private = {"ssn: ": "123-45-6789", "passport number: ": "C01X00T47", "IBAN: ": "DE00 1234 5678 9012 3456 00",
               "password: ": "hunter22", "Ask ": "Mrs Example", "He lives at ": "12 Sample Street"}
    texts = [f"{before}{value}, as they said" for before, value in private.items()] * 3
    texts += [f"On 2024-05-{k:02} we sold 123456 of them on page 100{k:03}" for k in range(10, 30)] * 3
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
           for r in pii.personal_data(_docs(spark, texts)).collect()}
    assert [got[k] for k in range(6)] == [[value] for value in private.values()]
    assert not any(got[k] for k in range(18, len(texts)))


def test_a_rare_language_is_learned_from_a_large_corpus(spark):
    # Two languages made up for the test: one has nearly all documents, the other a script of its own.
    docs = _docs(spark, ["some plain words"] * 5000 + ["λίγα απλά λόγια"] * 3, lang=lambda k: "common" if k < 5000 else "rare")
    for max_docs in (1, 100):
        model = language.LanguageModel.train(docs, max_docs=max_docs)
        assert model.langs == ["common", "rare"]
        assert language.label_text(model, "απλά λόγια", 12.0)[:2] == ("rare", 1.0)


def test_the_pipeline_keeps_texts_in_many_languages(spark):
    # Words made up for the test: six languages with words of their own, and a manual in all of them.
    words = ["bakodu femi", "zyxwv qrst", "hjkl ghgh", "ooee aaii", "pnpn mtmt", "cucu vlvl"]
    manual = "\n".join(f"{w} " * 20 for w in words)
    texts = [f"{w} " * 30 for w in words] + [manual, "これは日本語の文章です", "12 + 3"]
    docs = _docs(spark, texts, lang=lambda k: f"l{k}" if k < 6 else None)
    score = language.label_text(language.LanguageModel.train(docs), manual, 12.0)[1]
    assert score < 0.25
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(7))
    one = corpus_pipeline.known_language(spark, docs.where("doc_id IN (0, 6, 7)"), "")
    assert sorted(r["doc_id"] for r in one.collect()) == [0, 6]


def test_viterbi_finds_the_best_labels():
    import itertools

    import numpy as np

    rng = np.random.default_rng(5)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)).astype(np.float32) * 3
        worth = lambda path: sum(scores[k, x] for k, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(worth, itertools.product(range(3), repeat=6)))
        assert worth(language.best_labels(scores, 2.0)) == pytest.approx(best, abs=1e-4)


def test_pieces_are_those_of_the_model_and_decode_again():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, plain = pieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = ["", " ", "  a", "日本語 한국어 🎉", "ab" * 3000, " " * 70, "def f(x):\n        return x + 1\n"]
    texts += ["".join(rng.choices(" ab.,_-e\nt1éñ", k=rng.randint(1, 200))) for _ in range(300)]
    texts += ["a room of 12 m².", "E = mc².", "²ab", "x½y①"]
    joined = [p.replace("▁", " ") for p in model.ids] + ["²", "½", "①", "Ⅷ", "٣", "ª", ".", "_", "\u0301"] * 400
    texts += ["".join(rng.choices(joined, k=rng.randint(1, 12))) for _ in range(4000)]
    for text, ids in zip(texts, map(pieces.text_encoder(model), texts)):
        assert ids.tolist() == plain.encode(text)
        assert pieces.decode_ids(model, ids.tolist()) == text
    encoder = pieces.StreamingEncoder(model)
    encoder.feed("▁" + "theinandthe" * 5000)
    assert len(encoder.text) <= 5 * model.longest


def test_kept_text_of_a_hash_is_stable(spark):
    row = lines.dedupe_lines(_docs(spark, ["one\ntwo"])).select(F.sha2("_lines.text", 256)).first()
    assert row[0] == hashlib.sha256(b"one\ntwo").hexdigest()
