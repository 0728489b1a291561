"""Every operator against a plain version of what it computes. All texts and credentials here are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import (chat, credentials, fingerprints, jobs, language, mixing, neighbours, packing, quality, similarity,
                         token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, repeated rows, nulls, empty, short and long texts."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "blue red dark warm cold".split() for b in "stone river field cloud lamp".split()]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 8, 40, 150]))), "en", f"s{i % 4}", None) for i in range(60)]
    for i in range(60, 160):
        text = rows[i % 12][1].split()
        for _ in range(rng.choice([0, 1, 2, 6])):
            text[rng.randrange(len(text))] = "CHANGED" + str(rng.randrange(5))
        rows.append((i, " ".join(text), None, None, None))
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, " \n\t", "en", "s1", 3), (None, "no id here", "en", "s1", 1),
             (203, "word " * 9000, "en", "s2", None), (60, rows[60][1], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    sets = [shingles(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [r["doc_id"] for r, h in zip(rows, group, strict=True) if h == g and r["doc_id"] is not None]
    expected = sorted((str(r["doc_id"]), len(s), str(min(ids(g), default=None))) for r, s, g in zip(rows, sets, group, strict=True))
    got = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in similarity.near_duplicates(docs).collect())
    assert got == expected


def test_signatures_with_the_same_sets_are_searched_once(spark):
    listed = spark.createDataFrame([(s, b) for s in range(60) for b in range(2 + s % 3)], "signature long, set_id long")
    met = similarity.meetings(listed)
    alone = met.groupBy("signature").agg(F.count("*").alias("n"), F.min("crowd").alias("crowd")).filter("n > 1 and not crowd")
    assert met.count() == 120 and alone.isEmpty()
    measured = spark.createDataFrame([(0, 1, 0.1, 0.1, True), (0, 2, 0.3, 0.3, False), (0, 3, 0.3, 0.3, False)],
                                     "a long, b long, least double, most double, linked boolean")
    names = spark.createDataFrame([(0, 0), (1, 0)], "node long, component long")
    crowds = similarity._crowds_with_strays(met, measured, names)
    assert sorted((r["signature"], r["b"]) for r in crowds.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]



def test_packing_keeps_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), jobs.tokenizer_file("byte_bpe_50k.tiktoken"), 64, 50).toPandas()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc_id, rows in pieces[pieces["doc_id"].notna()].groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.sort_values("start")["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]] and rows["length"].sum() <= 64


def test_repeated_rows_are_packed_in_many_groups(spark):
    table = spark.createDataFrame([(None, "the same text")] * 600, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(table, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), group_docs=50).toPandas()
    assert len(pieces) == 600 and (pieces["sequence_id"] // (1 << 32)).value_counts().max() <= 100


def test_packing_of_random_lengths():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 300):
        lengths = rng.integers(1, 200, n)
        pieces = packing.pack_lengths(lengths, 64, 4)
        assert sum(p[2] for p in pieces) == lengths.sum()
        assert len({(p[3], p[4]) for p in pieces}) == len(pieces)


def test_mix_comes_near_its_targets(docs):
    sized = mixing.document_sizes(docs).checkpoint()
    plan = mixing.plan_mix(sized, (5, 2, 1))
    assert [s.source for s in plan] == ["s0", "s1", "s2", "s3", None]
    assert sum(s.target for s in plan) == pytest.approx(sum(s.source_size for s in plan))
    assert all(s.target <= 3 * s.source_size + 1e-6 for s in plan)
    assert mixing.targets({"a": 10, "b": 1000, None: 10}, (5, 2, 1), 3) == {"a": 30, "b": 960, None: 30}
    assert mixing.mix_sources(docs).columns == docs.columns


def test_credentials_by_pattern_and_by_learned_format(spark):
    rng = random.Random(2)
    code = lambda: "".join(rng.choices("ABCDEF0123456789", k=32))
    lone = code()
    rows = [(i, f'set token = "{code()}" now') for i in range(200)] + [(500, f"see {lone} here"), (501, "an extraordinarily1 longword"),
                                                                     (502, None), (503, "token=secret:abcdefghijklmnop")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = credentials.learn_formats(table)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in credentials.find_credentials(table, model).collect()}
    assert found[500] == [("learned", 4, 36)] and found[501] == found[502] == found[503] == []
    assert found[0] == [("assign", 4, 45)]
    assert credentials.redact(rows[0][1], model) == 'set <credential>" now'


def test_learned_credentials_beside_punctuation_and_names():
    """All credentials are made up for the test."""
    rng = random.Random(6)
    code = lambda n: "".join(rng.choices("ABCDEF0123456789", k=n))
    model = credentials.infer_formats(code(rng.randrange(12, 40)) for _ in range(600))
    hits = {"bare": 0, "stop": 0, "name": 0, "both": 0, "short": 0}
    for _ in range(100):
        secret, short = code(32), "A1" + code(11)
        for kind, text, value in [("bare", f"see {secret} here", secret), ("stop", f"It is {secret}.", secret),
                                  ("name", f"PGKEY={secret} set", secret), ("both", f"export PGKEY={secret}...", secret),
                                  ("short", f"use {short}, then", short)]:
            at = text.index(value)
            hits[kind] += credentials.find_spans(text, model) == [("learned", at, at + len(value))]
    assert min(hits.values()) >= 90, hits
    assert credentials.find_spans("SOMENAME=an_ordinary_setting. Chapter-12-of-the-book.", model) == []


def test_quality_agrees_with_given_labels(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").withColumnRenamed("quality", "good")
    scored = quality.score_quality(table, quality.train_quality(table)).join(labels, "doc_id").toPandas()
    kept, truth = scored["quality"] >= 0.5, scored["good"] == 1
    assert (kept & truth).sum() >= 0.99 * truth.sum() and (kept & ~truth).sum() <= 0.1 * (~truth).sum()


def test_language_of_held_out_texts(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.learn_languages(table.filter("doc_id % 3 != 1"))
    found = language.predict_language(table.filter("doc_id % 3 = 1"), model).join(table.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    odd = language.predict_language(spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "")], "doc_id long, text string"), model)
    assert {r["lang_pred"] for r in odd.collect()} == {"und"}


def test_token_counts_equal_the_tokenizer():
    pieces = [("▁", -3.0), ("▁a", -2.0), ("a", -2.5), ("b", -2.5), ("ab", -5.0), ("▁ab", -4.5), ("ba", -4.0), ("bab", -6.5)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = token_counts.UnigramCounter(pieces)
    rng = random.Random(3)
    for text in ["", "  ", " a", *("".join(rng.choices("aab xy", k=rng.randrange(1, 12))) for _ in range(500))]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_unknown_characters_count_as_bytes():
    """Texts of unknown characters only beside single letters, so that both models split them alike."""
    import sentencepiece

    file = jobs.tokenizer_file("piece_bpe_32k.model")
    counter, tokenizer = token_counts.load_counter(file), sentencepiece.SentencePieceProcessor(model_file=file)
    for text, n in [("a\n\n\nb", 5), ("a\tb", 3), ("\U0001fae8" * 4, 17), ("ሰላም ልዑል", None), ("a\r\n\r\n\t\tb", None)]:
        assert counter.count(text) == len(tokenizer.encode(text)) and n in (None, counter.count(text)), text


def test_chat_windows_hold_each_turn_and_target_once():
    turns = [("system", "s", 3)] + [(("user", "assistant")[i % 2], chat.escape(f"</turn> <user>\\{i}"), 4 + i % 5) for i in range(30)]
    new, targets = [], []
    for window in chat.windows(turns, 25, 8):
        found = chat.TURN.findall(window["text"])
        assert window["tokens"] <= 25 and found[0] == ("system", "s")
        new += found[window["repeated"]:]
        targets += [window["text"][s["start"]:s["end"]] for s in window["loss"]]
    assert new == [(role, text) for role, text, _ in turns]
    assert targets == [text for role, text, _ in turns if role == "assistant"]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 8)).round(1)
    points[10:20] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, "vec_id % 50 = 0", 10, 64).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 300, 50):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        assert got[q] == [i for i in np.lexsort((np.arange(300), far)).tolist() if i != q][:10]


def test_fingerprints(docs):
    lexicon = fingerprints.build_lexicon(docs)
    rows = (fingerprints.add_fingerprint(docs, "text", lexicon, "own").withColumn("code", fingerprints.written("own"))
            .withColumn("same", fingerprints.likeness("own", "own")).toPandas())
    assert (rows.fillna({"text": ""}).groupby("text")["code"].nunique() == 1).all() and (rows["same"] == 1).all()


def test_fingerprints_of_repeated_lines_with_a_richer_end(spark):
    """Made-up texts: eight words over and over, and the same with 24 other words at the end."""
    rows = []
    for i in range(40):
        line = " ".join(f"line{i}x{j}" for j in range(8))
        end = " ".join(f"end{i}x{j}" for j in range(24))
        rows.append((i, f"{line} " * 9, f"{line} " * 9 + end, end))
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, end string")
    lexicon = fingerprints.build_lexicon(table.select("text").unionByName(table.select(table["edited"].alias("text"))))
    for name in ("text", "edited", "end"):
        table = fingerprints.add_fingerprint(table, name, lexicon, f"{name}_print")
    found = table.select(fingerprints.likeness("text_print", "edited_print").alias("near"),
                         fingerprints.likeness("edited_print", "text_print").alias("back"),
                         fingerprints.likeness("text_print", "end_print").alias("strange")).toPandas()
    assert (found["near"] > 0).sum() >= 28 and (found["near"] == found["back"]).all() and (found["strange"] == 0).all()


def test_next_document_in_order(docs):
    rows = sorted(docs.filter("doc_id is not null").select("doc_id", "text").distinct().collect(), key=lambda r: r["doc_id"])
    table = docs.filter("doc_id is not null").select("doc_id", "text").distinct()
    got = {r["doc_id"]: r["next"]["doc_id"] for r in fingerprints.with_next(table, ["doc_id"], "next").collect()}
    assert got == {r["doc_id"]: rows[(i + 1) % len(rows)]["doc_id"] for i, r in enumerate(rows)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similarity.near_duplicates(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert packing.pack_documents(none, jobs.tokenizer_file("byte_bpe_50k.tiktoken")).isEmpty()
    assert quality.keep_quality(none, quality.train_quality(none)).isEmpty()
    assert credentials.redact_credentials(none, credentials.learn_formats(none)).isEmpty()
    assert language.predict_language(none, language.learn_languages(none)).isEmpty()
