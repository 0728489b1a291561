"""The rule cascade against plain counts. All texts are made up for the tests."""

import random
import re

import pytest

from tessera.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    pick = lambda n: " ".join(rng.choices("the river runs past a löwe und große stone houses #1 50% ".split(), k=n))
    rows = [(i, pick(rng.choice([3, 4, 5, 60, 90])) + rng.choice(["", "\n", " \n \n", "\r\nthe end\nthe end\n \n"]), -1) for i in range(40)]
    rows += [(50, None, 0), (51, "", 0), (52, " \t\n\v\f\r", 0), (53, "a b a b a b a", 0), (54, "🙂 é\x1c x", 0),
             (55, "word " * 200000, 0), (0, rows[0][1], 0), (None, "no id", 0)]
    rows += [(i, " ".join(f"word{j}{i}" for j in range(80)), 0) for i in range(60, 70)]
    rows += [(i, " ".join(f"WORD{j}{i}" for j in range(80)), 0) for i in range(70, 75)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(3)  # kept: a clashing name


def test_measures_and_verdicts_equal_plain_counts(docs):
    texts = docs.filter("length(text) < 100000 or text is null").collect()
    got = rules.judge_texts(docs, rules.RULES, REPORT).collect()
    short = sorted((str(r["doc_id"]), *(r[c] for c in REPORT)) for r in got if r["doc_id"] != 55)
    assert short == sorted((str(r["doc_id"]), *plain(r["text"])) for r in texts)
    long = next(r for r in got if r["doc_id"] == 55)
    assert (long["n_words"], long["n_repeat_words"]) == (200000, 200000)
    failed = {r["doc_id"] for r in rules.judge_texts(docs, (rules.TOO_SHORT, rules.REPEATED), REPORT).filter("not kept").collect()}
    assert failed == {r["doc_id"] for r in rules.judge_texts(docs, rules.RULES, REPORT).filter(rules.base_failed()).collect()}
    assert {r["doc_id"] for r in got if r["kept"]} >= set(range(60, 70))
    assert not {r["doc_id"] for r in got if r["kept"]} & {50, 51, 52, 53, 55, *range(70, 75)}


def test_order_changes_the_work_but_no_verdict(docs):
    verdicts = lambda order: sorted((str(r["doc_id"]), r["kept"]) for r in rules.judge_texts(docs, order).collect())
    order = rules.order_rules(docs)
    assert sorted(r.name for r in order) == sorted(r.name for r in rules.RULES)
    assert verdicts(order) == verdicts(rules.RULES) == verdicts(rules.RULES[::-1])
    kept = rules.keep_passing(docs, order)
    assert kept.columns == docs.columns and kept.count() == sum(k for _, k in verdicts(order))


def test_the_rule_that_rejects_most_per_second_comes_first(docs):
    def slow(m):
        return sum(range(200000)) < 0

    trial = (rules.Rule("slow", slow), rules.Rule("never", lambda m: False), rules.Rule("half", lambda m: len(m.text) % 2 == 0))
    assert [r.name for r in rules.order_rules(docs, trial)] == ["half", "never", "slow"]


def test_no_documents(docs):
    none = docs.filter("false")
    assert rules.order_rules(none) == rules.RULES
    assert rules.judge_texts(none, rules.RULES, REPORT).columns == ["doc_id", *REPORT, "kept"]
    assert rules.judge_texts(none, rules.RULES).count() == rules.keep_passing(none, rules.RULES).count() == 0
