"""Personal data, ranked lexical search and periodic runs against brute-force versions.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from paidlens.llm import lexical_search, periodic_runs, personal_data

DOCS = "doc_id long, text string, `a.b` string, n_words string"


def table(spark, texts, parts=4):
    rows = [(3 * i + 1, t, "kept", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(parts)


def card(rng):
    digits = [4, *(rng.randint(0, 9) for _ in range(14))]
    return "".join(map(str, digits)) + next(d for d in "0123456789" if personal_data.passes_luhn("".join(map(str, digits)) + d))


def phone(rng):
    return f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns as written, without regard to speed."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in match.group().split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield (kind, *match.span())


def test_patterns_find_what_they_say():
    rng = random.Random(1)
    parts = ["1", "45", ".", "@", "a", "-", " ", "+", "(", ")", "%", "b.c", "255", "\n", "é", "4111111111111111", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 20)))
        assert list(map(tuple, personal_data.pattern_spans(text))) == list(plain_spans(text)), text


def test_patterns_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "a@" * 1_000_000, "1." * 1_000_000, "+(" * 1_000_000, "+1" + "(" * 3_000_000):
        assert len(personal_data.pattern_spans(text)) == (250_000 if text.startswith("1.") else 0)


@pytest.fixture(scope="module")
def marked(spark):
    """Texts that hold numbers the patterns cannot tell apart, or that come back without their country code."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices(["some", "plain", "words", "and", "a", "few", "more"], k=n))
    texts, hidden = [], {}
    for i in range(900):
        number, other = phone(rng), card(rng)
        texts.append(rng.choice([
            f"{prose(5)} {number} {prose(4)}", f"{prose(3)} {other} {prose(9)}", f"{prose(2)} ann.{i}@mail.example.com {prose(3)}",
            f"{prose(4)} 10.{i % 250}.3.4 {prose(2)}", f"{prose(3)} version {i % 9}. {prose(3)} in 20{i % 90 + 10}", f"Order {10**15 + 7 * i}9 {prose(3)}",
        ]))
    for i in range(60):
        number, other = phone(rng), card(rng)
        if i % 2:
            text, parts = f"{prose(6)} {number} {other} {prose(5)}", [("phone", number), ("card", other)]
        else:
            text, parts = f"{prose(2)} {number} {prose(50)}, {number[3:]} {prose(4)}", [("phone", number[3:])]
        hidden[len(texts)] = {(kind, text.rindex(part), text.rindex(part) + len(part)) for kind, part in parts}
        texts.append(text)
    texts += [None, "", " ", texts[0], "x" * 100_000]
    got = personal_data.mark_personal_data(table(spark, texts)).collect()
    return texts, hidden, {(r["doc_id"] - 1) // 3: r for r in got}


def test_pattern_spans_stay(marked):
    texts, _, got = marked
    for i, text in enumerate(texts):
        assert [tuple(s)[:3] for s in got[i]["personal_data"] if s["by_pattern"]] == list(plain_spans(text or ""))
        assert (got[i]["text"], got[i]["a.b"], got[i]["n_words"]) == (text, "kept", "old")


def test_field_finds_what_patterns_miss(marked):
    texts, hidden, got = marked
    added = {i: {tuple(s)[:3] for s in row["personal_data"] if not s["by_pattern"]} for i, row in got.items()}
    found = sum(len(added[i] & spans) for i, spans in hidden.items())
    assert found >= 0.9 * sum(map(len, hidden.values()))
    assert sum(bool(added[i]) for i in range(900)) <= 9


def test_labels_agree_across_a_document():
    """A number that could be anything takes the kind of its clear mention, however far away."""
    kinds = len(personal_data.LABELS)
    words = np.zeros((3, kinds))
    words[0, 5], words[1, 0], words[2, 0] = 4, 0.5, 0.5
    link = 2.0 * np.eye(kinds)
    none, skip = np.zeros((0, 2), np.int64), np.array([[0, 1], [0, 2]])
    model = personal_data.EntityModel(words, np.zeros((kinds, kinds)), link)
    assert personal_data.infer(personal_data.Graph(np.eye(3), none, none), model).tolist() == [5, 0, 0]
    assert personal_data.infer(personal_data.Graph(np.eye(3), none, skip), model).tolist() == [5, 5, 5]


def test_message_passing_is_exact_on_trees():
    rng = np.random.default_rng(2)
    kinds, links = len(personal_data.LABELS), np.array([[0, 1], [1, 2]])
    for _ in range(20):
        model = personal_data.EntityModel(rng.normal(size=(4, kinds)), rng.normal(size=(kinds, kinds)), rng.normal(size=(kinds, kinds)))
        graph = personal_data.Graph(np.eye(4), links, np.array([[1, 3]]))
        a, b, c, d = (model.word[i] for i in range(4))
        joint = (
            a[:, None, None, None] + b[:, None, None] + c[:, None] + d
            + model.chain[:, :, None, None] + model.chain[None, :, :, None] + model.skip[None, :, None, :]
        )
        weights = np.exp(joint)
        exact = [weights.sum(axis=tuple({0, 1, 2, 3} - {i})).argmax() for i in range(4)]
        assert personal_data.infer(graph, model, rounds=200).tolist() == exact


def test_ranked_search_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 16)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abÀß9C", k=rng.randint(1, 4))) for _ in range(300)]
    passage = lambda n: rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, weights=range(1, 301), k=n))
    items = [passage(rng.randint(1, 25)) for _ in range(40)] + [None, "", "unheard"]
    texts = [f"{passage(rng.randint(1, 60))}. {rng.choice(items[:40])}" for _ in range(500)]
    texts += [None, "", "?!", *texts[:30], *[texts[5]] * 40, passage(30_000)]
    docs, queries = table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = {c: c + 32 for c in range(65, 91)}
    split = lambda text: term.findall((text or "").translate(lower))
    bags = {3 * i + 1: Counter(split(t)) for i, t in enumerate(texts) if split(t)}
    count, total, held = len(bags), sum(b.total() for b in bags.values()), Counter(t for b in bags.values() for t in b)
    expected = set()
    for item, text in enumerate(items):
        scores = []
        for doc, bag in bags.items():
            length = 100 - 90 + 90 * bag.total() * count // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * length))
                for t in set(split(text)) if t in bag
            ), doc))
        expected |= {(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:10]) if score}
    assert set(map(tuple, lexical_search.ranked_documents(docs, queries).collect())) == expected
    monkeypatch.setattr(lexical_search, "query_blocks", lambda *a, whole=lexical_search.query_blocks: whole(*a, limit=100))
    assert set(map(tuple, lexical_search.ranked_documents(docs, queries).collect())) == expected


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and s + n >= start + length and period % p == 0 for s, n, p in found)
            if length >= max(24, 3 * period) and not inside:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_trying_every_period(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 4)):
            unit = rng.choices("abc", k=rng.randint(1, 12))
            words += (20 * unit)[: rng.randint(1, 70)] if rng.random() < 0.7 else rng.choices("ab", k=rng.randint(0, 40))
        texts.append(" ".join(words))
    texts += [None, "", " \n", "é " * 200_000, "one two", texts[0]]
    for row in periodic_runs.collapse_periodic_runs(table(spark, texts)).collect():
        text = texts[(row["doc_id"] - 1) // 3]
        words = (text or "").split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, 200_000, 1)]
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["text"] == (None if text is None else " ".join(w for at, w in enumerate(words) if at not in gone))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row["strongest_run"] and tuple(row["strongest_run"])) == best and row["a.b"] == "kept"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    results = [
        personal_data.mark_personal_data(docs), periodic_runs.collapse_periodic_runs(docs),
        lexical_search.ranked_documents(docs, items), lexical_search.ranked_documents(one, items.limit(0)),
    ]
    assert [r.count() for r in results] == [0] * 4
    assert personal_data.mark_personal_data(one).first()["personal_data"] == []
