"""Spans of personal data against plain patterns, and texts that would take quadratic time. All data is made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from strata.llm import private_data

PIECES = ["a@b.co", "x_y", "@", ".", "..", "+1", "+", "(555) ", "555-1234", "4111111111111111", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1",
          "-", " ", "  ", ",", "é", "٣", "(at)", " [at] ", "mail", "\n", "0", "00000000000", "7", "a.b-c@d-e.f.g"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(match):
        return [int(c) for c in re.findall("[0-9]", match.group())]

    def is_card(match):
        numbers = digits(match)[::-1]
        doubled = [n if i % 2 == 0 else 2 * n - 9 * (n > 4) for i, n in enumerate(numbers)]
        return 12 <= len(numbers) <= 19 and sum(doubled) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             (r"[0-9]([\x20-]?[0-9])+", is_card),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    spans = [(m.start(), kind, m.end()) for kind, (pattern, passes) in enumerate(rules) for m in re.finditer(pattern, text) if passes(m)]
    return [(kind, start, end) for start, kind, end in sorted(spans)]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(20))) for _ in range(n)]


def test_strict_spans_equal_plain_patterns():
    for text in odd_texts(20_000):
        assert private_data.strict_spans(text) == plain_spans(text)


def test_address_candidates_equal_one_pattern():
    run = r"[^\s@,;:<>()\[\]\"']+"
    pattern = re.compile(rf"{run}(?:@|\x20?[\[(]at[\])]\x20?){run}")
    for text in odd_texts(20_000):
        assert list(private_data.joined_runs(text, private_data.AT, private_data.NAME, private_data.NAME)) == [
            m.span() for m in pattern.finditer(text)]


def test_counts_and_checksums_equal_plain_patterns(spark):
    texts = [*odd_texts(300), None, ""]
    rows = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        written = ",".join(f"{private_data.KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in range(4)]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert not written or set(written.split(",")) <= set(r.spans.split(","))


def test_long_texts_take_linear_time():
    """Quadratic work would take very long here."""
    everything = private_data.Judge([np.array([[-1, 1.0, 0, 0]])], [1.0], (0.0,) * 4)  # accepts every candidate
    many = " ".join(f"u{i}@mail.example 555-{i % 9000 + 1000} (200) 555-{i % 9000 + 1000}" for i in range(20_000))
    for text in ("1" * 1_000_000, "a" * 1_000_000 + " @ a@b", "1." * 5_000 + "@", many):
        private_data.examples(text)
        spans = private_data.all_spans(text, private_data.strict_spans(text), everything)
        assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:])) or text.startswith("1.")
    assert len(spans) >= 40_000


def test_trees_learn_from_every_example(spark, monkeypatch):
    texts = [f"call +1 (555) 555-{i:04} or mail u{i}@mail.example, part 555 {i} 1234567" for i in range(300)]
    learned = []

    class Trees(private_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.select("label").count())
            return super().fit(rows)

    monkeypatch.setattr(private_data, "GBTClassifier", Trees)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    few, many = (private_data.learn_judge(docs, sample=n) for n in (16, 20_000))
    assert few and many and learned[0] == learned[1] > 16


def test_every_example_is_learned_from_and_sets_the_thresholds(spark, monkeypatch):
    texts = [f"call +1 (555) 555-{i:04} or mail u{i}@mail.example, part 555 {i} 1234567" for i in range(300)]
    learned, judged, thresholds = [], [], private_data._thresholds

    class Trees(private_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.where("weight > 0").count())
            return super().fit(rows)

    def counted(parts, precision):
        judged.extend(rows.count() for rows, _ in parts)
        return thresholds(parts, precision)

    monkeypatch.setattr(private_data, "GBTClassifier", Trees)
    monkeypatch.setattr(private_data, "_thresholds", counted)
    judge = private_data.learn_judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert learned[0] == sum(judged) > 0
    assert learned[1:] == [learned[0] - n for n in judged]  # no trees judge what they learned from
    assert min(judge.thresholds) < np.inf
