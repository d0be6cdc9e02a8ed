"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find the plain cases. They miss spans that run into their
neighbours, such as a card number right after a phone number. So generous
generators propose overlapping candidates, and boosted trees judge each by its
format and surroundings. The trees learn from the spans that the strict
patterns confirm in these very documents, and from the same spans rewritten in
ways that the patterns miss: phone numbers without country code, e-mail
addresses with a spelled-out at sign. A threshold per kind decides which are
taken. It is set on all candidates, each judged by trees that did not learn
from it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import discard, stored

KINDS = ("email", "ip", "card", "phone")
WEIGHT = 20_000  # of all examples together in the trees
FOLDS = 2  # parts of the examples, each judged by trees that learned from the others
TREES = 10
DEPTH = 4
PRECISION = 0.95

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
SIGN = re.compile("@")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs are never tried again from their middle, so that a long one takes linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# Candidates: runs of digit groups, and whatever surrounds an at sign.
NUMBERS = re.compile(r"[0-9]+(?:[\x20().-]{1,3}[0-9]+)*")
GROUP = re.compile("[0-9]+")
NAME = re.compile(r"[^\s@,;:<>()\[\]\"']+")
AT = re.compile(r"@|\x20?[\[(]at[\])]\x20?")
COUNTRY = re.compile(r"\+[0-9]+[\x20.-]*")
CONTEXT = 40  # characters around a rewritten span; more than features look at
HINTS = (re.compile(r"(?i)mail|contact|write"), re.compile(r"(?i)\bip\b|address|host|server"),
         re.compile(r"(?i)card|visa|credit|pay"), re.compile(r"(?i)phone|tel|call|fax|mobile"))

Span = tuple[int, int, int]  # kind, start, end


class Judge(NamedTuple):
    """Boosted trees as arrays, and the lowest accepted score of each kind."""

    trees: list[np.ndarray]  # rows: feature (-1: leaf), threshold or value, left, right
    weights: list[float]
    thresholds: tuple[float, ...]

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for tree, weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), int)
            while (inner := tree[at, 0] >= 0).any():
                goes_left = features[np.arange(len(at)), tree[at, 0].astype(int)] <= tree[at, 1]
                at = np.where(inner, np.where(goes_left, tree[at, 2], tree[at, 3]).astype(int), at)
            total += weight * tree[at, 1]
        return total


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def joined_runs(text: str, mark: re.Pattern, before: re.Pattern, after: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost spans, without overlap, of a run ``before`` a mark, the mark and a run ``after`` it.

    ``before`` must match single characters, none of them part of a mark. Looking back from each mark takes time
    linear in the text, where a search for the whole pattern would try every character of a long run as its start.
    """
    floor = 0
    for found in mark.finditer(text):
        first = before.match(text[floor:found.start()][::-1])
        second = after.match(text, found.end())
        floor = found.end()
        if first and second:
            floor = second.end()
            yield found.start() - first.end(), floor


def strict_matches(text: str) -> list[tuple[Span, bool]]:
    """Leftmost matches of the strict patterns, without overlap per kind, and whether each passes its check."""
    found = [((0, *span), True) for span in joined_runs(text, SIGN, LOCAL, DOMAIN)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [part.lstrip("0") for part in m.group().split(".")]
            found.append(((1, *m.span()), all(len(part) < 4 and int(part or 0) <= 255 for part in parts)))
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            found.append(((2, *m.span()), 12 <= len(digits) <= 19 and luhn(digits)))
        if "+" in text:
            found += [((3, *m.span()), 9 <= len(DIGIT.findall(m.group())) <= 15) for m in PHONE.finditer(text)]
    return found


def strict_spans(text: str) -> list[Span]:
    """The strict matches that pass their checks, by start and kind. A match that fails is dropped, not tried again."""
    return sorted((span for span, passed in strict_matches(text) if passed), key=lambda s: (s[1], s[0]))


def candidates(text: str) -> list[Span]:
    """Overlapping spans that might be personal data."""
    found = []
    if "@" in text or "at)" in text or "at]" in text:
        found = [(0, start, start + len(text[start:end].rstrip(".!?-"))) for start, end in joined_runs(text, AT, NAME, NAME)]
    if not DIGIT.search(text):
        return found
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            if text[start - 1:start].isalpha():  # part of a word or key
                continue
            n = 0
            opened = start - (text[start - 1:start] == "(")
            opened -= text[opened - 1:opened] == "+"
            for j in range(i, len(groups)):
                end = groups[j][1]
                n += end - groups[j][0]
                if n > 19:
                    break
                if text[end:end + 1].isalpha():
                    continue
                if j == i + 3 and text.count(".", start, end) == 3 and end - start == n + 3:
                    found.append((1, start, end))
                if n >= 12:
                    found.append((2, start, end))
                if 7 <= n <= 15:
                    found.append((3, opened, end))
    return found


class Covered:
    """The characters of a text that some spans cover."""

    def __init__(self, text: str, spans: Iterable[Span]):
        self.marks = bytearray(len(text))
        for _, start, end in spans:
            self.add(start, end)

    def add(self, start: int, end: int) -> None:
        self.marks[start:end] = b"\1" * (end - start)

    def touches(self, start: int, end: int) -> bool:
        return self.marks.find(1, start, end) >= 0


def _inside_longer(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether a longer one of some ordered spans without overlap holds all from ``start`` to ``end``."""
    at = bisect_right(spans, start, key=lambda s: s[0]) - 1
    return at >= 0 and end <= spans[at][1] and spans[at][1] - spans[at][0] > end - start


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 1):start], text[end:end + 2]
    groups = GROUP.findall(inside) or [""]
    digits = "".join(groups)
    return [
        kind, end - start, len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)),
        float(digits[:1] or 0), luhn(digits) if 12 <= len(digits) <= 19 else 0, inside[:1] == "+", "(" in inside,
        inside.count("."), inside.count("-"), inside.count(" "), all(int(g or 0) < 256 for g in groups if len(g) < 19),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in ("+", ".", "-", "@", "="), after[:1] in ("-", "@"),
        after[:1] == "." and after[1:].isalnum(),
        len(inside.rpartition(".")[2]) if kind == 0 else 0, inside.count("@"), not inside.isascii(),
        bool(HINTS[kind].search(text, max(0, start - 30), start)),
        kind == 3 and text[max(0, start - 4):start].rstrip(" ().-")[-1:].isdigit()]  # the rest of a longer number


def rewritten(text: str, span: Span) -> list[tuple[str, Span]]:
    """A confirmed span with some text around it, in forms that the strict patterns miss.

    A phone number loses its plus sign or its country code, unless only a bare
    run of digits would be left, which could be any number.
    """
    kind, start, end = span
    inside, forms = text[start:end], []
    if kind == 0:
        forms = [inside.replace("@", at) for at in ("(at)", " [at] ")]
    elif kind == 3:
        forms = [form for form in (inside[1:], COUNTRY.sub("", inside, count=1))
                 if len(GROUP.findall(form)) > 1 and len(DIGIT.findall(form)) >= 7]
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return [(before + form + after, (kind, len(before), len(before) + len(form))) for form in forms]


def examples(text: str) -> list[tuple[float, Span, str, list[float]]]:
    """What the trees can learn from a text: label, span, number format and features of its candidates.

    A candidate is true if the strict patterns confirm the same span. One that
    is part of a longer strict match that failed its check is left out: the
    failure may be its neighbour's fault. So is an unconfirmed address with a
    spelled-out at sign. Phone numbers have their format where it may decide
    whether they are left out, too: with the digits as zeros.
    """
    found = candidates(text)
    matches = strict_matches(text) if found else []
    true = {span for span, passed in matches if passed}
    failed = [[(s, e) for (kind, s, e), passed in matches if kind == k and not passed] for k in range(len(KINDS))]
    confirmed = Covered(text, true)
    rows = []
    for span in found:
        kind, start, end = span
        inside, shape = text[start:end], ""
        if span not in true:
            if any(_inside_longer(start, end, spans) for spans in failed):
                continue
            if kind == 0 and "@" not in inside and EMAIL.fullmatch(AT.sub("@", inside)):
                continue
            if kind == 3 and inside[:1] != "+" and not confirmed.touches(start, end):
                shape = DIGIT.sub("0", inside)
        rows.append((float(span in true), span, shape, features(text, span)))
    for span in sorted(true):
        for i, (changed, own) in enumerate(rewritten(text, span)):
            for other in candidates(changed):
                if other == own or other[0] == own[0] and other[1] < own[2] and own[1] < other[2]:
                    shape = DIGIT.sub("0", changed[own[1]:own[2]]) if other == own and own[0] == 3 else ""
                    # Places before the text keep rewritten spans apart from those in it.
                    place = (other[0], -1 - i - 2 * span[1], other[2] - other[1])
                    rows.append((float(other == own), place, shape, features(changed, other)))
    return rows


def learn_judge(docs: DataFrame, sample: int = WEIGHT, trees: int = TREES, depth: int = DEPTH,
                precision: float = PRECISION) -> Judge | None:
    """Fit the trees on all :func:`examples` in all documents, and set the thresholds on all of them, too.

    No example is left out of either. Those of each of :data:`FOLDS` parts are
    scored by trees fitted on the other parts, so that the thresholds show how
    well trees do on what they have not seen. In the trees, the true and the
    false examples of each kind weigh at most an equal share of ``sample``
    together, so that no frequent number or format crowds out others; in the
    thresholds each weighs the same. Equal examples of a part are counted first
    and learned from as one row.
    Unconfirmed numbers in the format of a rewritten phone number may be phone
    numbers and are not learned from. Without both true and false examples there
    is nothing to learn (None).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(docs.select(F.xxhash64("doc_id", text).alias("doc"), text.alias("text")).mapInArrow(
        _labelled, "doc long, kind int, start long, end long, label double, shape string, features array<double>"),
        "candidates", compression="zstd")
    phones = found.where("label = 1 and shape != ''").select("shape", F.lit(0.0).alias("label")).distinct()
    part = F.pmod(F.xxhash64("doc", "kind", "start", "end"), F.lit(FOLDS)).alias("part")
    counted = stored(found.join(phones, ["shape", "label"], "left_anti").groupBy("kind", "label", "features", part).agg(
        F.count("*").cast("double").alias("times")), "examples")
    discard(found)
    sums = counted.groupBy("part", "kind", "label").agg(F.sum("times").alias("total")).collect()  # two rows for each part and kind at most
    totals = Counter()
    for r in sums:
        totals[r["kind"], r["label"]] += r["total"]
    judge = None
    if len({label for _, label in totals}) == 2:
        share = sample / (2 * len(KINDS))
        weight = F.lit(0.0)
        for (kind, label), total in sorted(totals.items()):
            weight = F.when((F.col("kind") == kind) & (F.col("label") == label), F.col("times") * min(1.0, share / total)).otherwise(weight)

        def fitted(learned: Column) -> Judge:
            rows = counted.select("label", array_to_vector("features").alias("features"), F.when(learned, weight).otherwise(0.0).alias("weight"))
            model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight").fit(rows)
            return Judge([_nodes(tree) for tree in model.trees], list(model.treeWeights), ())

        judge = fitted(F.lit(True))
        # Trees need both true and false examples: a part that holds all of either can't be judged by the others.
        judged = [(counted.where(F.col("part") == i), fitted(F.col("part") != i)) for i in range(FOLDS)
                  if len({r["label"] for r in sums if r["part"] != i}) == 2]
        judge = judge._replace(thresholds=_thresholds(judged, precision))
    discard(counted)
    return judge


def _thresholds(judged: list[tuple[DataFrame, Judge]], precision: float) -> tuple[float, ...]:
    """The lowest score of each kind down to which the share of true examples is at least ``precision``.

    ``judged`` holds examples with the trees that score them.
    """
    if not judged:
        return (np.inf,) * len(KINDS)
    scored = [rows.select("kind", "label", "times", "features").mapInArrow(
        partial(_scored, judge=judge), "kind int, score double, label double, times double") for rows, judge in judged]
    scores = reduce(DataFrame.unionByName, scored).groupBy("kind", "score").agg(
        F.sum("times").alias("all"), F.sum(F.col("times") * F.col("label")).alias("true"))
    # Trees give few different scores, so a kind's fit in one window.
    down = W.partitionBy("kind").orderBy(F.desc("score")).rangeBetween(W.unboundedPreceding, W.currentRow)
    lowest = {r["kind"]: r["score"] for r in scores.withColumn("right", F.sum("true").over(down) / F.sum("all").over(down)).where(
        F.col("right") >= precision).groupBy("kind").agg(F.min("score").alias("score")).collect()}
    return tuple(max(lowest.get(kind, np.inf), 0.0) for kind in range(len(KINDS)))  # a score of 0 is a chance of one half


def all_spans(text: str, base: list[Span], judge: Judge | None) -> list[Span]:
    """The strict spans, and the accepted candidates that overlap neither them nor a better candidate."""
    taken, proposed = list(base), candidates(text) if judge else []
    if proposed:
        covered = Covered(text, base)
        proposed = [c for c in proposed if not covered.touches(c[1], c[2])]
    if proposed:
        scores = judge.scores(np.array([features(text, c) for c in proposed], float))
        for score, (kind, start, end) in sorted(zip(scores, proposed), key=lambda x: (-x[0], x[1][1] - x[1][2], x[1])):
            if score >= judge.thresholds[kind] and not covered.touches(start, end):
                taken.append((kind, start, end))
                covered.add(start, end)
    return sorted(taken, key=lambda s: (s[1], s[0]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strict spans per kind, their checksum, and all ``spans``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null
    text is empty. Spans are written ``kind:start:end`` in code points, the end
    exclusive, by start and then in the order of :data:`KINDS`, joined by
    commas. ``base_sha256`` is the SHA-256 of the strict ones written so.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(learn_judge(rows))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(lambda batches: _describe(batches, shared.value),
                           f"doc_id long, {counts}, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets, in the columns of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Null texts stay null. ``n_chars``, if there, is the new text's length.
    Repeated rows are redacted alike, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_judge(docs))
    # Plain names for the Python step, which can't take column names with dots.
    plain = docs.toDF(*[c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)])
    redacted = plain.mapInArrow(lambda batches: _redact(batches, shared.value), plain.schema).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def private_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data in the whole ``documents`` table."""
    return find_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _nodes(tree) -> np.ndarray:
    """A fitted tree's nodes as rows."""
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([-1, node.prediction(), 0, 0])
        if node.subtreeDepth():
            rows[at][:2] = [node.split().featureIndex(), node.split().threshold()]
            rows[at][2:] = [add(node.leftChild()), add(node.rightChild())]
        return at

    add(tree._call_java("rootNode"))
    return np.array(rows, float)


def _labelled(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        rows = [(doc, *span, label, shape, [float(x) for x in found])
                for doc, text in zip(batch["doc"].to_pylist(), map(pa.StringScalar.as_py, batch["text"]))
                for label, span, shape, found in examples(text)]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.string(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * len(types), types)],
                                         ["doc", "kind", "start", "end", "label", "shape", "features"])


def _scored(batches: Iterator[pa.RecordBatch], judge: Judge):
    for batch in batches:
        if batch.num_rows:
            table = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch["kind"], pa.array(judge.scores(table)), batch["label"], batch["times"]],
                                             ["kind", "score", "label", "times"])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _describe(batches: Iterator[pa.RecordBatch], judge: Judge | None):
    for batch in batches:
        rows = []
        for text in map(pa.StringScalar.as_py, batch["text"]):
            base = strict_spans(text)
            rows.append((*(sum(s[0] == k for s in base) for k in range(len(KINDS))),
                         hashlib.sha256(_written(base).encode()).hexdigest(), _written(all_spans(text, base, judge))))
        columns = list(zip(*rows)) or [()] * (len(KINDS) + 2)
        types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)],
                                         ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def _redact(batches: Iterator[pa.RecordBatch], judge: Judge | None):
    for batch in batches:
        texts = []
        for text in batch["text"].to_pylist():
            if text:
                parts, at = [], 0
                for kind, start, end in all_spans(text, strict_spans(text), judge):
                    if start >= at:
                        parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
