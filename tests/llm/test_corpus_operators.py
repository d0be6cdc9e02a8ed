"""Corpus operators against brute force and exact round trips, on small rows with odd cases."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (mixing, near_duplicates, packing, private_data, quality, repeats, shards, token_counts,
                        token_tables)
from strata.llm.storage import discard, new_folder, stored
from strata.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, number long, size string, node long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests: near copies, shared passages, odd characters, empty, null and very long ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 7)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    texts: list[str | None] = [prose(rng.randrange(1, 160)) for _ in range(25)]
    original = prose(120).split(" ")
    for changed in range(8):
        copy = list(original)
        for _ in range(changed):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    passage = prose(60)
    texts += [f"{prose(30)} {passage} {prose(20)}" for _ in range(4)]
    return texts + [texts[3], texts[3], "", None, " \n\t ", "one", "A b c d", "a b C d", prose(4000), "x" * 3000, "ab " * 900]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, [None, "a", "b", "c"][i % 4], len(t or ""), 1, 2, "clash", 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def encoded(name: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 256, keep_ids=True).collect()
    pieces, used = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        used[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
    for doc, text in texts.items():
        own = sorted(pieces[doc], key=lambda r: r.piece)
        ids = encoded("byte_bpe_50k.json", text, 0)
        assert [i for r in own for i in r.token_ids] == ids.tolist()
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 256 for r in own[1:]) and (len(own) == 1) == (len(ids) <= 256)
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 256
    assert len(used) <= best_fit_one_by_one([r.length for r in rows], 256)


def best_fit_one_by_one(sizes: list[int], capacity: int) -> int:
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, f in enumerate(free) if f >= size]
        at = min(fitting, key=free.__getitem__) if fitting else len(free)
        free[at:at + 1] = [(free[at] if fitting else capacity) - size]
    return len(free)


def test_plan_is_as_good_as_best_fit_of_single_pieces():
    rng = random.Random(1)
    for _ in range(40):
        capacity, sizes = 30, [rng.randrange(1, 31) for _ in range(rng.randrange(1, 60))]
        counts = {s: sizes.count(s) for s in set(sizes)}
        left = dict(counts)
        groups = [*packing.fix_dominant_sets(left, capacity), *packing.best_fit(left, capacity)]
        placed = defaultdict(int)
        for n, content in groups:
            assert sum(s * k for s, k in content) <= capacity
            for s, k in content:
                placed[s] += n * k
        assert placed == counts and sum(n for n, _ in groups) <= best_fit_one_by_one(sizes, capacity)


def test_token_tables_round_trip(spark, docs, texts):
    path = new_folder(spark, "test-tokens")
    token_tables.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"))
    table = token_tables.read_tokens(spark, path)
    start, sums = 0, {r.doc_id: r for r in token_tables.token_checksums(table).collect()}
    for r in table.orderBy("doc_id").collect():
        ids = encoded("word_bpe_49k.json", texts[r.doc_id], 2)
        assert (r.tokens, r.start, r.n_tokens) == (ids.tolist(), start, len(ids))
        assert sums[r.doc_id].ids_crc32 == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert {r.doc_id for r in token_tables.read_tokens(spark, path, 5, 8).collect()} == {5, 6, 7, 8}
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table whose size says that it must be shuffled
    try:
        assert "SortMergeJoin" not in token_tables.read_tokens(spark, path)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_token_counts_across_block_boundaries(docs, texts):
    blocks = token_counts.flat_blocks(docs, tokenizer_file("byte_bpe_50k.json"), block_ids=100)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(blocks, names="doc_ids").collect()}
    assert found == {i: len(encoded("byte_bpe_50k.json", t, 0)) - 1 for i, t in texts.items()}


def test_shards_grow_only_into_the_new_one(docs, texts):
    layout = shards.even_layout(16)
    rows = shards.shard_documents(docs, layout, shards.grown_layout(layout, 16), buckets=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        data = (texts[r.doc_id] or "").encode()
        assert r.grown_shard in (r.shard, 16) and (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    totals = defaultdict(int)
    for i, n in sizes.items():
        totals[[None, "a", "b", "c"][i % 4]] += n
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * totals[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and level * w > 2 * totals[s]}
        if not above:
            break
        capped |= above
    taken = defaultdict(int)
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size) and r.source_size == totals[r.source]
        assert r.target == pytest.approx(2 * totals[r.source] if r.source in capped else level * weights[r.source])
        taken[r.source] += r.taken
    # Documents are taken whole: what is missing is less than any document that is still left out.
    missed = {r.source: r.target - taken[r.source] for r in rows}
    assert all(miss > -1 for miss in missed.values())
    assert not [r for r in rows if 0 < r.size <= missed[r.source] and r.copies == 0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_quality_rules_keep_copies_and_cut_boilerplate(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12))
    notice = "all rights reserved by the made up company of this test"
    rows = [(i, "\n".join([notice, *[line() for _ in range(8)]]), "h") for i in range(15)]
    rows += [(20 + i, rows[0][1].replace(notice, "x"), "h") for i in range(12)]  # copies are no boilerplate
    rows += [(40, "\n".join([notice] * 3 + ["x y z"] * 12), "h"), (41, "\n".join([notice] * 30), None), (42, None, "h"), (43, "", None)]
    verdicts = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(verdicts[i].kept and verdicts[i].removed_lines == [0] for i in range(15))
    assert all(verdicts[i].kept and not verdicts[i].removed_lines for i in range(20, 32))
    assert not any(verdicts[i].kept for i in (40, 41, 42, 43)) and verdicts[42].n_words == 0
    cleaned = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert all(notice not in r.text for r in cleaned.collect()) and cleaned.count() == 27


def test_boilerplate_is_found_however_much_of_a_page_it_fills(spark):
    """All pages are made up for this test."""
    rng = random.Random(7)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(20))
    block, notice, article = [line() for _ in range(9)], line(), [line() for _ in range(20)]
    rows = [(i, "\n".join([*block, line()]), "mostly boilerplate") for i in range(30)]
    rows += [(100 + i, "\n".join([notice, *[line() for _ in range(8)], notice]), "header and footer") for i in range(30)]
    for i in range(30):  # near copies: one word of the article differs
        words = article[i % 20].split()
        words[i % 7] = f"changed{'abcdefghijklmnopqrstuvwxyzABCD'[i]}"
        rows.append((200 + i, "\n".join([*article[:i % 20], " ".join(words), *article[i % 20 + 1:]]), "near copies"))
    verdicts = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(sorted(verdicts[i].removed_lines) == list(range(9)) and not verdicts[i].kept for i in range(30))
    assert all(sorted(verdicts[i].removed_lines) == [0, 9] and verdicts[i].kept for i in range(100, 130))
    assert all(not verdicts[i].removed_lines and verdicts[i].kept for i in range(200, 230))


def test_quality_counts_match_brute_force(docs, texts):
    for r in quality.judge_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 1000 else set(windows)
        if len(windows) < 1000:
            assert r.n_repeat_words == len({i + j for i, w in enumerate(windows) if w in twice for j in range(3)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))


def test_near_duplicates_match_all_pairs(docs, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates.keep_first_copies(docs).count() == len(set(root.values()))


def test_corpus_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    rng = random.Random(11)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    rows = []
    for i in range(40):  # 86 of 106 shingles in common
        shared = words(90)
        rows += [(i, " ".join(shared + words(10))), (100 + i, " ".join(shared + words(10)))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id for r in kept} == set(range(40))


def test_repeats_match_brute_force(docs, texts):
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, text in data.items():
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for r in repeats.remove_repeats(docs, keep_texts=True).collect():
        text, gone = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < r.doc_id:
                gone[at:at + 50] = b"1" * 50
        assert bytes(r.kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(map(bool, gone)), len([x for x in bytes(gone).split(b"\0") if x]))


def test_private_data_next_to_each_other(spark):
    """All addresses and numbers are made up for this test."""
    rng = random.Random(4)

    def card() -> str:
        head = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        return next(head + d for d in "0123456789" if private_data.luhn(head + d))

    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [f"some words {x()} more words {rng.randrange(10**15, 10**16)} end" for _ in range(150) for x in (card, phone)]
    rows += [f"write to u{i}.x@mail{i}.example.com or 10.0.{i % 250}.7 now" for i in range(100)]
    joined = f"call {phone()} {card()} now"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, joined, "", None, "9" * 6000])], "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    assert found[len(rows)].n_card == found[len(rows)].n_phone == 0
    assert found[len(rows)].spans == "phone:5:22,card:23:39"
    assert found[len(rows) + 1].spans == found[len(rows) + 2].spans == ""
    redacted = {r.doc_id: r.text for r in private_data.redact_documents(docs).collect()}
    assert redacted[len(rows)] == "call <PHONE> <CARD> now" and redacted[len(rows) + 2] is None


def test_private_data_in_other_forms(spark):
    """All addresses and numbers are made up for this test."""
    rng = random.Random(8)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [f"some words +1 {phone()} more words from 19{i % 90 + 10}-04-{i % 18 + 10} on" for i in range(200)]
    rows += [f"some words u{i}.x@mail{i}.example.com more words" for i in range(200)]
    rows += [f"some words {phone()} more words" for _ in range(100)] + [f"some words v{i}.y(at)mail{i}.example.com more words" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in private_data.redact_documents(docs).collect()}
    assert all(redacted[i] == re.sub(r"\+.*\d{4} more", "<PHONE> more", rows[i]) for i in range(200))
    assert {redacted[i] for i in range(400, 500)} == {"some words <PHONE> more words"}
    assert {redacted[i] for i in range(200, 400)} | {redacted[i] for i in range(500, 600)} == {"some words <EMAIL> more words"}


def test_frequent_number_does_not_crowd_out_others(spark):
    """All numbers are made up for this test."""
    rng = random.Random(9)
    rows = ["some words 10.20.30.40 more words"] * 3000
    rows += [f"some words +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} more words" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    judge = private_data.learn_judge(docs, sample=400)
    assert judge is not None and np.isfinite(judge.thresholds[1]) and np.isfinite(judge.thresholds[3])


def test_only_own_tables_are_discarded(spark, scratch):
    given = os.path.join(scratch, "given-table")
    spark.range(3).write.parquet(given)
    own = stored(spark.range(3), "own")
    folder = own.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    discard(own, spark.read.parquet(given))
    assert not os.path.exists(folder) and spark.read.parquet(given).count() == 3
