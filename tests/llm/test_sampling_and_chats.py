"""Resampling, chat windows and turn repair against direct computations.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm import chat_windows, resampling, turn_repair

WORDS = "market price über order limit 价格 stop quote trade open3 close the of and".split()


def prose(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", ".\n", "-", "  "]) for _ in range(n)).title()


def resampled(docs, target, max_words, buckets, percent, min_words, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
    rows, able = {}, []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("max_words", [1, 3])
def test_resampling_equals_a_direct_computation(spark, max_words):
    rng = random.Random(max_words)
    docs = [(i, prose(rng, rng.randint(0, 60))) for i in range(300)] + [(300, None), (301, ""), (302, "... !"), (303, prose(rng, 20_000))]
    target = [prose(rng, 30) for _ in range(5)] + [None]
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")),
                                spark.createDataFrame([(t,) for t in target], "text string"),
                                max_words=max_words, buckets=50, percent=30, min_words=10)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == resampled(
        docs, target, max_words, 50, 30, 10, 2024)


def test_features_of_a_later_piece_of_a_batch():
    texts = ["Filler that shifts the rest", "A b-C d", "É", "E f g"]
    n_words, [(buckets, text)] = resampling.feature_buckets(pa.array(texts).slice(1), 1, 10_000)
    assert n_words.tolist() == [4, 1, 3]
    assert text.tolist() == [0, 0, 0, 0, 1, 2, 2, 2]
    assert buckets.tolist() == [zlib.crc32(w.encode()) % 10_000 for w in "a b c d É e f g".split()]


def test_resampling_of_odd_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resample(none, docs).count() == 0
    found = resampling.resample(docs, none, percent=100, min_words=0)
    assert sorted(r["rank"] for r in found.collect()) == [1, 2, 3]


def cheapest(turns):
    """Uniform-cost search over whole edit strings: least cost, then least in ASCII order."""
    queue, done = [(0, "", 0, "")], set()  # cost, edits, place, last role
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, wanted))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last))
            if fault != "x":
                extra = 5 * (fault == "t")
                if role == wanted or role == "s" and last == "":
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role))
                if role != wanted:
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, wanted))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("uuaas?"), st.sampled_from("---xt")), max_size=12))
def test_search_finds_the_cheapest_edits_first_in_ascii_order(turns):
    assert turn_repair.cheapest_edits(["".join(t) for t in turns]) == cheapest(turns)


def test_search_of_a_very_long_conversation():
    rng = random.Random(5)
    turns = [("ua"[i % 2] if rng.random() < 0.9 else "u") + rng.choice("--------xt") for i in range(30_001) if rng.random() < 0.95]
    cost, edits = turn_repair.cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost >= 2 * edits.count("D")


def repaired(turns):
    """Report on one conversation, from its (turn, role, text) rows in order."""
    seen, faults, codes = set(), Counter(), []
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "-"
        seen.add((role, text))
        faults[fault] += 1
        codes.append((role[:1] if role[:1] in tuple("uas") else "?", {"blank": "x", "duplicate": "x", "truncated": "t"}.get(fault, "-")))
    cost, audit = cheapest(codes)
    numbers = {t for t, _, _ in turns if t is not None}
    out, rows, last = [], iter(turns), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            out.append(f"{role}:{text}")
            last = role[0]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repair_report_equals_a_direct_computation(spark):
    rng, rows = random.Random(3), []
    for conv in range(150):
        for turn in range(rng.choice([0, 1, 3, 6, 9])):
            if rng.random() < 0.85:
                role = rng.choice(["user", "assistant"][turn % 2:][:1] * 5 + ["user", "system", "tool", ""])
                rows.append((conv, rng.choice([turn] * 9 + [None]), role, rng.choice(["Yes.", "No!", "Well", " \t", "Buy 3.  \n", "é?"])))
    expected = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], hashlib.md5(r[3].encode()).hexdigest())):
        expected[row[0]].append(row[1:])
    found = turn_repair.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                      spark.range(151).withColumnRenamed("id", "conv_id"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {conv: repaired(expected[conv]) for conv in range(151)}


def test_repair_of_null_and_missing_rows(spark):
    turns = spark.createDataFrame([(None, None, None, None), (1, None, "user", "Hi."), (1, None, "assistant", None)],
                                  "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("x"))
    found = {r.conv_id: r for r in turn_repair.repair_report(turns, turns).collect()}
    assert (found[None].audit, found[None].blank, found[1].audit, found[1].gaps) == ("D", 1, "DD", 0)
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0


marks = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "<SYS>>", "x", "<s>", "[/INST]"]), max_size=8).map("".join)


@settings(max_examples=10, deadline=None)
@given(st.lists(marks, min_size=60, max_size=60))
def test_escaped_texts_hold_no_marks_and_come_back(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat_windows.escape(F.col("t")).alias("e"))
    for text, escaped, back in rows.select("t", "e", chat_windows.unescape(F.col("e"))).collect():
        assert back == text and not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", escaped)


def chat(conv, n, rng, system):
    roles = ["system"] * system + ["user", "assistant"] * n
    return [(conv, i, role, f"{conv} {i} </s> " + " ".join(rng.choice(WORDS) for _ in range(rng.choice([3, 10, 40])))) for i, role in enumerate(roles)]


def test_windows_keep_every_turn_once_and_stay_within_their_budget(spark):
    rng = random.Random(8)
    rows = [row for conv in range(12) for row in chat(conv, rng.choice([1, 4, 60]), rng, conv % 2)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    windows = chat_windows.chat_windows(turns, max_tokens=200, history_tokens=50, stretch_turns=64)
    owned, learned, context = defaultdict(list), defaultdict(list), 0
    for w in windows.orderBy("conv_id", "stretch", "window").collect():
        assert w.tokens <= 200
        has_system = False
        for t in w.turns:
            assert w.text[t["at"]:].startswith("<s>")
            role = w.text[t["at"] + 3:][:t.role_chars]
            text = w.text[t["at"] + 4 + t.role_chars:][:t.text_chars].replace(r"<\/s>", "</s>")
            has_system |= role == "system"
            context += not t.own and role != "system"
            assert t.loss == (t.own and role == "assistant")
            if t.own:
                owned[w.conv_id].append((role, text))
            if t.loss:
                learned[w.conv_id].append(text)
        assert has_system == bool(w.conv_id % 2)
    assert context
    assert owned == {conv: [r[2:] for r in rows if r[0] == conv] for conv in range(12)}
    assert learned == {conv: [r[3] for r in rows if r[0] == conv and r[2] == "assistant"] for conv in range(12)}


def test_window_report_reads_odd_conversations_back(spark):
    rows = [(1, 0, "user", None), (1, None, "assistant", "a </s>"), (1, 0, "user", None), (None, None, None, None),
            (2, 5000, "system", "Be brief."), (2, 9000, "assistant", "ok " * 9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(1))
    found = {r.conv_id: r for r in chat_windows.window_report(turns).collect()}
    digest = lambda *turns: hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert found[1].turns_sha256 == digest(("assistant", "a </s>"), ("user", ""), ("user", ""))
    assert found[None].turns_sha256 == digest(("", "")) and found[None].loss_chars == 0
    assert (found[2].n_turns, found[2].n_windows, found[2].loss_sha256) == (2, 2, hashlib.sha256(b"ok " * 9000).hexdigest())
    assert chat_windows.window_report(turns.limit(0)).count() == 0
