"""Repairing conversations, grouping spellings and removing repeated passages, against brute force."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from roomsense.llm import conversation_repair, passage_dedup, spelling_variants

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")
PART = re.compile(r"(s?(ua)*u?)?\Z")


def cheapest_by_trying(turns):
    """Cost and initials by trying edits from the cheapest on."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and WELL_FORMED.match(roles):
            return cost, audit
        tried = [(3, "I", 0, role) for role in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            extra = 3 if fault == "truncated" else 0
            tried.append((4, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                tried += [(extra, "K", 1, initial), *[(3 + extra, "R", 1, role) for role in "ua"]]
        for price, edit, step, role in tried:
            if PART.match(roles + role) and len(roles) < len(turns) + 3:
                heapq.heappush(heap, (cost + price, audit + edit, at + step, roles + role))


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice("suuaat "), rng.choice([None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(6))]
        assert conversation_repair.cheapest_edits(turns) == cheapest_by_trying(turns), turns


def test_long_conversations_take_linear_time():
    cost, audit = conversation_repair.cheapest_edits([("u", None)] * 50_000)
    assert (cost, audit) == (75_000, "KR" * 25_000)


def test_repaired_conversations(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", 5), (1, 1, "user", "Hello?", 5), (1, 3, "user", "Hello?", 5), (1, 4, "assistant", "Hi", 5),
        (2, None, None, None, 5), (3, 0, "assistant", "Yes.", 5), (3, 0, "assistant", "Yes.", 5)],
        "conv_id long, turn long, role string, text string, place long")
    report, repaired = conversation_repair.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found[1] == (1, 0, 1, 1, 1, 7, "KKDK") and found[2] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3][:5] == (0, 0, 1, 0, 1) and found[3][5] == 7
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi"] and lines[3] == ["user:", "assistant:Yes."]
    digests = {r.conv_id: r.sha256 for r in conversation_repair.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    empty, none = conversation_repair.repair_conversations(turns.limit(0))
    assert empty.isEmpty() and none.isEmpty()


def test_spellings_equal_all_pairs(spark):
    rng = random.Random(2)
    stems = ["letter", "lettter", "banana", "bananna", "müller", "öffnen", "aaaaaa"]
    words = {}
    for stem in stems:
        words[stem] = rng.randrange(50, 5000)
        for _ in range(25):
            at, letter = rng.randrange(len(stem)), rng.choice("aelntü")
            words[rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:],
                              stem[:at] + letter + stem[at + 1:]])] = rng.choice([5, 7, 30, 30, 200])

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    want = {}
    for word, n in words.items():
        around = sorted((-words[x], x) for x in words if near(x, word))
        is_form = around and -around[0][0] >= 5 * n
        want[word] = (around[0][1] if is_form else None, n, len(around), -around[0][0] if is_form else None)
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")
    found = {r.word: r for r in spelling_variants.group_spellings(table).collect()}
    assert found.pop(None).n_near == 0
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == want
    for word, row in found.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word
    assert spelling_variants.group_spellings(table.limit(0)).isEmpty()


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([("Über-Große 12 ÄB'c",), (None,), ("",)], "text string")
    found = texts.select(spelling_variants.letter_runs(F.col("text")).alias("w")).collect()
    assert [r.w for r in found] == [["Über", "große", "Äb", "c"], [], []]


@pytest.mark.parametrize("length, gram", [(40, 8), (64, 32), (50, 10)])
def test_repeated_passages_equal_a_search_of_all_windows(spark, length, gram):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = text(400)
    rows = [(i, text(rng.randrange(100)) + shared[at:at + rng.randrange(150)] + text(20))
            for i, at in enumerate(rng.choices(range(300), k=40))]
    rows += [(90, None), (91, ""), (92, "x" * 300), (93, rows[0][1]), (93, rows[0][1]), (None, rows[1][1]), (94, text(900))]
    rows.append((95, rows[-1][1][:450] + "!" + rows[-1][1][451:]))
    seen = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for _, b in data:
        for s in range(len(b) - length + 1):
            seen[b[s:s + length]] = seen.get(b[s:s + length], 0) + 1
    want = []
    for i, b in data:
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            if seen[b[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        want.append((i, bytes(c for c, g in zip(b, gone) if not g), len(b), sum(gone),
                     len(re.findall(b"\1+", bytes(gone)))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
             for r in passage_dedup.remove_repeated_passages(docs, length, gram).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert passage_dedup.remove_repeated_passages(docs.limit(0), length, gram).isEmpty()


def test_long_texts_are_read_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BLOCK", 64)
    text = "".join(random.Random(3).choice("abcdefgh") for _ in range(1000))
    runs = []
    for at, data in passage_dedup._blocks(text, 40):
        first, shape, _, _ = passage_dedup._runs(data, 40, 8)
        runs += [(a + at, a + at + b // 40) for a, b in zip(first.tolist(), shape.tolist())]
    assert [p for a, b in runs for p in range(a, b + 1)] == list(range(961))
