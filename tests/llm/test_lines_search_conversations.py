"""Shared lines, ranked search and conversation repair against brute-force versions, on made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from recordlake.llm import ranked_search, shared_lines
from recordlake.llm.conversations import Repair, conversation_report, repair_conversations

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, hash string, score string"


def documents(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def lines_left(rows, least_documents=3):
    """Plain version of the removal of shared lines."""
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        drop = lambda line: doc is not None and len(holders[key(line)]) >= least_documents and doc != max(holders[key(line)])
        kept = [line for line in lines if not drop(line)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("frequent", [1, 1_000])
def test_shared_lines_stay_in_the_last_document_only(spark, monkeypatch, frequent):
    monkeypatch.setattr(shared_lines, "FREQUENT_LINES", frequent)
    rng = random.Random(5)
    common = ["A line that many documents have", "another line of some length É", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ äöü", "short line", "", " \t"]
    vary = lambda line: rng.choice([line, line.upper() if line.isascii() else line, f"\t{line} \r", f"{line}\x0b"])
    own = lambda: "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 60)))
    rows = [(i, "\n".join(vary(rng.choice(common)) if rng.random() < 0.6 else own() for _ in range(rng.randint(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, common[0] + "\n" + "b" * 100_000), (None, common[0]), (None, common[0]), (7, rows[7][1]), (8, common[0] * 2)]
    got = [tuple(r) for r in shared_lines.drop_shared_lines(documents(spark, rows)).collect()]
    assert Counter(got) == Counter(lines_left(rows)) and sum(r[2] for r in got) > 20


def test_copies_of_one_document_keep_their_lines(spark):
    rows = [(1, "a line that is long enough here")] * 5
    assert {r["n_dropped"] for r in shared_lines.drop_shared_lines(documents(spark, rows)).collect()} == {0}


def best_matches(docs, items, k):
    """Plain version of the ranked search."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    found = [(doc, Counter(terms(text))) for doc, text in docs]
    found = [(doc, c, c.total()) for doc, c in found if c]
    n_docs, n_terms = len(found), sum(n for *_, n in found)
    df = Counter(t for _, c, _ in found for t in c)
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(terms(text))
    out = []
    for item, wanted in queries.items():
        scores = []
        for doc, c, n in found:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted & c.keys())
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("places, query_bytes", [(50, 4_000_000), (2_000_000, 200)])
def test_search_finds_the_best_documents(spark, monkeypatch, places, query_bytes):
    monkeypatch.setattr(ranked_search, "PLACES_AT_ONCE", places)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 500}"
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice([str.upper, str])(word()) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(None, docs[3][1]), (2000, None), (2001, "É é ..."), (2002, "w1 " * 5000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(3, docs[3][1]), (50, None), (51, "notfound"), (None, "É w7"), (3, docs[3][1])]
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = [tuple(r) for r in ranked_search.search(documents(spark, docs), queries, 7).collect()]
    assert sorted(got, key=str) == sorted(best_matches(docs, items, 7), key=str)


def test_few_scores_are_opened_for_frequent_terms():
    rare, frequent = (np.arange(5), np.full(5, 100)), (np.arange(1000), np.full(1000, 10))
    best, scores = ranked_search.best_of([rare, frequent], 1000, 3, 0)
    assert best.tolist() == [0, 1, 2, 3, 4] and set(scores.tolist()) == {110}


def cheapest_repair(turns):
    """Cost and edits of a short conversation by trying everything; ``turns`` has (role, must go, truncated)."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            if sum(gaps) > 3:
                continue
            roles, cost, audit = [], 2 * sum(gaps), ""
            for gap, edit, (role, must_go, truncated) in zip(gaps, (*edits, ""), (*turns, ("", False, False))):
                roles += ["?"] * gap
                audit += "I" * gap + edit
                if edit and edit != "D":
                    cost += truncated + 2 * (edit == "R") + 1000 * must_go
                    roles.append("?" if edit == "R" else role[:1] or "-")
                cost += 3 * (edit == "D")
            if re.fullmatch(r"(s?([u?][a?])+)?", "".join(roles)):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest():
    rng = random.Random(7)
    for _ in range(400):
        turns = [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 4))]
        repair = Repair()
        for i, (role, must_go, truncated) in enumerate(turns):
            repair.add(i, role.encode(), b"x", 1 if must_go else 3 if truncated else 0)
        expected = cheapest_repair([(role, must_go, truncated and not must_go) for role, must_go, truncated in turns])
        assert repair.edits() == expected, turns


TURNS = "conv_id long, turn long, role string, text string, cost string, conv string"


def conversation(spark, rows):
    """Made-up chat turns, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)


def test_repaired_conversations_and_their_report(spark, monkeypatch):
    monkeypatch.setattr("recordlake.llm.conversations.HELD_BYTES", 50)
    # Made-up chat turns: 1 is sound, 2 has every fault, 3 has nulls, None has no id.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello.")]
    rows += [(2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "and then"), (2, 7, "user", "Two. \n")]
    rows += [(3, None, "user", None), (3, None, None, "No role."), (None, 1, "assistant", "Alone.")]
    turns = conversation(spark, rows)
    report = {r["conv_id"]: tuple(r)[1:] for r in conversation_report(turns, conversation(spark, [*rows, (9, 1, "user", "x")])).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 9, "KDDKKI", digest("user:One?", "assistant:and then", "user:Two. \n", "assistant:")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest()),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    left = sorted((tuple(r) for r in repair_conversations(turns).collect() if r["conv_id"] == 2))
    assert left == [(2, 0, "K", "user", "One?"), (2, 1, "K", "assistant", "and then"), (2, 2, "K", "user", "Two. \n"), (2, 3, "I", "assistant", "")]


def test_long_conversations_are_repaired_from_files(spark, monkeypatch):
    monkeypatch.setattr("recordlake.llm.conversations.HELD_BYTES", 1_000)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    r = conversation_report(conversation(spark, rows), conversation(spark, rows)).first()
    assert r["cost"] == 0 and r["audit"] == "K" * 30_000
    assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in rows).encode()).hexdigest()


def test_empty_tables(spark):
    none = conversation(spark, [])
    assert conversation_report(none, none).count() == repair_conversations(none).count() == 0
    docs = documents(spark, [])
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert shared_lines.drop_shared_lines(docs).count() == ranked_search.search(docs, queries).count() == 0
    assert ranked_search.search(documents(spark, [(1, "a")]), queries.limit(0)).count() == 0
