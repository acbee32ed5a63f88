"""Conversation repair against a search over all edits, row by row. All turns are made up for the tests."""

import hashlib
import random

import pytest

from comptoir.llm import dialogue

TEXTS = ["Yes.", "No!", "Why?", "Well", "", " \t", "So it is. ", "half a sent"]


def row_by_row(rows):
    """(cost, edits, repaired rows), least of all, for rows of (role, text) in order."""
    best, seen = {"": (0, "", ())}, set()
    follow = lambda state: "a" if state == "u" else "u"
    name = {"u": "user", "a": "assistant"}

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for state, (cost, edits, out) in list(states.items()):
                new = follow(state)
                states[new] = min(states.get(new, (99999,)), (cost + 2, edits + "I", out + ((name[new], ""),)))
        return states

    for role, text in rows:
        blank, again, cut = not text.strip(" \t\n\v\f\r"), (role, text) in seen, text.rstrip(" \t\n\v\f\r")[-1:] not in tuple(".!?")
        seen.add((role, text))
        after = {}
        for state, (cost, edits, out) in inserted(best).items():
            ways = [(state, 3, "D", ())]
            if not blank and not again:
                ways.append((follow(state), 2 + cut, "R", ((name[follow(state)], text),)))
                if (state, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    ways.append((role[0], int(cut), "K", ((role, text),)))
            for new, more, edit, put in ways:
                after[new] = min(after.get(new, (99999,)), (cost + more, edits + edit, out + put))
        best = after
    return min(v for k, v in inserted(best).items() if k in ("", "a"))


def check(spark, talks):
    data = [(i, t, role, text) for i, rows in enumerate(talks) for t, (role, text) in enumerate(rows)]
    random.Random(1).shuffle(data)
    found = {r["conv_id"]: r for r in dialogue.repair(spark.createDataFrame(data, "conv_id long, turn long, role string, text string")).collect()}
    for i, rows in enumerate(talks):
        cost, edits, out = row_by_row(rows)
        text = "\n".join(f"{r}:{t}" for r, t in out)
        assert (found[i]["cost"], found[i]["audit"], found[i]["repaired_sha256"]) == (cost, edits, hashlib.sha256(text.encode()).hexdigest()), rows


def talk(rng, length):
    usual = [("system", "Be kind."), *[(("user", "assistant")[i % 2], f"Turn {i}.") for i in range(length)]][rng.randint(0, 1):]
    odd = lambda row: (rng.choice(["user", "assistant", "system", "tool", " ", "", row[0]]), rng.choice([row[1], *TEXTS])) if rng.random() < 0.4 else row
    return [odd(row) for row in usual if rng.random() < 0.9] or [("user", "Alone")]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    check(spark, [talk(rng, rng.randint(1, 12)) for _ in range(400)])


def test_long_conversations_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(dialogue, "PIECE", 7)
    monkeypatch.setattr(dialogue, "BLOCK", 50)
    rng = random.Random(8)
    talks = [talk(rng, 300), [("user", "a."), ("assistant", "b.")], talk(rng, 500), [("user", f"{i}.") for i in range(200)]]
    batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batches)
    spark.conf.set(batches, "11")
    try:
        check(spark, talks)
    finally:
        spark.conf.set(batches, before)


def test_counts_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "cut"), (1, 5, "assistant", None), (1, None, None, "x!"), (None, 1, "user", "?")]
    found = dialogue.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, none = sorted((tuple(r)[:8] for r in found.collect()), key=lambda r: r[0] is None)
    assert one == (1, 3, 1, 1, 1, 3, 10, "DKDKD")
    assert none[:7] == (None, 0, 0, 0, 0, 0, 2)
    assert dialogue.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("text", ["", "a", "abab" * 50, "aab" * 33 + "c"])
def test_grammar_gives_the_text_back(text):
    import numpy as np

    symbols = np.array([ord(c) - 97 for c in text] + [dialogue.END] + [0, 1], np.int64)
    shorter, rules = dialogue.re_pair(symbols)
    spell = lambda s: [s] if s <= dialogue.MUST_GO else [x for part in rules[s - dialogue.MUST_GO - 1] for x in spell(part)]
    assert [x for s in shorter.tolist() for x in spell(s)] == symbols.tolist()


def test_ropes_compare_like_texts():
    rng = random.Random(2)
    ropes = [dialogue.Rope(c) for c in "DIKR"]
    for _ in range(60):
        ropes.append(rng.choice(ropes) + rng.choice(ropes[:8]))
    for a in ropes:
        for b in ropes:
            assert (a < b) == (str(a) < str(b))
