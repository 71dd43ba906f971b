"""Conversation operators against brute-force versions. All turns are made up
for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from marketloom.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, cost string, depth string"
SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cheapest(rows):
    """Least (cost, edits, lines) of ``rows`` (role, text, must go, truncated),
    by trying every edit from the end backwards."""
    names = {"u": "user:", "a": "assistant:"}
    after = None
    for i in range(len(rows), -1, -1):
        here = {}
        for inserts in range(3):
            for state in ("", "s", "u", "a"):
                options = []
                if i == len(rows):
                    if state in ("", "a"):
                        options.append((0, "", ()))
                else:
                    role, text, must_go, truncated = rows[i]
                    options.append((4 + after[state][0], "D" + after[state][1], after[state][2]))
                    if not must_go:
                        if (state, role[:1]) in FOLLOWS:
                            cost, edits, lines = after[role[:1]]
                            options.append((cost + 3 * truncated, "K" + edits, (f"{role}:{text}", *lines)))
                        made = NEXT[state]
                        cost, edits, lines = after[made]
                        options.append((cost + 3 + 3 * truncated, "R" + edits, (names[made] + text, *lines)))
                if inserts:
                    cost, edits, lines = here[NEXT[state], inserts - 1]
                    options.append((cost + 3, "I" + edits, (names[NEXT[state]], *lines)))
                here[state, inserts] = min(options, default=(10**9, "", ()))
        after = {state: here[state, 2] for state in ("", "s", "u", "a")}
    return after[""]


def report(turns):
    """The report on one conversation, turns given as (turn, role, text)."""
    turns = sorted((t is not None, t or 0, r or "", x or "") for t, r, x in turns)
    numbers = {t for known, t, _, _ in turns if known}
    counts, rows, seen = defaultdict(int), [], set()
    for _, _, role, text in turns:
        bare = text.rstrip(SPACE)
        blank, repeated = not bare, (role, text) in seen
        truncated = not blank and not repeated and bare[-1] not in ".!?"
        seen.add((role, text))
        for name, found in (("blank", blank), ("duplicate", not blank and repeated), ("truncated", truncated)):
            counts[name] += found
        rows.append((role, text, blank or repeated, truncated))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    cost, edits, lines = cheapest(rows)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits, sha("\n".join(lines))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?  \n", "half a", "", "  ", None, "é.", "long " * 50 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    out = []
    for conv_id in range(300):
        for turn in range(rng.choice([1, 2, 3, 6, 9])):
            number = None if rng.random() < 0.1 else turn * rng.choice([1, 1, 2])
            usual = roles[turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            text = f"Point {rng.randrange(9)}." if rng.random() < 0.5 else rng.choice(texts)
            out.append((conv_id, number, usual, text, "x", "y"))
    out += [(None, 1, "user", "lost", "x", "y")]
    # One conversation far longer than the others.
    out += [(999, i, rng.choice(roles), rng.choice(texts) or f"Line {i}.", "x", "y") for i in range(3000)]
    return out


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("block_turns", [7, 1 << 22])
def test_repair_matches_brute_force(turns, rows, block_turns):
    given = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            given[conv_id].append((turn, role, text))
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair(turns, block_turns).collect()}
    assert got.keys() == given.keys()
    for conv_id, own in given.items():
        assert got[conv_id] == report(own), own


def test_repair_of_nothing(turns):
    assert conversation_repair.repair(turns.limit(0)).count() == 0


def brute_trie(given):
    """Nodes of the trie of ``given``: id -> list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(given):
        said = tuple(given[conv_id])
        for d in range(len(said) + 1):
            members[said[:d]].append(conv_id)
        ends[said].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (m[0], len(n)): (
            members[n[:-1]][0] if n else None,
            len(m),
            len(children[n]),
            leaves[n],
            saved[n],
            sha(",".join(map(str, ends[n]))),
        )
        for n, m in members.items()
    }


def test_trie_matches_brute_force(spark):
    rng = random.Random(3)
    said = [("user", "a"), ("assistant", "bé"), ("user", ""), ("system", "ccc"), ("u", "sera")]
    given = {i: [rng.choice(said[: 1 + i % 5]) for _ in range(rng.randrange(9))] for i in range(400)}
    given |= {1000 + i: [("user", "same"), ("assistant", "words")] for i in range(200)}
    # A chain of a thousand nodes, and one that leaves it halfway.
    given[2000] = [("user", f"t{i}") for i in range(1000)]
    given[2001] = given[2000][:500] + [("user", "away")]
    rows = [(c, None if t == 0 else t, r, x or None, "x", "y") for c, all_ in given.items() for t, (r, x) in enumerate(all_)]
    rows.append((None, 1, "user", "lost", "x", "y"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    everyone = spark.createDataFrame([(c,) for c in given], "conv_id long")
    found = prefix_trie.prefix_trie(turns, everyone).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert len(found) == len(got)
    assert got == brute_trie(given)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    one = prefix_trie.prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(5, 0, None, 1, 0, 1, 0, sha("5"))]
