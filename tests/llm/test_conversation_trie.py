import hashlib
import random
import re
from collections import defaultdict

from tidemark.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends", "ends_sha256"]


def walked_trie(rows, conversations=()):
    """The trie by its definition, from tuples of turns; rows are (conv_id, turn, role, text)."""
    turns = {c: [] for c in conversations}
    for conv, turn, role, text in rows:
        digest = hashlib.sha256(f"{len(role or '')}:{role or ''}:{text or ''}".encode()).hexdigest()
        turns.setdefault(conv, []).append((turn is not None, turn or 0, digest, role or "", text or ""))
    whole = {c: tuple(t[3:] for t in sorted(ts)) for c, ts in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        found, todo = [], [node]
        while todo:
            found.append(todo.pop())
            todo += children[found[-1]]
        return found

    out = []
    for node in list(members):
        tree = below(node)
        ends = sorted(c for c in members[node] if whole[c] == node)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in tree if n)
        out.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            sum(not children[n] for n in tree), saved, len(ends), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out)


def trie(spark, rows, conversations=None):
    turns = spark.createDataFrame([(*r, "x", 5) for r in rows], "conv_id long, turn long, role string, text string, words string, depth long")
    named = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(r) for r in conversation_trie.trie_nodes(turns, named).select(*COLUMNS).collect())


def test_matches_a_walked_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 3)  # long conversations and end lists span several blocks
    rng = random.Random(2)
    texts = ["go", "stop here", "go  on\tthen"]  # turns made up for the test
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(texts)) for c in range(-5, 120) for t in range(rng.randint(1, 9))]
    rows += [(c, t, "user", "the same") for c in range(200, 240) for t in range(4)]
    rng.shuffle(rows)
    assert trie(spark, rows) == walked_trie(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first"), (1, 1, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (3, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a"),
        (4, 1, "user", " a  b " * 9000),
    ]
    assert trie(spark, rows, [1, 2, 3, 4, 9]) == walked_trie(rows, [1, 2, 3, 4, 9])
    assert trie(spark, [], [7, 8, 8]) == [(7, 0, None, 2, 0, 1, 0, 2, hashlib.sha256(b"7,8").hexdigest())]
    assert trie(spark, [(None, 1, "user", "x")]) == []


def test_stored_conversations(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = conversation_trie.conversation_trie_job(spark, sf0001).select(*COLUMNS).collect()
    assert sorted(tuple(r) for r in got) == walked_trie(rows)
