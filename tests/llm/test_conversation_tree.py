"""The tree of common beginnings against one that is built by listing every beginning."""

import random
from hashlib import sha256

from bourse.llm.conversation_tree import as_conversations, prefix_tree


def tree_by_hand(conversations):
    members = {}
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        children = [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found[node] = (len(children), sum(found[c][1] for c in children) or 1, saved + sum(found[c][2] for c in children))
    return {(members[node][0], len(node)): (
        members[node[:-1]][0] if node else None, len(members[node]), *found[node],
        sha256(",".join(str(key) for key in members[node] if conversations[key] == node).encode()).hexdigest())
        for node in members}


def nodes(df):
    rows = df.collect()
    found = {(row["conv_id"], row["depth"]): tuple(row)[2:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_tree_equals_list_of_all_beginnings(spark):
    random.seed(5)
    # invented chats of very few different turns, some of them long, equal, or the beginning of others
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é?"), ("", "")]
    chats = {key: tuple(random.choices(turns, weights=[9, 3, 1, 1], k=random.randint(0, 7))) for key in range(8, 200)}
    long = tuple(("user", f"turn {k}") for k in range(60))
    chats |= {0: long, 1: long, 2: long[:3], 3: long[:4] + (("user", "other"),), 4: ()}
    rows = [(key, [turn or None for turn in own] or None, "x") for key, own in chats.items()] + [(None, [("a", "b")], "x")]
    docs = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role: string, text: string>>, depth string")
    assert nodes(prefix_tree(docs)) == tree_by_hand(chats)
    assert prefix_tree(docs.limit(0)).count() == 0
    one = docs.filter("conv_id = 4")
    assert nodes(prefix_tree(one)) == {(4, 0): (None, 1, 0, 1, 0, sha256(b"4").hexdigest())}


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 2, "user", None), (1, 2, "user", "c"), (None, 1, "user", "x")]
    found = as_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert [(row[0], [tuple(turn) for turn in row[1]]) for row in found.collect()] == [
        (1, [("", "a"), ("user", ""), ("user", "c"), ("user", "c")])]
