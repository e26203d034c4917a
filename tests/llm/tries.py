"""A conversation trie in plain Python."""

import hashlib
import re
from collections import defaultdict


def expected_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[1] for b in below))
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), len(children[node]), *totals[node],
            hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def trie_rows(df):
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.select(*columns).collect())
