import random

import numpy as np
import xxhash

from stancetide.llm import simhash
from stancetide.llm.bktree import BKTree
from stancetide.llm.components import components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def roots(nodes, close):
    """Smallest reachable node of each, by comparing all pairs."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints():
    for text in ["", "One", "one TWO", "The cat sat. The cat sat on\tthe Étang\nmat", "a b c " * 50]:
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


def test_tree_finds_all_within_radius():
    rng = random.Random(3)
    values = [rng.getrandbits(12) for _ in range(400)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert sorted(tree.within(q, 2)) == [k for k, v in enumerate(values) if (v ^ q).bit_count() <= 2]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards_lose_no_close_pair(spark, monkeypatch):
    rng = random.Random(4)
    values = {}
    for k in range(250):
        base = rng.choice(list(values.values())) if values and rng.random() < 0.6 else rng.getrandbits(64)
        values[k] = base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 3, 4])))
    want = roots(list(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    first = {}
    for k, v in values.items():
        first.setdefault(v, k)
    signed = np.array(list(first), dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(zip(signed, first.values())), "bits long, node long")
    for limit, rows in ((20_000, 250), (4, 250), (20_000, 10**9)):  # plain, every shard cut into blocks, more slices
        monkeypatch.setattr(simhash, "TREE_LIMIT", limit)
        dealt = simhash._shards(nodes, 3, rows).coalesce(1).sortWithinPartitions("choice", "key", "low", "high")
        found = dict(components(dealt.mapInArrow(simhash._tree_links(3), "a long, b long")).collect())
        assert {k: found.get(first[v], first[v]) for k, v in values.items()} == want


def test_odd_documents(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in found}
    assert group[0] == group[1] == group[2] == 0  # null, empty and blank texts have no words
    assert group[9] == group[8] == 8
    assert simhash.near_duplicates(no_docs).count() == 0
