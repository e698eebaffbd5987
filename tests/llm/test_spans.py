import random

from stancetide.llm.spans import PrefixHashes, fingerprint, fingerprint_edits, half_replaced, likeness, shared_part


def test_common_extensions_equal_letter_by_letter():
    rng = random.Random(7)
    a, b = ("".join(rng.choices("ab", k=300)) for _ in range(2))
    b = b[:100] + a[50:200] + b[100:]
    one, two = PrefixHashes(a), PrefixHashes(b)
    for _ in range(300):
        i, j = rng.randrange(301), rng.randrange(451)
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert one.common_extension(i, two, j) == n
    assert one.same(50, two, 100, 150)


def test_likeness_follows_the_shared_part():
    rng = random.Random(8)
    a, b = ("".join(rng.choices("abcdefgh ", k=5000)) for _ in range(2))
    assert fingerprint(a) == fingerprint(str(a)) and likeness(fingerprint(a), fingerprint(a)) == 1
    assert 0.4 < likeness(fingerprint(a), fingerprint(a[:2500] + b[:2500])) < 0.52
    assert likeness(fingerprint(a), fingerprint(a[:2000] + "!" + a[2001:])) > 0.8
    assert likeness(fingerprint(a), fingerprint(b)) < 0.01
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_shared_part_covers_the_middle(spark):
    rng = random.Random(9)
    a, b = ("".join(rng.choices("abcdefgh ", k=5000)) for _ in range(2))
    near = a[:50] + "!" + a[51:2500] + "?" + a[2501:4950] + "!" + a[4951:]
    moved = a[3000:] + a[:3000]
    for other, low, high in ((near, 0.99, 1), (moved, 0.99, 1.001), (b, 0, 0.01), (a[1000:2000] + b[:4000], 0.19, 0.21), (a[:100] * 50, 0, 0.03)):
        assert low <= shared_part(PrefixHashes(a), PrefixHashes(other)) < high
    docs = spark.createDataFrame([(2, a), (1, near)], "doc_id long, text string")
    assert min(r.shared_next for r in fingerprint_edits(docs, exact=True).collect()) > 0.98


def test_likeness_of_fingerprints_covers_the_middle():
    rng = random.Random(10)
    a, b = ("".join(rng.choices("abcdefgh ", k=5000)) for _ in range(2))
    near = a[:50] + "!" + a[51:4950] + "!" + a[4951:]
    for other in (near, a[3000:] + a[:3000], a[1000:2000] + b[:4000], b[:2000] + a[1000:3500], a[:100] * 50, a[2000:3000], b):
        assert abs(likeness(fingerprint(a), fingerprint(other)) - shared_part(PrefixHashes(a), PrefixHashes(other))) < 0.12
    assert likeness(fingerprint(a), fingerprint(near)) > 0.95


def test_every_document_meets_the_next(spark, odd_docs, no_docs):
    texts = {3 * k: chr(97 + k % 26) * (k % 7) for k in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for key, after in zip(order, [*order[1:], order[0]]):
        assert found[key].edited == half_replaced(texts[key], texts[after])
        assert found[key].near_next == likeness(fingerprint(texts[key]), fingerprint(texts[after]))
        assert found[key].near_edited == likeness(found[key].fingerprint, found[key].edited_fingerprint)
    assert fingerprint_edits(odd_docs).count() == odd_docs.count()
    assert fingerprint_edits(no_docs).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).first()
    assert (alone.edited, alone.near_next) == ("abab", 1.0)
