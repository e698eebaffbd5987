import random

from stancetide.llm.lines import remove_repeated_lines, repeated_windows, without_runs


def gone_words(docs, least):
    """Words in windows of ``least`` words that occur earlier without overlapping, by trying every window."""
    seen, gone = {}, {}
    for key, text in docs:
        words = text.split()
        for a in range(len(words) - least + 1):
            doc, at = seen.setdefault(tuple(words[a : a + least]), (key, a))
            if doc != key or at + least <= a:
                gone.setdefault(key, set()).update(range(a, a + least))
    return gone


def test_equals_trying_every_window(spark):
    rng = random.Random(5)
    pool = [" ".join([w] * rng.choice([1, 1, 2, 3, 7])) for w in "abcdefgh"]
    docs = []
    for k in range(60):
        lines = rng.choices(pool, k=rng.randint(1, 14))
        if docs and rng.random() < 0.6:
            other = rng.choice(docs)[1].split("\n")
            at = rng.randrange(len(other))
            lines[rng.randrange(len(lines)) :] = other[at : at + 9]
        docs.append((k, "\n".join(lines)))
    for least in (1, 6, 12, 13):
        gone = gone_words(docs, least)
        assert gone
        found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), least).collect()
        want = {k: [x for n, x in enumerate(t.split()) if n not in gone.get(k, ())] for k, t in docs}
        assert {r.doc_id: r.text.split() for r in found} == want
        assert {r.doc_id: r.words_removed for r in found if r.words_removed} == {k: len(v) for k, v in gone.items()}


def test_empty_lines_follow_the_line_above():
    assert without_runs("a\n\nb\n\nc", [(1, 1)]) == ("a\n\nc", 1)


def test_odd_documents(odd_docs, no_docs):
    found = remove_repeated_lines(odd_docs, 20).collect()
    assert len(found) == odd_docs.count()
    texts = {r.doc_id: r.text for r in found}
    assert texts[0] is None and texts[None] == "no id" and texts[8] and texts[9] == ""
    assert {r.tokens for r in found} == {"kept", None}
    assert remove_repeated_lines(no_docs).count() == 0


def test_passage_inside_long_lines(spark):
    """Texts made up for the test: a passage of 56 words stands in the middle of two other paragraphs."""
    passage = " ".join([f"Sentence {k} of it has eight words." for k in range(8)])
    docs = [(k, f"{name} began here. And {name} went on {passage} So {name} ended.\nLast {name}.") for k, name in enumerate(("one", "two"))]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[0] == docs[0][1]
    assert found[1] == "two began here. And two two ended.\nLast two."


def test_passage_without_sentence_ends(spark):
    """Texts made up for the test: 51 words repeat inside one sentence and go, 50 stay; lines stay apart."""
    for length, rest in ((51, "start-two\nend-two"), (50, None)):
        passage = " ".join(f"w{k}" for k in range(length - 1)) + "\nlast"
        docs = [(k, f"start-{name} {passage} end-{name}") for k, name in enumerate(("one", "two"))]
        found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
        assert found == {0: docs[0][1], 1: rest or docs[1][1]}


def test_replaces_a_column_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "x")], "doc_id long, text string, words_removed string")
    assert sorted(map(tuple, remove_repeated_lines(docs, 3).collect())) == [(1, "a b c", 0), (2, "", 3)]


def test_only_texts_with_repeats_are_listed(spark):
    """Texts made up for the test: one repeats itself, one repeats another, two have nothing to lose."""
    passage, other = (" ".join(f"{c}{k}" for k in range(12)) for c in "pq")
    docs = [(1, passage), (2, f"{other} and {other}"), (3, f"so {passage}"), (4, "nothing here is said twice, not even in another text of these")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    listed = {(r.doc_id, r.hash is None) for r in repeated_windows(docs, 12).collect()}
    assert listed == {(2, True), (3, False)}
    assert {r.doc_id: r.words_removed for r in remove_repeated_lines(docs, 12).collect()} == {1: 0, 2: 12, 3: 12, 4: 0}
