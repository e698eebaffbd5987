"""Held-out accuracy of the trained operators, and their behaviour on odd rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stancetide.llm import extraction, language, mixing, quality, queries, scoring
from stancetide.llm.labelled_pages import labelled_pages


def test_codewords_lie_far_apart():
    for classes in (2, 4, 30):
        code = language.codewords(classes)
        distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(distances) >= 4


def test_language_of_held_out_documents(spark, small):
    labels = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    held_out = queries.document_languages(spark, small).where("held_out").join(labels, "doc_id")
    assert held_out.count() > 100
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count()


def test_languages_of_odd_documents(odd_docs, no_docs):
    model = language.train(odd_docs)
    found = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert {found[k].lang_pred for k in (0, 1, 2)} == {"und"} and found[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(no_docs, model).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, language.train(no_docs)).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    held_out = queries.document_quality(spark, small).where("held_out").join(labels, "doc_id")
    for label in (0, 1):
        own = held_out.where(F.col("quality") == label)
        assert own.where("predicted = quality").count() >= 0.9 * own.count() > 5


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    counts = quality.document_statistics(odd_docs)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality.score_quality(counts, quality.train(counts, none)).collect()} == {0.5}
    one = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, label int")
    scored = quality.score_quality(counts, quality.train(counts, one)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(quality.document_statistics(no_docs), quality.train(counts, one)).count() == 0


def test_main_text_of_unseen_pages(spark):
    model = extraction.train(labelled_pages())
    unseen = labelled_pages(200, seed=12)
    assert sum(extraction.main_text(html, model) == text for html, text in unseen) >= 195
    page = "<p>One &amp; <b>two<br>\n three</p><script>var a = '</p>';</script><footer>No</footer><p>Four<p>five"
    assert extraction.main_text(f"<article>{page}</article>", model) == "One & two three\nFour\nfive"
    rows = [(1, None, "kept"), (2, "", "kept"), (3, "<" * 5000, "kept"), (4, "<div>" * 3000 + "deep", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(pages, model).collect()}
    assert found[1] == found[2] == "" and len(found) == 4
    assert extraction.extract_main_text(pages.where("false"), model).count() == 0


def test_marginals_equal_summing_over_all_states():
    blocks = extraction.page_blocks("<div class=ad>a<p>b</p></div><article><p>c</p></article>")
    model = extraction.train(labelled_pages(20), epochs=1)
    weights = []
    for state in range(2 ** len(blocks)):
        on = [state >> k & 1 for k in range(len(blocks))]
        total = sum(sum(model.weights.get(f, 0) for f in extraction.features(b)) for b, y in zip(blocks, on) if y)
        total += sum(model.ties[b.tag == "#text"][on[b.parent]][y] for b, y in list(zip(blocks, on))[1:])
        weights.append((np.exp(total), on))
    whole = sum(w for w, _ in weights)
    want = [sum(w for w, on in weights if on[k]) / whole for k in range(len(blocks))]
    assert np.allclose(model.marginals(blocks)[0], want)


def test_mix_meets_its_targets_and_loses_nothing(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    weights = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    found = mixing.mixing_rates(docs, F.when(F.col("doc_id") % 3 > 0, F.col("lang")), weights)
    assert found.agg(F.min("rate")).first()[0] >= 1 and found.count() == docs.count()
    tokens = {r.lang: r.t for r in found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()}
    assert all(abs(tokens[k] / sum(tokens.values()) - w) < 0.03 for k, w in weights.items())
    assert "Python" not in found._jdf.queryExecution().toString()


def test_mix_meets_a_target_far_from_the_corpus(spark, small, caplog):
    """A language with few documents gets half of the mix, and its share is logged."""
    docs = spark.read.parquet(f"{small}/documents.parquet").where("lang in ('en', 'es') and (lang = 'en' or doc_id % 5 = 0)")
    with caplog.at_level("INFO", logger="stancetide.llm.mixing"):
        found = mixing.mixing_rates(docs, F.col("lang"), {"en": 0.5, "es": 0.5})
    assert found.agg(F.max("rate")).first()[0] > 8
    tokens = {r.lang: r.t for r in found.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()}
    assert abs(tokens["es"] / sum(tokens.values()) - 0.5) < 0.03
    assert "es: target share 0.5000, reached 0." in caplog.text
    caplog.clear()
    mixing.mixing_rates(docs, F.col("lang"), {"en": 0.5, "es": 0.5}, most=2.0)
    assert [r.levelname for r in caplog.records if r.name == "stancetide.llm.mixing"] == ["WARNING"] * 2


def test_mix_of_odd_documents(odd_docs, no_docs):
    found = mixing.mixing_rates(odd_docs, F.col("lang"))
    assert found.count() == odd_docs.count() and found.where("rate is null or copies < 1").count() == 0
    assert mixing.mixed_documents(odd_docs, F.col("lang")).columns == odd_docs.columns
    assert mixing.mixing_rates(no_docs, F.col("lang")).count() == 0
    assert {r.rate for r in mixing.mixing_rates(odd_docs, F.lit(None)).collect()} == {1.0}


def test_word_order_counts_in_language_model_scores(spark):
    """Made-up sentences with a fixed pattern score above the same words in another order."""
    rng = np.random.default_rng(9)
    subjects, verbs = ["cats", "dogs", "birds"], ["chase", "see", "hear"]
    lines = [" ".join(f"the {rng.choice(subjects)} {rng.choice(verbs)} a mouse ." for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "doc_id long, text string")
    model = scoring.train(docs, stride=1)
    mixed = [" ".join(rng.permutation(x.split())) for x in lines[:20]]
    test = spark.createDataFrame([(k, x) for k, x in enumerate(lines[:20] + mixed)], "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in scoring.score_documents(test, *model).collect()}
    assert min(found[k] for k in range(20)) > max(found[k] for k in range(20, 40)) + 1


def test_rare_words_score_by_their_own_counts(spark):
    """Made-up words of one ending: only their counts tell them apart, and one that is new is least likely."""
    common = " ".join(f"c{k}" for k in range(scoring.FREQUENT)) + " "
    texts = [common * 9 + "often-xy " * 6 + "seldom-xy"]
    model = scoring.train(spark.createDataFrame([(0, texts[0])], "doc_id long, text string"))
    test = spark.createDataFrame(list(enumerate(["often-xy", "seldom-xy", "never-xy", "seldom-xy never-xy"])), "doc_id long, text string")
    found = {r.doc_id: r.log_likelihood for r in scoring.score_documents(test, *model).collect()}
    assert np.isclose(found[0] - found[1], np.log(6)) and np.isclose(found[1], found[2]) and found[3] < found[2]


def test_only_words_that_few_texts_use_are_joined(spark, monkeypatch):
    """Made-up words: tasks know the counts of common ones, and scores are the same as if all were joined."""
    kept = {}
    monkeypatch.setattr(scoring, "written", lambda df, name: kept.setdefault(name, df.localCheckpoint()))
    common = " ".join(f"c{k}" for k in range(scoring.FREQUENT)) + " "
    texts = [common * 90 + "often-xy " * 60 + "seldom-xy " * 2, "Often-XY seldom-xy never-xy c1", None, " \u2003 "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = scoring.train(docs.where("doc_id = 0"))
    found = []
    for known, joined in ((1000, ["seldom-xy", "never-xy"]), (1, ["often-xy", "seldom-xy", "never-xy"])):
        found.append({r.doc_id: r.log_likelihood for r in scoring.score_documents(docs, *model, known=known).collect()})
        assert kept.pop("scored").where("doc_id = 1").first().rare == joined
    assert all(np.isclose(found[0][k], found[1][k]) for k in range(4)) and found[0][2] == found[0][3] == 0


def test_words_are_split_as_python_does():
    """Texts made up for the test, with letters that change in lower case and every kind of white space."""
    texts = [None, "", " \n", "The the THE", "\u0130x \u039f\u03a3 \u039f\u03a3.\u03a3", "".join(f"a{chr(c)}" for c in range(0x3001) if chr(c).isspace()), "a\x00b \U0001f600 \u200d"]
    lengths, places, words = scoring.split_words(pa.array(texts, pa.string()))
    want = [(t or "").lower().split() for t in texts]
    assert lengths.tolist() == [len(w) for w in want] and [words[k] for k in places] == sum(want, [])


def test_rounds_cover_every_word():
    batches = [pa.RecordBatch.from_arrays([pa.array(["a b c d e", None, "f", "g h"])], names=["text"])]
    vocabulary = scoring.Vocabulary(list("abcdefgh"))
    seen = [n for turn in range(2) for numbers, places in scoring._windows(vocabulary, batches, turn, 2) for n in numbers[places].tolist()]
    assert sorted(seen) == list(range(1, 9))


def test_rare_words_take_no_lasting_memory():
    """Words made up for the test: however many there are, only their one ending is kept, and each takes one byte."""
    vocabulary = scoring.Vocabulary(["a"])
    numbers = vocabulary.numbers(["a", *(f"rare{k}-xy" for k in range(1000))])
    assert numbers.nbytes == 1001 + 2 * scoring.SIDE and len(set(numbers[3:-2].tolist())) == 1
    assert len(vocabulary) == 1 and len(vocabulary.endings) == 1


def test_language_model_on_odd_documents(odd_docs, no_docs):
    model = scoring.train(odd_docs)
    found = {r.doc_id: r for r in scoring.score_documents(odd_docs, *model).collect()}
    assert (found[0].words, found[0].log_likelihood, found[0].mean_log_likelihood) == (0, 0.0, None)
    assert found[7].words == 40_000 and found[7].log_likelihood < 0
    assert scoring.score_documents(no_docs, *scoring.train(no_docs)).count() == 0
