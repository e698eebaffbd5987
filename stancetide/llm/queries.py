"""Jobs over whole corpus tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.llm import divergence, extraction, language, lines, mixing, packing, quality, scoring, simhash, spans, tokens, topk, urls, whitening
from stancetide.llm.labelled_pages import labelled_pages
from stancetide.llm.tables import corpus_table, written

SEQUENCE_TOKENS = 2048


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], tokens.WORD_BPE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048, as few as possible."""
    docs = corpus_table(spark, tables_dir, "documents")
    pieces = tokens.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose 3-word SimHashes differ in at most 3 bits."""
    docs = corpus_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, shingle=3, radius=3).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out(parts: int, part: int) -> Column:
    """True for documents kept out of training: one part in ``parts``, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    statistics = written(quality.document_statistics(docs), "statistics")
    model = quality.train(statistics, labels.where(~_held_out(3, 1)))
    scored = quality.score_quality(statistics, model)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced version, and how alike they are."""
    docs = corpus_table(spark, tables_dir, "documents")
    return spans.fingerprint_edits(docs, digest=_sha256).withColumnRenamed("edited", "edited_sha256")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector, in steps of 1/1024, along the eight directions in which they vary most.

    Vectors with entries that are null, not finite or beyond a trillion are left out.
    ``deviation`` is null where it is too large for a long.
    """
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < 1e12, F.floor(x.cast("double") * 1024) + 100_000))
    vectors = corpus_table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return whitening.whiten(vectors, 8).withColumn("deviation", F.col("deviation").try_cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = float('infinity'))"
    vectors = corpus_table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    found = topk.top_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of more than 50 words that stand earlier in the corpus."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, least_words=51)


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that smaller languages gain weight and none is lost."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mixing_rates(docs, F.col("lang")).drop("lang")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model trained on the same corpus."""
    docs = corpus_table(spark, tables_dir, "documents")
    return scoring.score_documents(docs, *scoring.train(docs))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extraction.extract_main_text(pages, extraction.train(labelled_pages()))
    return found.withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = [("net", "/", urls.BLOCK), ("example.net", "/en/", urls.ALLOW), ("example.com", "/de/", urls.BLOCK), ("org", "/fr/", urls.ALLOW)]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored page's URL is allowed or blocked, and by which rule."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).drop("url")


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from other sources, and which of them it overuses."""
    return divergence.source_divergence(corpus_table(spark, tables_dir, "documents"), least_docs=30, k=50)


# --- reference SQL (DuckDB, tables registered as views under their names) -------------------

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, decided) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), rest AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r FROM pages
), parts AS (
    SELECT page_id, translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path FROM rest
), decisions AS (
    SELECT page_id, max({'n': length(rule_host || rule_path), 'rule': rule_host || rule_path, 'decided': decided}) AS best
    FROM parts JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path) GROUP BY page_id
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.decided, 'allow') AS verdict FROM parts LEFT JOIN decisions USING (page_id)
"""

SOURCE_VOCABULARIES_SQL = """
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\\x{00}-\\x{40}\\x{5B}-\\x{60}\\x{7B}-\\x{7F}]+')) AS term
    FROM documents
), kept AS (
    SELECT lang, term, count(*) AS n FROM docs GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sizes AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), seen AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), counts AS (
    SELECT seen.lang, seen.source, kept.term, kept.n AS lang_n, coalesce(c.n, 0) AS n
    FROM seen JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM docs GROUP BY ALL) c ON (c.lang, c.source, c.term) = (seen.lang, seen.source, kept.term)
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
           1 + (1000000000 * (lang_n + 5)) // (total + 5 * v) AS q
    FROM counts JOIN sizes USING (lang)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM seen a JOIN seen b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
               FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
      ON (d.lang, d.source, d.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
