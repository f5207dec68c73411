"""Ready-made runs of the text operators over the stored tables.

Each function takes the session and the folder of input tables, applies one
operator to its whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import (clusters, decontamination, inner_products, languages, mixing, neighbours,
                            personal_data, phrases, repeated_passages as repeats, secret_scan, simhash,
                            token_counts, toxicity)
from pagepulse.llm.shared import fold, read_table, sampled_each, span_text

# Most labelled texts a classifier is fitted on; more rows hardly change it.
TOXICITY_EXAMPLES = 8000
TOXIC_FROM = 0.3
EXAMPLES_OF_LANGUAGE = 3000
CONTEXT_TOKENS = 2048


def fit_toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents outside fold 2
    of 4.  At most ``TOXICITY_EXAMPLES`` labels are used, picked by hash."""
    labels = (read_table(spark, root, "labels")
              .where((fold("doc_id", 4) != 2) & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXICITY_EXAMPLES))
    texts = read_table(spark, root, "documents").select("doc_id", "text").where("text is not null")
    return toxicity.fit_toxicity(texts.join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (fit_toxicity_model(spark, root).score(docs)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def token_count_report(spark: SparkSession, root: str, vocabulary: str = "word_bpe_49k.json",
                       folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's
    context: doc_id, n_bytes, n_tokens, over_limit.

    ``folder`` holds the vocabulary files; TOKENIZER_DIR names it by default.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, definition)
            .select("doc_id", "tokens.n_bytes", "tokens.n_tokens",
                    (F.col("tokens.n_tokens") > CONTEXT_TOKENS).alias("over_limit")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, with the whole mixture found:
    doc_id, held_out, lang_pred, score, langs, shares.

    Learned from the documents outside fold 0 of 5 that name their language,
    about ``EXAMPLES_OF_LANGUAGE`` of each language at most, picked by hash.
    """
    docs = read_table(spark, root, "documents")
    known = docs.where((fold("doc_id", 5) != 0) & F.col("lang").isNotNull())
    picked = sampled_each(known, "doc_id", "lang", EXAMPLES_OF_LANGUAGE)
    return (languages.fit_languages(picked).identify(docs.select("doc_id", "text"))
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                    F.col("language.lang").alias("lang_pred"), "language.score", "language.langs",
                    "language.shares"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash over four-word
    shingles, at most four bits apart: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a benchmark passage, with the passage: doc_id,
    item_id.  Clean documents have no row."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources takes from every document: doc_id,
    size, source_size, target, taken."""
    mixed = mixing.mix(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.repeats")).alias("taken"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, how many spans of each kind the rules found, a digest of those
    spans, and all spans as text."""
    def count(kind: str):
        return F.size(F.filter("found.rules", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(span_text("found.rules"), 256).alias("base_sha256"),
                        span_text("found.spans").alias("spans"))


def fit_personal_data_tagger(docs: DataFrame) -> personal_data.CharTagger | None:
    return personal_data.fit_tagger(docs)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, fit_personal_data_tagger(docs))
    return _span_report(found, personal_data.KINDS)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex,
    base_sha256, spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    identifiers = secret_scan.common_identifiers(docs)
    return _span_report(secret_scan.find_secrets(docs, identifiers), secret_scan.KINDS[:3])


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every 50th one: query_id, rank,
    vec_id, score."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), "vec_id % 50 = 0")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur
    elsewhere too: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                F.sha2("kept", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Up to 2000 phrases of two or three words in each language whose words
    belong together: lang, rank, phrase, a, l, r, n, score."""
    return phrases.collocations(read_table(spark, root, "documents").select("lang", "text"))


def highest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty other embeddings of highest inner product with every 20th
    one: query_id, rank, vec_id, score."""
    return inner_products.highest_products(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in one of sixteen clusters: vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256."""
    return clusters.centroid_clusters(read_table(spark, root, "embeddings"))
