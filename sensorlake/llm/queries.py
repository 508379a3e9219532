"""The operators bound to the tables of one folder, as jobs of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    bpe,
    classifier,
    clustering,
    embeddings,
    licenses,
    mixing,
    near_duplicates,
    ranking,
    sharding,
    toxicity,
    url_filter,
)
from sensorlake.llm import quality_rules as rules


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = rules.judge(docs).drop("text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes.

    Sources in name order weigh 3, 1, 2 in turn, and no source is repeated
    more than twice.
    """
    mixed = mixing.mix(table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def vocabulary_file() -> str:
    """The word-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = bpe.read_vocabulary(vocabulary_file())
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = classifier.train(docs, table(spark, folder, "labels"))
    return classifier.score(docs, model).select(
        "doc_id", classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word runs."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), length=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return embeddings.near_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), least=0.95)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, with at most 64 MiB of text in each."""
    return sharding.assign_shards(table(spark, folder, "documents"), limit=64 * 2 ** 20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_notices(table(spark, folder, "documents"))


#: What is known of sites: a verdict for a host with its subdomains, below a path.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by site rules and by what they show of similar pages."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, after ten rounds."""
    return clustering.k_means(table(spark, folder, "embeddings"), k=8, rounds=10, length=64)


def toxic_language(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=10)
