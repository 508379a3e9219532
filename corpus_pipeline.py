"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table; :func:`run`
writes it to the shared folder and hands it to the next stage.  All stages but
the last keep the columns of the documents and whatever else came with them.
Null texts and sources, repeated rows and empty tables are allowed everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, classifier, mixing, near_duplicates, quality_rules
from sensorlake.llm.queries import table, vocabulary_file
from sensorlake.llm.storage import materialize


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Id and text next to the whole row, so that added columns replace none."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.judge(_whole_rows(docs)).where("kept").select("_row.*")


def drop_low_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier takes for good.

    It learns from all labelled documents of the folder, including those that
    the rules have dropped.
    """
    model = classifier.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return classifier.score(_whole_rows(docs), model).where("predicted = 1").select("_row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows (``_doc``), each with a number of its own: ids may be null or shared by different texts."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("_row"),
                                   F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")), "rows")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Only texts count: a text is kept whatever other text has its id, and rows
    without words are no copies of each other.
    """
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), F.col("_doc.text").alias("text")))
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    rows = _numbered(docs)
    copies = mixing.mix(rows.select(F.col("_row").alias("doc_id"), F.col("_doc.text").alias("text"),
                                    F.col("_doc.source").alias("source"))).where("copies > 0")
    return rows.join(copies.select(F.col("doc_id").alias("_row"), "copies"), "_row").select(
        "_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids, packed as unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.read_vocabulary(vocabulary_file()))


STAGES = [
    ("quality rules", drop_junk),
    ("quality classifier", drop_low_scores),
    ("near-duplicates", drop_copies),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
