"""Turn a table of raw documents into training tokens, stage by stage.

Each stage is a function of ``(spark, docs, folder)`` and works on all documents the
stage before it kept.  ``run`` writes every stage's result as Parquet under the shared
work folder and reads it back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.llm import bpe, jaccard, jobs, mixture, pii, quality
from tickscore.llm.words import word_count
from tickscore.plans.common import materialize, sized_broadcast
from tickscore.session import new_run_folder
from tickscore.sources.logs import read_table


def _nested(docs: DataFrame) -> DataFrame:
    """The key, source and text of each document beside all its columns, so that no name can clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule; a NULL text is too short."""
    return quality.measure(_nested(docs)).where(quality.verdict()).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-duplicates, keep the document with the smallest id.

    Rows equal in id and text count as one.  Rows that share an id but not their text are different
    documents; if they are near-duplicates, one of them is kept.  Rows without an id are all kept.
    """
    grouped = materialize(jaccard.grouped_documents(docs), f"{new_run_folder(spark, 'near_duplicates')}/groups")
    extra = grouped.where("doc_id <> component_id OR doc_id = component_id AND text_hash <> component_text")
    extra = extra.select(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_text")).distinct()
    repeated = grouped.groupBy("doc_id").count().where("count > 1").select("doc_id")
    same = (docs["doc_id"] == extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["extra_text"])
    kept = docs.join(sized_broadcast(extra), same, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    repeated = sized_broadcast(repeated)
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring ``n_chars`` up to date."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share, in training order.

    A document that its source's target cuts enters whole.
    """
    placed = mixture.place(_nested(docs), word_count(F.col("doc")["text"]))
    return mixture.training_order(placed).select("row.*")


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by token ids, one row per chunk of a text."""
    return bpe.encode(docs, bpe.read_ranks(jobs.default_ranks()))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs, results = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{results}/{number}")
    return docs
