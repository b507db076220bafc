"""Prepares a text corpus for training, stage by stage.

A stage takes the documents that its predecessor kept, and what it returns is written and
read again before the next one, so that a failure costs one stage.  All stages but the last
return the columns of the documents; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import scratch_path
from policylens.llm import decontaminate, jobs, overlap_join, segmentations, surrogates, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a model of the table of labels."""
    labels = jobs.table(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels, "toxic", F.lit(True), toxicity.MAX_TRAINING_ROWS))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model, id_col="row").where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate class, with the smallest id.  Rows that share an id
    are told apart by their text."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    classes = overlap_join.near_duplicates(rows, id_col="key")
    others = classes.where("component_id <> key").select("key").distinct()
    return rows.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark passages."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return decontaminate.benchmark_matches(rows, jobs.table(spark, sf_dir, "benchmark"), id_col="row").where("not contaminated").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    changed = surrogates.with_surrogates(docs.select(F.struct("*").alias("row"), "text"), jobs.surrogate_key(spark))
    new = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return changed.select(new.alias("row")).select("row.*").select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword segmentations of every document."""
    return segmentations.sample_segmentations(docs, segmentations.piece_model(), jobs.SAMPLES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("subword segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
