"""Named jobs over the text tables of a data folder (``documents``, ``benchmark`` and
``labels``), each with the settings it has in production."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import scratch_path
from policylens.llm import collocations, decontaminate, overlap_join, packing, pages, planes, quality, rules, segmentations, surrogates, toxicity
from policylens.llm.labelled import fold
from policylens.llm.layouts import annotated_pages
from policylens.llm.tokens import tokenizer_file

END_OF_DOCUMENT = 2
SAMPLES = 2
SEQUENCE_IDS = 2048
SEPARATOR = 0


def surrogate_key(spark: SparkSession) -> bytes:
    """The key of the surrogates, from the setting ``spark.policylens.surrogateKey``;
    keep it secret and set it before any real use."""
    return hashlib.blake2b(spark.conf.get("spark.policylens.surrogateKey", "unset").encode(), digest_size=32).digest()


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.  One
    fold in five is kept out of training."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    scores = toxicity.toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents in bit-plane chunks and read them back:
    ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    path = scratch_path(spark, "token-ids")
    planes.write_token_ids(table(spark, sf_dir, "documents"), path, tokenizer_file(), END_OF_DOCUMENT)
    return planes.read_token_ids(spark, path, digest_only=True)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled subword segmentations of every document: ``doc_id``, ``samples``."""
    return segmentations.sample_segmentations(table(spark, sf_dir, "documents"), segmentations.piece_model(), SAMPLES)


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.  One
    fold in three is kept out of training."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(True))
    scores = quality.quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rules_for_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return rules.quality_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    found = table(spark, sf_dir, "pages")
    return pages.extract_main_text(found, annotated_pages(found))


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal data replaced, and ``n_entities``."""
    return surrogates.with_surrogates(table(spark, sf_dir, "documents"), surrogate_key(spark))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the sorted item ids, joined by commas), ``contaminated``, and the
    ``longest`` verbatim match with its places."""
    found = decontaminate.benchmark_matches(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "longest", "longest_item", "longest_start", "longest_item_start")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id``, ``n_shingles``, ``component_id``."""
    return overlap_join.near_duplicates(table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 token ids: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = packing.token_pieces(table(spark, sf_dir, "documents"), tokenizer_file(), SEPARATOR, SEQUENCE_IDS, digest_only=True)
    return packing.pack_pieces(pieces, SEQUENCE_IDS).drop("row")


def collocations_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``."""
    return collocations.collocations(table(spark, sf_dir, "documents"))
