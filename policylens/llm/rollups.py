"""Running token counts by source, language and tokenizer version.

Changes arrive in batches of signed rows: an insert counts as +1, a delete as -1, and a
revision as the old row's delete and the new row's insert.  Counts are additive, so a
batch is reduced to its sums and added to the stored totals; reading them costs the same
after any number of batches.  A batch that was committed before is not applied again, so
it can be replayed after a failure.

The totals have two slots, written in turn, and name the batch that they were last changed
by.  A write that fails leaves the other slot as it was.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.llm.text import Block, per_text
from policylens.llm.tokens import encoder

KEYS = ("source", "lang", "tokenizer")


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every text; null and empty texts have none.  The id column may be a
    struct of all columns to keep."""

    def prepare():
        coder = encoder(tokenizer)

        def work(block: Block):
            return [coder.encode(block)[1].astype(np.int64)]

        return work

    return per_text(docs, id_col, text_col, "n_tokens long", prepare)


STORED = "source string, lang string, tokenizer string, n_docs long, n_tokens long, step long, batch string"


def _file(spark: SparkSession, path: str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    file, files = _file(spark, path)
    return files.exists(file)


def _mark(spark: SparkSession, path: str, batch: str) -> None:
    file, files = _file(spark, f"{path}/committed/{batch}")
    files.create(file, True).close()


def _latest(spark: SparkSession, path: str) -> tuple[DataFrame, int, str | None]:
    """The stored rows, with how many batches they have taken in and the last one's name.  One
    row without counts carries both, so they are known even if no group is left."""
    slots = [spark.read.schema(STORED).parquet(f"{path}/slot-{k}") for k in (0, 1) if _exists(spark, f"{path}/slot-{k}/_SUCCESS")]
    heads = [(head.step, head.batch, k) for k, rows in enumerate(slots) if (head := rows.where("step is not null").first())]
    if not heads:
        return spark.createDataFrame([], STORED), 0, None
    step, batch, k = max(heads)
    return slots[k], step, batch


def commit_batch(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes (``KEYS``, ``sign`` and ``n_tokens``) to the totals in
    ``path``; False if it was committed before.  One batch is committed at a time.  Null keys are
    groups of their own, and a null sign or count adds nothing."""
    spark = changes.sparkSession
    stored, step, last = _latest(spark, path)
    if last is not None:  # it may have stopped just before it was marked
        _mark(spark, path, last)
    if _exists(spark, f"{path}/committed/{batch}"):
        return False
    sums = changes.groupBy(*KEYS).agg(F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("n_docs"),
                                      F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("n_tokens"))
    counts = ["n_docs", "n_tokens"]
    both = stored.where("step is null").select(*KEYS, *counts).unionByName(sums).repartition(*KEYS)
    totals = both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in counts]).where("n_docs <> 0 or n_tokens <> 0")
    head = spark.createDataFrame([(step + 1, batch)], "step long, batch string")
    totals.unionByName(head, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}/slot-{(step + 1) % 2}")
    _mark(spark, path, batch)
    return True


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed
    batches; groups whose documents are all gone are left out.  Without any batch there are
    no rows."""
    return _latest(spark, path)[0].where("step is null").select(*KEYS, "n_docs", "n_tokens")
