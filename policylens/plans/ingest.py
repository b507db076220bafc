"""Ingest jobs: raw tables to curated tables plus quarantine tables.

Each job writes its clean table and its quarantine table under the session's
checkpoint directory (``<dir>/policylens/<name>``), replacing any earlier
version, and returns the clean table read back from the files.  The output is
a pure function of the input rows, so a rerun after a stop writes the same
table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policylens.config import remove_own_folder, table_path
from policylens.operators.curate import (
    DELIVERY_ORDER,
    PRICE_COLUMNS,
    clean_index_levels,
    clean_policy_rates,
    clean_securities,
    combine_deliveries,
    curate_prices,
    validate_prices,
)
from policylens.plans.inputs import CURATED_PRICES_SQL
from policylens.sources.schemas import DAILY_PRICES, RAW_SCHEMAS
from policylens.sources.sinks import materialize
from policylens.sources.tables import REJECTED, csv_scan, raw_table


def _write_pair(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    materialize(quarantine, table_path(spark, f"{name}_quarantine"))
    return materialize(clean, table_path(spark, name))


def ingest_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated prices: rows with a weekday trade date and a positive close, the
    latest delivery per security and trading day.  Invalid rows go to
    ``curated_prices_quarantine`` with a reason.  The curated table is stored
    partitioned by trade month, the layout that ``upsert_prices`` and the
    streaming ingest update in place.  Jobs read it instead of the deliveries once the
    session names it (see ``inputs.curated_prices``)."""
    valid, quarantine = validate_prices(raw_table(spark, data_dir, "daily_prices"))
    materialize(quarantine, table_path(spark, "curated_prices_quarantine"))
    path = table_path(spark, "curated_prices")
    write_partitioned_prices(combine_deliveries(valid), path)
    return read_partitioned_prices(spark, path)


def store_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a CSV file or folder as the raw table ``name``.  Records that don't fit its
    schema go to ``<name>_csv_quarantine`` with a reason; the others are returned."""
    parsed = materialize(csv_scan(spark, path, RAW_SCHEMAS[name]), table_path(spark, f"{name}_csv"))
    materialize(parsed.filter(F.col(REJECTED).isNotNull()).select(
        REJECTED, F.lit("record does not fit the schema").alias("reason")), table_path(spark, f"{name}_csv_quarantine"))
    return parsed.filter(F.col(REJECTED).isNull()).drop(REJECTED)


def store_index_levels(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Clean index levels of a raw table, stored beside the rejected rows."""
    return _write_pair(spark, "index_levels_clean", *clean_index_levels(raw))


def store_policy_rates(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Clean rate observations of a raw table, stored beside the rejected rows."""
    return _write_pair(spark, "policy_rates_clean", *clean_policy_rates(raw))


def ingest_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean benchmark index levels, one row per index and trading day."""
    return store_index_levels(spark, raw_table(spark, data_dir, "index_levels"))


def ingest_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean policy-rate observations, one row per rate-setter and date."""
    return store_policy_rates(spark, raw_table(spark, data_dir, "policy_rates"))


def ingest_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security master with trimmed names and each venue's currency and
    rate-setter attached."""
    clean, quarantine = clean_securities(raw_table(spark, data_dir, "securities"),
                                         raw_table(spark, data_dir, "venues"))
    return _write_pair(spark, "security_master", clean, quarantine)


# ---------------------------------------------------------------------------
# Incremental merge of later deliveries
# ---------------------------------------------------------------------------

# The curated table is stored partitioned by trade month so that a batch of
# deliveries rewrites only the months it touches.
PARTITION = "trade_month"
# Deliveries before this instant form the initial curated table; later ones
# arrive as the batch (UTC).
UPSERT_SPLIT = "2022-01-01 00:00:00"


def _by_month_and_security(df: DataFrame) -> DataFrame:
    """Range-partition rows on (trade month, security) before a month-partitioned
    write: each task then covers a narrow, contiguous key range and writes one
    or two files instead of one file per month it happens to hold, and the
    files are ordered for pruning on both columns."""
    return df.repartitionByRange(PARTITION, "security_id").sortWithinPartitions(PARTITION, "security_id",
                                                                                 "trade_date")


def write_partitioned_prices(curated: DataFrame, path: str) -> None:
    """Store curated prices partitioned by trade month, replacing the table."""
    rows = _by_month_and_security(curated.withColumn(PARTITION, F.date_format("trade_date", "yyyyMM")))
    rows.write.mode("overwrite").partitionBy(PARTITION).parquet(path)


PARTITIONED_PRICES = T.StructType(DAILY_PRICES.fields + [T.StructField(PARTITION, T.StringType())])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType = PARTITIONED_PRICES) -> DataFrame:
    """A table stored by trade month, by default curated prices, with its partition column
    kept as text."""
    return spark.read.schema(schema).parquet(path)


def read_partitioned_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path).select(*PRICE_COLUMNS)


def merge_deliveries(target: DataFrame, batch: DataFrame, any_order: bool = False) -> DataFrame:
    """For each (security_id, trade_date) keep the target row unless one of the batch's
    deliveries was received later or the target has none; ``touched`` marks the keys of the batch.

    With ``any_order``, rows received at the same time are compared by their values, as
    within one batch, so that it doesn't matter how rows are split into batches.

    Rows are dealt out by trade month and security, as the table is stored.  They are grouped
    and written in that order, so one shuffle serves both."""
    month = F.date_format("trade_date", "yyyyMM").alias(PARTITION)
    tagged = (target.select(*PRICE_COLUMNS, F.lit(False).alias("_new"))
              .unionByName(batch.select(*PRICE_COLUMNS, F.lit(True).alias("_new"))).select("*", month))
    first, *others = DELIVERY_ORDER
    order = DELIVERY_ORDER if any_order else [first, (~F.col("_new")).alias("_stored"), *others]
    latest = tagged.repartitionByRange(PARTITION, "security_id").groupBy(PARTITION, "security_id", "trade_date").agg(
        F.max(F.struct(*order)).alias("_latest"), F.max("_new").alias("touched"))
    return latest.select(PARTITION, "security_id", "trade_date", "_latest.*", "touched").select(*PRICE_COLUMNS, "touched", PARTITION)


def upsert_prices(spark: SparkSession, target_path: str, batch_raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge a batch of raw deliveries into the partitioned curated table at
    ``target_path`` in place.

    Invalid batch rows go to ``quarantine_path``.  Only the trade months the
    batch touches are read (dynamic partition pruning through the semi-join on
    the partition column) and rewritten (dynamic partition overwrite); other
    months are left untouched.  The merged months are staged under the
    checkpoint directory first, because a table cannot be overwritten while it
    is being read.  Applying the same batch again rewrites identical months."""
    valid, quarantine = validate_prices(batch_raw)
    materialize(quarantine, quarantine_path)
    _, staging = merge_into_curated(spark, target_path, valid)
    remove_own_folder(spark, staging)
    return read_partitioned_prices(spark, target_path)


def merges_folder(target_path: str) -> str:
    """Where merges into a table keep the months they are about to replace."""
    return f"{target_path}.merges/policylens-scratch"


def replace_months(spark: SparkSession, staging: str, target_path: str, schema: T.StructType = PARTITIONED_PRICES) -> None:
    """Put staged months in place of the table's, then mark the staging folder as applied."""
    (read_partitioned(spark, staging, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(target_path))
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging, "_APPLIED")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()


def finish_interrupted_merge(spark: SparkSession, target_path: str, schema: T.StructType = PARTITIONED_PRICES) -> None:
    """Replacing a month removes its old files before the new ones are in place.  If a
    process ended in between, its staged months are complete but not marked as applied;
    they are put in place now, before anything else is merged."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(merges_folder(target_path))
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(root) if files.exists(root) else []:
        folder = status.getPath()
        if files.exists(path(folder, "_SUCCESS")) and not files.exists(path(folder, "_APPLIED")):
            replace_months(spark, folder.toString(), target_path, schema)


def merge_into_curated(spark: SparkSession, target_path: str, batch: DataFrame, any_order: bool = False) -> tuple[DataFrame, str]:
    """Merge valid deliveries into the partitioned curated table.

    Returns the post-merge rows of the keys the batch touched, read from the
    staging folder so they stay readable after the table changes, and that
    folder, which the caller removes when it no longer needs those rows."""
    finish_interrupted_merge(spark, target_path)
    months = batch.select(F.date_format("trade_date", "yyyyMM").alias(PARTITION)).distinct()
    current = read_partitioned(spark, target_path).join(F.broadcast(months), on=PARTITION, how="left_semi")
    staging = f"{merges_folder(target_path)}/{uuid.uuid4().hex}"
    merge_deliveries(current, batch, any_order).write.partitionBy(PARTITION).parquet(staging)
    replace_months(spark, staging, target_path)
    staged = read_partitioned(spark, staging, T.StructType([*PARTITIONED_PRICES.fields, T.StructField("touched", T.BooleanType())]))
    return staged.filter("touched").select(*PRICE_COLUMNS), staging


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from deliveries before the split instant, then
    merge every later delivery into it in place; returns the whole table."""
    raw = raw_table(spark, data_dir, "daily_prices")
    split = F.to_timestamp(F.lit(UPSERT_SPLIT + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    target_path = table_path(spark, "curated_prices_partitioned")
    initial, _ = curate_prices(raw.filter(F.col("received_at") < split))
    write_partitioned_prices(initial, target_path)
    return upsert_prices(spark, target_path, raw.filter(F.col("received_at") >= split),
                         table_path(spark, "curated_prices_batch_quarantine"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): the merged table equals curation of the whole feed.
# ---------------------------------------------------------------------------

UPSERT_DAILY_PRICES_SQL = CURATED_PRICES_SQL
