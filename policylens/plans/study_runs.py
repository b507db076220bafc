"""The two whole versions of the study, from raw files to written results.

Both ingest the raw tables (writing clean and quarantine tables), build the
merged table for the study rate-setter and index and materialise it, then
compute and write every statistic and the CSV exports.  The materialised
merged table is keyed by a fingerprint of the input files, so a restart after
a failure reuses it instead of rebuilding it, while changed inputs rebuild.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import table_path
from policylens.operators.summary import row_counts
from policylens.operators.timeseries import regularize, trend_cycle
from policylens.plans import ingest, study, study_stats
from policylens.plans.exports import study_csv_tables, write_study_csv
from policylens.plans.inputs import STUDY_AUTHORITY, STUDY_INDEX, clean_index
from policylens.sources.sinks import materialize
from policylens.sources.tables import raw_table, read_table


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")))


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str], *params: object) -> str:
    """Hash of the input files' paths, sizes and modification times plus the job
    parameters; it names the materialised tables of one input state."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [str(p) for p in params]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()[:16]


def _merged_materialised(spark: SparkSession, data_dir: str, first: str) -> DataFrame:
    key = input_fingerprint(spark, data_dir, ["policy_rates", "index_levels"], STUDY_AUTHORITY, STUDY_INDEX, first)
    path = table_path(spark, f"study_merged/{key}")
    if _exists(spark, path):
        return read_table(spark, path)
    rates = ingest.ingest_policy_rates(spark, data_dir).filter(F.col("authority") == STUDY_AUTHORITY)
    index = ingest.ingest_index_levels(spark, data_dir).filter(F.col("index_id") == STUDY_INDEX)
    merged = study.merged_table(rates, study.index_monthly_stats(index, first=first), first=first)
    return materialize(merged, path)


def _index_trend(index: DataFrame) -> DataFrame:
    grid = regularize(index, ["index_id"], "level_date", ["close"])
    return trend_cycle(grid, ["index_id"], "grid_date", "close", 7).select("grid_date", "close", "trend_cycle")


def _write_all(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        materialize(df, f"{root}/{name}")


def write_study(spark: SparkSession, merged: DataFrame, index: DataFrame, name: str) -> DataFrame:
    """All results of the original study under ``name``, and four CSV outputs under
    ``<name>_csv``, from its merged table and index.  Returns the cut-impact rows."""
    impact = materialize(study.event_impact(merged, by=["authority"], rule="month_start")
                         .select(*study.IMPACT_COLUMNS), table_path(spark, f"{name}/cut_impact_analysis"))
    _write_all(spark, table_path(spark, name), {
        "pearson_pairwise": study_stats.pearson_pairwise_of(merged),
        "spearman_pairwise": study_stats.spearman_pairwise_of(merged),
        "ols_parameter_table": study_stats.ols_parameter_table_of(merged),
        "ols_predictions": study_stats.ols_predictions_of(merged),
        "cut_class_summary": study_stats.cut_class_summary_of(merged),
        "trend_cycle_7": _index_trend(index),
        "anova_change_type": study_stats.anova_change_type_of(merged),
        "tukey_change_type": study_stats.tukey_change_type_of(merged),
    })
    write_study_csv(spark, study_csv_tables(merged, impact), table_path(spark, f"{name}_csv"))
    return impact


def rate_cut_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original study: NULL first returns, month-start horizons, pairwise
    correlations, the regression, cut summaries, trend-cycle, ANOVA and Tukey,
    and four CSV outputs.  Returns the cut-impact rows."""
    return write_study(spark, _merged_materialised(spark, data_dir, "null"), clean_index(spark, data_dir, STUDY_INDEX), "study")


def study_from_csv(spark: SparkSession, rates_path: str, levels_path: str) -> DataFrame:
    """The same study from two CSV files or folders with a header row.  A record that
    doesn't fit is set aside and the run goes on.  Returns the stored merged table, which
    is also exported as CSV in date order."""
    rates = ingest.store_policy_rates(spark, ingest.store_csv(spark, rates_path, "policy_rates"))
    levels = ingest.store_index_levels(spark, ingest.store_csv(spark, levels_path, "index_levels"))
    index = levels.filter(F.col("index_id") == STUDY_INDEX)
    merged = materialize(study.merged_table(rates.filter(F.col("authority") == STUDY_AUTHORITY), study.index_monthly_stats(index)),
                         table_path(spark, "study_from_csv/merged_analysis"))
    write_study(spark, merged, index, "study_from_csv")
    return merged.select(*study.MERGED_COLUMNS)


def rate_cut_study_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second study: zero-filled first returns, day-band horizons, listwise
    correlations, regression with predictions, the cut event summary and five
    CSV outputs; reports input row counts and the run summary.  Returns the
    day-band cut-impact rows."""
    counts = row_counts({n: raw_table(spark, data_dir, n) for n in ("policy_rates", "index_levels")})
    materialize(counts, table_path(spark, "study_band/input_row_counts"))
    merged = _merged_materialised(spark, data_dir, "zero")
    impact = materialize(study.event_impact(merged, by=["authority"], rule="day_band")
                         .select(*study.IMPACT_COLUMNS), table_path(spark, "study_band/cut_impact_analysis"))
    month_start = study.event_impact(merged, by=["authority"], rule="month_start")
    predictions = study_stats.ols_predictions_of(merged)
    _write_all(spark, table_path(spark, "study_band"), {
        "pearson_listwise": study_stats.pearson_listwise_of(merged),
        "ols_parameter_table": study_stats.ols_parameter_table_of(merged),
        "cut_event_summary": study_stats.cut_event_summary_of(merged),
        "run_summary": study_stats.run_summary_of(merged, month_start),
    })
    tables = {
        "merged_analysis": merged.select(*study.MERGED_COLUMNS),
        "cut_impact_analysis": impact,
        "correlation_results": study_stats.pearson_listwise_of(merged),
        "regression_parameters": study_stats.ols_parameter_table_of(merged),
        "predictions": predictions,
    }
    write_study_csv(spark, tables, table_path(spark, "study_band_csv"))
    return impact


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the rows the two studies return.  The zero rule of
# the second study changes returns and volatility, not the monthly mean levels
# its day-band impact is built from.
# ---------------------------------------------------------------------------

RATE_CUT_STUDY_SQL = study.EVENT_IMPACT_MONTH_START_SQL
RATE_CUT_STUDY_BAND_SQL = study.EVENT_IMPACT_DAY_BAND_SQL
