"""Result exports: the study's CSV tables and the dashboard's JSON documents.

Every export replaces its folder.  The returned table lists each folder with
the number of data rows read back from it, so the report proves what was
written rather than what was meant to be written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.config import table_path
from policylens.operators.prepare import sort_by_time
from policylens.plans import rates, study, study_stats
from policylens.plans.inputs import with_ctes
from policylens.plans.study import STUDY_MERGED_CTES
from policylens.sources.sinks import csv_sink, json_sink


def _written(spark: SparkSession, folders: Mapping[str, str], fmt: str) -> DataFrame:
    parts = []
    for name, path in folders.items():
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        back = reader.format(fmt).load(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_study_csv(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table as ``<root>/<name>`` CSV with a header row and return the
    row counts read back."""
    folders = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        csv_sink(df, path)
        folders[name] = path
    return _written(spark, folders, "csv")


def study_csv_tables(merged: DataFrame, impact: DataFrame) -> dict[str, DataFrame]:
    """The four result tables of the study, under their export folder names; the merged
    table in date order."""
    return {
        "merged_analysis": sort_by_time(merged.select(*study.MERGED_COLUMNS), "obs_date"),
        "cut_impact_analysis": impact.select(*study.IMPACT_COLUMNS),
        "correlation_results": study_stats.pearson_pairwise_of(merged),
        "regression_parameters": study_stats.ols_parameter_table_of(merged),
    }


def export_study_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged table, cut impact, correlations and regression parameters as CSV
    folders with a header, replacing earlier output."""
    merged = study.stored_merged(spark, data_dir)
    impact = study.event_impact(merged, by=["authority"], rule="month_start")
    return write_study_csv(spark, study_csv_tables(merged, impact), table_path(spark, "study_csv"))


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures as JSON documents (one per row), one folder per
    figure, replacing earlier output."""
    figures = {
        "latest_snapshot": rates.latest_snapshot(spark, data_dir),
        "quarterly_sample": rates.quarterly_sample(spark, data_dir),
        "monthly_events": rates.monthly_events(spark, data_dir),
        "cumulative_cut": rates.cumulative_cut(spark, data_dir),
        "annotated_series": rates.annotated_series(spark, data_dir),
        "impact_bars": study_stats.impact_bars(spark, data_dir),
        "horizon_scorecard": study_stats.horizon_scorecard(spark, data_dir),
        "regime_comparison": study_stats.regime_comparison(spark, data_dir),
        "scatter_points": study_stats.scatter_points(spark, data_dir),
        "trend_lines": study_stats.trend_lines(spark, data_dir),
        "significance_labels": study_stats.significance_labels(spark, data_dir),
        "run_summary": study_stats.run_summary(spark, data_dir),
    }
    root = table_path(spark, "dashboard_json")
    folders = {}
    for name, df in figures.items():
        path = f"{root}/{name}"
        json_sink(df, path)
        folders[name] = path
    return _written(spark, folders, "json")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): rows written per folder.
# ---------------------------------------------------------------------------

EXPORT_STUDY_CSV_SQL = with_ctes(*STUDY_MERGED_CTES, body="""
SELECT 'merged_analysis' AS output, count(*) AS row_count FROM merged
UNION ALL SELECT 'cut_impact_analysis', count(*) FROM cut_events
UNION ALL SELECT 'correlation_results', CAST(12 AS BIGINT)
UNION ALL SELECT 'regression_parameters', CAST(4 AS BIGINT)""")
