"""Report exports: CSV round trips and typed Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.operators import baseline, cooccurrence, winrate
from roundlens.plans.common import (SQL_FINAL_ITEMS, SQL_LAST, SQL_PRESENCE, facts, output_dir,
                                    sql_with, write_report)
from roundlens.sources import reports


def export_reports_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the final item frequency report (names with commas, quotes,
    curly apostrophes, non-ASCII letters or trailing spaces included) as CSV
    with a header, replacing an earlier one, plus a Parquet copy; return the
    rows read back from the CSV."""
    out = output_dir(spark, out_dir, "exports")
    report = baseline.final_item_frequency(*facts(spark, data_dir)).select("item_name", "cnt")
    reports.write_parquet(report, f"{out}/item_freq_final.parquet")
    reports.write_csv(spark.read.parquet(f"{out}/item_freq_final.parquet"),
                      f"{out}/item_freq_final.csv")
    return reports.read_csv_report(spark, f"{out}/item_freq_final.csv",
                                   "item_name string, cnt bigint")


def table_parquet_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         min_pair_count: int = 20) -> DataFrame:
    """Write the win rate and both pair reports as CSV, with Parquet copies
    that keep the reports' column types.  Returns one row per report with the
    row counts of both copies."""
    rounds, items = facts(spark, data_dir)
    out = output_dir(spark, out_dir, "exports")
    named = {
        "relative_winrate_by_round": winrate.relative_winrate(rounds, items),
        "cooccurrence_final": cooccurrence.cooccurrence_final(rounds, items, min_pair_count),
        "cooccurrence_top3": cooccurrence.cooccurrence_trailing(rounds, items, 3, min_pair_count),
    }
    rows = []
    for name, df in named.items():
        copy = write_report(spark, df, out, name)
        written = reports.read_csv_report(spark, f"{out}/{name}.csv")
        rows.append((name, written.count(), copy.count(), len(copy.columns)))
    return spark.createDataFrame(rows, "report string, csv_rows bigint, parquet_rows bigint, "
                                       "columns int").orderBy(F.asc("report"))


EXPORT_REPORTS_CSV_SQL = sql_with(SQL_LAST, SQL_PRESENCE, SQL_FINAL_ITEMS) + """
SELECT item_name, count(*) AS cnt FROM final_items GROUP BY item_name"""
