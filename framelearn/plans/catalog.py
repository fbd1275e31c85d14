"""The input tables as named session tables, with their shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from framelearn.plans import tumour
from framelearn.sources.tables import read_table, register, shape_row

# The raw inputs of the jobs, in the order they are reported.
TABLES = ["tumour_samples", "hourly_rentals", "card_customers", "incident_reports",
          "digit_rows", "idx_files", "libsvm_lines", "rating_lines"]


def register_inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Register every input table under its name for ``spark.sql``.

    ``tumour_samples`` is registered typed, so '?' in ``bn`` reads as null.
    """
    frames = {}
    for name in TABLES:
        df = read_table(spark, input_dir, name)
        if name == tumour.TABLE:
            df = tumour.typed_rows(df)
        frames[name] = register(df, name)
    return frames


def table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row count, column count and complete-row count of each input table.

    Each table is scanned once; the eight one-row results are concatenated.
    """
    frames = register_inputs(spark, input_dir)
    rows = [shape_row(spark.table(name), name) for name in frames]
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw tables registered under their own names.

# Column names of each input table, in table order.
TABLE_COLUMNS = {
    "tumour_samples": ["scn", "ct", "ucs", "ucs2", "ma", "secz", "bn", "bc", "nn", "mit", "class"],
    "hourly_rentals": ["instant", "station_id", "dteday", "season", "yr", "mnth", "hr", "holiday",
                       "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
                       "casual", "registered", "cnt"],
    "card_customers": ["cust_id", "balance", "balance_frequency", "purchases", "oneoff_purchases",
                       "installments_purchases", "cash_advance", "purchases_frequency",
                       "oneoff_purchases_frequency", "purchases_installments_frequency",
                       "cash_advance_frequency", "cash_advance_trx", "purchases_trx", "credit_limit",
                       "payments", "minimum_payments", "prc_full_payment", "tenure"],
    "incident_reports": ["incident_id", "reported_at", "category", "descript", "day_of_week",
                         "district", "resolution", "address", "x", "y"],
    "digit_rows": ["label"] + [f"pixel{i}" for i in range(784)],
    "idx_files": ["path", "modified", "length", "content"],
    "libsvm_lines": ["line_id", "line"],
    "rating_lines": ["file_path", "line_no", "line"],
}


def _shape_sql(name: str, columns: list[str]) -> str:
    source = tumour.TUMOUR_TYPED_ROWS if name == tumour.TABLE else name
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in columns)
    return (f"SELECT '{name}' AS table_name, count(*) AS n_rows, CAST({len(columns)} AS INTEGER) AS n_columns, "
            f"count(*) FILTER (WHERE {complete}) AS n_complete FROM ({source})")


TABLE_SHAPES = "\nUNION ALL\n".join(_shape_sql(n, TABLE_COLUMNS[n]) for n in TABLES)
