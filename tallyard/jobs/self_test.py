"""Smoke test to verify that a new cluster can run this library before processing real data."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyard.scratch import checkpoint


def run(spark: SparkSession, num_rows: int = 1_000) -> dict[str, bool]:
    """Run checks on generated data and return a pass/fail result for each capability."""
    df = spark.range(num_rows)
    doubled_evens = df.where(F.col("id") % 2 == 0).select(
        (F.col("id") * 2).alias("doubled")
    )
    (sql_count,) = spark.sql("SELECT count(*) FROM {numbers}", numbers=df).first()
    (doubled_sum,) = doubled_evens.agg(F.sum("doubled")).first()
    round_trip_df = df.mapInPandas(lambda batches: batches, df.schema)
    return {
        "dataframes": df.count() == num_rows,
        "sql": sql_count == num_rows,
        "expressions": doubled_sum == 2 * sum(range(0, num_rows, 2)),
        "shared folder": checkpoint(df).count() == num_rows,
        "python workers": round_trip_df.count() == num_rows,
    }
