"""Inventory job: summarise a log store from its file listing, without reading the log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.listing import build_folder_inventory, compute_inventory_totals
from tallyard.scratch import checkpoint
from tallyard.sinks.files import write_csv, write_table
from tallyard.sources.store_listing import list_log_store

LISTING_TABLE = "file_listing.parquet"
FOLDER_INVENTORY_TABLE = "folder_inventory.parquet"
TOTALS_FILE = "inventory_totals.csv"


def run(
    spark: SparkSession, root: str, output_dir: str, use_hadoop_client: bool = False
) -> DataFrame:
    """Write file paths and sizes, the folder inventory and totals; return the folder inventory.

    The store is listed once, so the three outputs are consistent even while new logs arrive. Paths
    are relative to ``root``. A store with no application folders yields no rows; a missing store
    raises an error.
    """
    listing = checkpoint(list_log_store(spark, root, use_hadoop_client))
    file_path = F.concat(F.lit("/"), "folder", F.lit("/"), "name").alias("file_path")
    files = listing.filter(F.col("name").isNotNull()).select(file_path, "size_bytes")
    write_table(files, output_dir, LISTING_TABLE)
    inventory = write_table(
        build_folder_inventory(listing), output_dir, FOLDER_INVENTORY_TABLE
    )
    write_csv(compute_inventory_totals(inventory), output_dir, TOTALS_FILE)
    return inventory
