"""Load CSV files into typed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from steadydose.sources.csv_files import CsvFiles
from steadydose.sources.warehouse import Warehouse


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that stores records rejected from ``table_name``."""
    return f"{table_name}_quarantine"


@dataclass(frozen=True)
class CsvLoader:
    """Loads a set of CSV files into a target table."""

    files: CsvFiles
    table: str
    schema: StructType

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the target table and its quarantine table, and return the target table.

        Each write is atomic, so an interrupted load is safe to retry.
        """
        warehouse.write(quarantine_table_name(self.table), self.files.rejected_lines())
        warehouse.write(self.table, self.files.rows(self.schema))
        return warehouse.read(self.table)

    def account(self, warehouse: Warehouse) -> DataFrame:
        """Return a one-row summary reconciling source record counts with loaded and rejected rows."""
        table_df = warehouse.read(self.table)
        rejected_df = warehouse.read(quarantine_table_name(self.table))
        row_count = F.count("*")
        null_count = sum(row_count - F.count(name) for name in table_df.columns)
        stats_df = table_df.agg(
            row_count.alias("loaded_rows"), null_count.alias("null_cells")
        )
        file_count, record_count = (
            lit(count).cast("bigint") for count in self.files.counts()
        )
        return stats_df.select(
            lit(self.table).alias("table_name"),
            file_count.alias("files"),
            record_count.alias("data_lines"),
            rejected_df.agg(row_count).scalar().alias("rejected_lines"),
            "loaded_rows",
            "null_cells",
        )
