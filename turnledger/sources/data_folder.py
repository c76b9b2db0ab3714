"""A folder that holds the input tables, each as ``<table>.parquet`` (one file or a folder of files)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turnledger.sources import files, schemas


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def check(self) -> None:
        """Raise ``SchemaError`` for missing or mistyped columns. Missing ones would otherwise be read as nulls."""
        for table, columns in schemas.TABLES.items():
            if files.exists(self.spark, self.path(table)):
                actual_dtypes = self.spark.read.parquet(self.path(table)).dtypes
                if missing := {
                    name: dtype
                    for name, dtype in columns.items()
                    if (name, dtype) not in actual_dtypes
                }:
                    raise schemas.SchemaError(
                        f"{self.path(table)} lacks {schemas.to_ddl(missing)}"
                    )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.TABLES[table])).parquet(
            self.path(table)
        )

    @property
    def events(self) -> DataFrame:
        """The append-only log, one row per agent event."""
        return self._read("agent_events")

    @property
    def deliveries(self) -> DataFrame:
        """Raw events from an at-least-once feed that have not yet been ingested into the log."""
        return self._read("event_deliveries")

    @property
    def lines(self) -> DataFrame:
        """The unparsed lines of exported JSON-lines files."""
        return self._read("event_lines")

    @property
    def pricing(self) -> DataFrame:
        """The published USD prices per token, one row per model."""
        return self._read("model_pricing")

    @property
    def price_lists(self) -> DataFrame:
        """Manually edited versions of the price list, in USD per million tokens."""
        return self._read("price_lists")

    @property
    def selections(self) -> DataFrame:
        """Saved filter settings for the summary dashboards."""
        return self._read("saved_selections")

    @property
    def drilldowns(self) -> DataFrame:
        """Requests to drill down into a single session in the forensic dashboards."""
        return self._read("drilldowns")
