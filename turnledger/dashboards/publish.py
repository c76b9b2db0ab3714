"""Publish dashboard panels for a front end to read."""

from pyspark.sql import DataFrame, SparkSession

from turnledger.operators.frames import run_concurrently
from turnledger.sources.batch_tables import AppliedBatches
from turnledger.sources.files import read_stored


def publish_panels(output: str, **panels: DataFrame) -> dict[str, DataFrame]:
    """Write the panels as Parquet, replacing the previous refresh under ``output``, and return the stored panels.

    Readers switch to the new panels atomically. Until then, or if any panel fails, they see the previous refresh.
    """
    spark = next(iter(panels.values())).sparkSession
    with AppliedBatches(spark, output).adding("refresh") as refresh_dir:
        run_concurrently(
            spark,
            lambda name: panels[name].write.parquet(f"{refresh_dir}/{name}"),
            panels,
        )
    return {
        name: read_stored(spark, f"{refresh_dir}/{name}", panel.schema)
        for name, panel in panels.items()
    }


def read_panel(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a panel from the latest complete refresh under ``output``."""
    refresh_dirs = AppliedBatches(spark, output).folders
    if not refresh_dirs:
        raise FileNotFoundError(f"No refresh has been published to {output}")
    return spark.read.parquet(f"{refresh_dirs[-1]}/{name}")
