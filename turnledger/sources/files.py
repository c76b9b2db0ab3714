"""File system and Parquet helpers for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from turnledger.sources.workspace import unique_name


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which does not depend on a session's working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def list_date_partitions(spark: SparkSession, table: str) -> dict[str, str]:
    """Map each ISO date string to its partition path for a table partitioned by ``event_date``."""
    days = (name.partition("event_date=")[2] for name in list_names(spark, table))
    return {day: f"{table}/event_date={day}" for day in days if day}


def repartition_by_day(rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance and sort by date for writing: small partitions get one file, large ones are split across tasks."""
    return rows.hint("rebalance", "event_date").sortWithinPartitions(
        "event_date", *sort_by
    )


def append_load(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to a plain Parquet table, under a unique ``load`` subpartition within each partition.

    Spark's append mode would also commit any files a killed job left in the table's shared staging
    folder. Dynamic partition overwrite stages each job separately, and the unique id protects earlier loads.
    """
    writer = rows.withColumn("load", lit(unique_name("load"))).write.partitionBy(
        *partition_by, "load"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema, which works even if it has no data files yet."""
    return spark.read.schema(schema).parquet(path)
