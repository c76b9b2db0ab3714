"""Read an externally produced event log and validate its schema."""

from pyspark.sql import DataFrame, SparkSession

from turnledger.sources import files, schemas


def log_columns_sql(source_df: DataFrame) -> list[str]:
    """Return SQL expressions that map a source table to the event log's eleven columns.

    Also accepts warehouse exports that name the time column ``timestamp``, store it as UTC without
    a time zone, or store the JSON columns as variants, structs or maps.
    """
    actual_dtypes = dict(source_df.dtypes)
    select_exprs, errors = [], []
    for name, expected_type in schemas.EVENTS.items():
        source_column = (
            "timestamp" if name == "event_time" and name not in actual_dtypes else name
        )
        actual_type = actual_dtypes.get(source_column)
        if actual_type is None:
            errors.append(f"{name} is missing")
        elif actual_type == expected_type:
            select_exprs.append(f"`{source_column}` AS {name}")
        elif actual_type == "timestamp_ntz" and expected_type == "timestamp":
            epoch_micros_sql = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{source_column}`)"
            select_exprs.append(f"timestamp_micros({epoch_micros_sql}) AS {name}")
        elif name in schemas.DOCUMENT_COLUMNS and actual_type.startswith(
            ("variant", "struct", "map")
        ):
            select_exprs.append(f"to_json({name}) AS {name}")
        else:
            errors.append(f"{name} is {actual_type}, not {expected_type}")
    if errors:
        raise schemas.SchemaError(f"Not an agent event log: {'; '.join(errors)}")
    return select_exprs


def enforce_log_schema(source_df: DataFrame) -> DataFrame:
    """Conform ``source_df`` to the event log schema, or raise a ``SchemaError`` listing every mismatch."""
    return source_df.selectExpr(*log_columns_sql(source_df))


def relation_sql(spark: SparkSession, source: str) -> str:
    """Return the SQL identifier for a source: a Parquet path if it contains a slash, otherwise a catalog table."""
    return (
        f"parquet.`{files.qualify_path(spark, source).replace('`', '``')}`"
        if "/" in source
        else source
    )


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet path or a catalog table."""
    return spark.table(relation_sql(spark, source))


def read_event_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the event log from a Parquet path or a catalog table and validate its schema."""
    return enforce_log_schema(read_source(spark, source))
