"""Helpers for tables and views in the Spark catalog. Names may be qualified and backtick-quoted."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, sequence
from pyspark.sql.types import StructType

from celltrail.feed import FEED_COLUMNS
from celltrail.functions.columns import quote_identifier
from celltrail.sources.files import Location, write_folder

# Table property that stores the ID of the Spark application that created the table.
CREATED_IN_PROPERTY = "celltrail.createdIn"

_NAME_PART_PATTERN = r"`(?:[^`]|``)+`|[^.`]+"


def split_qualified_name(name: str) -> list[str]:
    """Split a qualified name such as ``school.`class 7``` into its unquoted parts."""
    if not re.fullmatch(
        rf"(?:{_NAME_PART_PATTERN})(?:\.(?:{_NAME_PART_PATTERN}))*", name
    ):
        raise ValueError(f"{name!r} is not a table name")
    return [
        part[1:-1].replace("``", "`") if part[0] == "`" else part
        for part in re.findall(_NAME_PART_PATTERN, name)
    ]


def quote_qualified_name(name: str, suffix: str = "") -> str:
    """Quote a qualified name for use in SQL, appending an optional suffix to its last part."""
    *qualifiers, table = split_qualified_name(name)
    return quote_identifier(*qualifiers, table + suffix)


def get_feed_table_name(table: str) -> str:
    """Return the name of a table's change feed: ``<table>_changes`` in the same database."""
    return quote_qualified_name(table, "_changes")


def generate_unique_table_name(table: str, label: str) -> str:
    """Generate a unique name, ``<table>_<label>_<id>``, in the same database as the table."""
    return quote_qualified_name(table, f"_{label}_{uuid.uuid4().hex[:12]}")


def publish_changes(changes: DataFrame, table: str) -> DataFrame:
    """Create or replace the temp view ``V_CHANGE_<table>`` over the changes, and return it as a DataFrame."""
    view_name = quote_identifier(f"V_CHANGE_{table}")
    changes.createOrReplaceTempView(view_name)
    return changes.sparkSession.table(view_name)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist, with its managed tables stored at ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(name)} {_location_clause(spark, location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | None = None,
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a Parquet table, replacing any existing table with the same name (see ``drop_table``).

    With a ``location`` the table is external: dropping it keeps its files, and the schema is inferred from
    them if none is given. Without a ``location`` it is an empty managed table.
    """
    clauses = [f"CREATE TABLE {quote_qualified_name(name)}"]
    if schema is not None:
        clauses.append(f"({schema.toNullable().toDDL()})")
    clauses.append("USING parquet")
    if location is not None:
        clauses.append(_location_clause(spark, location))
    all_properties = {
        **(properties or {}),
        CREATED_IN_PROPERTY: spark.sparkContext.applicationId,
    }
    entries = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in all_properties.items()
    )
    drop_table(spark, name)
    spark.sql(" ".join([*clauses, f"TBLPROPERTIES ({entries})"]))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists, without deleting data that this run did not write.

    Dropping a managed table deletes its files, so a managed table from an earlier run is renamed to
    ``<name>_replaced_<id>`` instead and left for its owner to drop.
    """
    if not spark.catalog.tableExists(quote_qualified_name(name)):
        return
    is_external = (
        spark.catalog.getTable(quote_qualified_name(name)).tableType == "EXTERNAL"
    )
    if (
        is_external
        or table_properties(spark, name).get(CREATED_IN_PROPERTY)
        == spark.sparkContext.applicationId
    ):
        spark.sql(f"DROP TABLE {quote_qualified_name(name)}")
    else:
        rename_table(spark, name, generate_unique_table_name(name, "replaced"))


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties as a dict."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_qualified_name(name)}").collect())


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table within its database."""
    spark.sql(
        f"ALTER TABLE {quote_qualified_name(name)} RENAME TO {quote_qualified_name(new_name)}"
    )


def relocate_table(spark: SparkSession, name: str, location: str) -> None:
    """Point an external table at a new location."""
    spark.sql(
        f"ALTER TABLE {quote_qualified_name(name)} SET {_location_clause(spark, location)}"
    )


def save_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace a table from a DataFrame and read it back. ``location``, if given, must not exist yet."""
    spark = df.sparkSession
    if location is None:
        create_table(spark, name, df.schema, properties=properties)
        df.write.insertInto(quote_qualified_name(name))
    else:
        create_table(
            spark, name, write_folder(df, location).schema, location, properties
        )
    return spark.table(quote_qualified_name(name))


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a table's full catalog metadata: columns, provider, location and properties."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote_qualified_name(name)}")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Return each column's ``position`` and ``data_type`` with the table's ``provider``, excluding feed columns."""
    data_fields = [
        field
        for field in spark.table(quote_qualified_name(name)).schema
        if field.name not in FEED_COLUMNS
    ]
    columns = arrays_zip(
        lit([field.name for field in data_fields]).alias("column_name"),
        sequence(lit(1), lit(len(data_fields))).alias("position"),
        lit([field.dataType.simpleString() for field in data_fields]).alias(
            "data_type"
        ),
    )
    # Table metadata rows have an empty comment, which distinguishes them from a column named Provider.
    provider_df = describe_table(spark, name).filter(
        (col("col_name") == "Provider") & (col("comment") == "")
    )
    return provider_df.select(col("data_type").alias("provider")).select(
        inline(columns), "provider"
    )


def _location_clause(spark: SparkSession, location: str) -> str:
    """Build a LOCATION clause with an absolute path, since the catalog resolves relative ones against its warehouse."""
    return f"LOCATION {_sql_string_literal(Location(spark, location).absolute())}"


def _sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal, for clauses that do not accept parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
