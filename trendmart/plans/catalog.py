"""Registration of warehouse tables and views under stable names in the Spark catalog.

Each build has its own database of immutable tables and views. The warehouse database exposes the served build
through views with the same names. The catalog can only update one entry at a time, so each view is first redefined
to select the old or new build based on a single-row pointer view, and then only the pointer is updated. The switch
is atomic: readers see one complete build even if publishing is interrupted. The optimizer prunes the unused branch.
"""

from pyspark.sql import SparkSession

from trendmart.plans.views import VIEWS, bind_table_sources
from trendmart.schemas import STAR_TABLES, Table
from trendmart.session import run_concurrently
from trendmart.sources import filesystem
from trendmart.sources.zones import Build, Warehouse

# Single-row view that holds the database name of the served build.
SERVED_BUILD_POINTER = "served_build"


def register_warehouse(warehouse: Warehouse) -> str:
    """Point the warehouse database at the served build, if needed, and return the build's database name."""
    spark = warehouse.spark
    database = warehouse.database
    build = warehouse.require_served()
    pointer_view = f"{database}.{SERVED_BUILD_POINTER}"
    new_database = f"{database}_{build.identifier}"
    old_database = (
        spark.table(pointer_view).first()[0]
        if spark.catalog.tableExists(pointer_view)
        else None
    )
    if old_database == new_database:
        return new_database

    def create_routing_view(name: str) -> None:
        columns = ", ".join(
            next((table.columns for table in STAR_TABLES if table.name == name), "*")
        )
        branches = (
            f"SELECT {columns} FROM {source}.{name} WHERE (SELECT build_database FROM {pointer_view}) = '{source}'"
            for source in (new_database, old_database)
            if source
        )
        _create_or_alter_view(spark, f"{database}.{name}", " UNION ALL ".join(branches))

    _register_build(warehouse, build, new_database)
    if old_database is None:
        _create_database(warehouse, database)
        _create_or_alter_view(spark, pointer_view, "SELECT '' AS build_database")
    run_concurrently(
        spark, create_routing_view, [*VIEWS, *(table.name for table in STAR_TABLES)]
    )
    _create_or_alter_view(
        spark, pointer_view, f"SELECT '{new_database}' AS build_database"
    )
    return new_database


def use_warehouse(warehouse: Warehouse) -> None:
    """Set the warehouse database as the session's current database. Queries then pick up newly published builds."""
    register_warehouse(warehouse)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)


def _register_build(warehouse: Warehouse, build: Build, database: str) -> None:
    spark = warehouse.spark

    def create_table(table: Table) -> None:
        name = f"{database}.{table.name}"
        location = _location_literal(spark, f"{build.folder}/{table.name}")
        partition_clause = "PARTITIONED BY (date_key)" if table.is_fact else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if table.is_fact:
            spark.catalog.recoverPartitions(name)

    _create_database(warehouse, database)
    run_concurrently(spark, create_table, STAR_TABLES)
    qualified_names = {table.name: f"{database}.{table.name}" for table in STAR_TABLES}
    run_concurrently(
        spark,
        lambda view: _create_or_alter_view(
            spark,
            f"{database}.{view}",
            bind_table_sources(VIEWS[view], qualified_names),
        ),
        VIEWS,
    )


def _create_database(warehouse: Warehouse, database: str) -> None:
    location = _location_literal(
        warehouse.spark, f"{warehouse.root}/_databases/{database}"
    )
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def _create_or_alter_view(spark: SparkSession, name: str, definition: str) -> None:
    # CREATE OR REPLACE drops the view first, which would briefly leave it missing for readers.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {definition}"
    )


def _location_literal(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
