"""Parquet-backed warehouse tables and views with atomically published loads.

Parquet has no transactions, so a load stages each table's new rows in a dedicated partition of
``<table>_loads``, then commits by appending one row to ``published_loads``. Reader-facing views and rejected rows
are limited to published partitions, so a failed or killed load is never visible and needs no cleanup.
A load may supersede earlier loads: their dimension rows remain visible, while their fact rows and rejected
rows are hidden. Run only one load at a time per warehouse.
"""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Database

from ordermill import storage
from ordermill.errors import ModelError
from ordermill.functions.values import sql_string
from ordermill.operators.reshape import union_all
from ordermill.plans.views import VIEWS
from ordermill.session import map_concurrently
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import to_ddl
from ordermill.warehouse import layout
from ordermill.warehouse.model import FACT_SALES, TABLES, Table

LOAD_LOG = "published_loads"
LOG_COLUMNS = {
    "load_id": "string",
    "published_at": "timestamp",
    "supersedes": "array<string>",
}
MODEL_OBJECTS = (*TABLES, *VIEWS)


class Warehouse:
    """The star schema stored at ``location`` and registered in the catalog under ``namespace``."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = "analytics"
    ):
        if not namespace.isidentifier():
            raise ValueError(f"Not a valid namespace: {namespace!r}")
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.namespace = namespace

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open an existing warehouse for reading. Raise ``ModelError`` listing objects missing or of the wrong type.

        If the catalog has no namespace for the location, the stored tables are registered under a new one. No files
        are written in either case.
        """
        root_path = storage.qualify_path(spark, location)
        namespaces = [
            db.name
            for db in spark.catalog.listDatabases()
            if _database_location(db) == root_path
        ]
        warehouse = cls(
            spark,
            root_path,
            namespaces[0] if namespaces else f"analytics_{uuid4().hex}",
        )
        if namespaces:
            missing = warehouse.missing_objects()
        else:
            dir_names = {
                path.rpartition("/")[2]
                for path in storage.glob(spark, f"{root_path}/*")
            }
            missing = [
                name
                for name in TABLES
                if not {_loads_table_name(name), LOAD_LOG} <= dir_names
            ]
        if missing:
            raise ModelError(f"The warehouse at {root_path} lacks {', '.join(missing)}")
        warehouse.create_model()
        warehouse._recover_loads()
        return warehouse

    def missing_objects(self) -> list[str]:
        """List model tables and views missing from the catalog. Raise ``ModelError`` naming any of the wrong type."""
        return _find_missing_objects(self._catalog_kinds())

    def create_model(self) -> list[str]:
        """Create missing tables and views without modifying stored data, and return their names.

        In a new catalog, this registers any loads already at the location. Objects of the wrong type are not
        owned by this warehouse, so they raise an error instead of being replaced.
        """
        object_types = self._catalog_kinds()
        missing = _find_missing_objects(object_types)
        if missing:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {sql_string(self.location)}"
            )
        if LOAD_LOG not in object_types:
            self._create_files(LOAD_LOG, LOG_COLUMNS, {}, {})
        for name in missing:
            if name in VIEWS:
                self._create_view(
                    name,
                    VIEWS[name].format_map(
                        {table: self._name(table) for table in TABLES}
                    ),
                )
            else:
                self._create_table(TABLES[name])
        return missing

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table or view through the catalog."""
        return self.spark.table(self._name(name))

    def describe(self) -> DataFrame:
        """Return each model object's name, underlying catalog object type, column count and row count."""
        objects = {name: self.read(name) for name in MODEL_OBJECTS}
        object_types = self._catalog_kinds()
        return union_all(
            df.agg(
                F.lit(name).alias("object_name"),
                F.lit(
                    object_types.get(_loads_table_name(name), object_types[name])
                ).alias("object_type"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
            for name, df in objects.items()
        )

    def published_loads(self) -> list[str]:
        """Return the ids of all published loads, oldest first."""
        return list(self._log())

    def current_loads(self) -> list[str]:
        """Return the ids of published loads that have not been superseded."""
        return _active_load_ids(self._log())

    def snapshot(self) -> Tables:
        """Return a snapshot of the five published tables, including partition columns, isolated from later loads."""
        load_log = self._log()
        if load_log:
            self._recover_loads()
        load_ids = dict.fromkeys(TABLES, list(load_log)) | {
            FACT_SALES.name: _active_load_ids(load_log)
        }
        return {
            name: self.read(_loads_table_name(name)).filter(
                F.col("load_id").isin(load_ids[name])
            )
            for name in TABLES
        }

    def stage(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Write a load's new rows to its unpublished partition and return the staged rows."""
        loads_table = _loads_table_name(table.name)
        prepared = layout.cluster_fact(df) if table is FACT_SALES else df
        staged = prepared.withColumn("load_id", F.lit(load_id))
        staged.select(*self.read(loads_table).columns).write.insertInto(
            self._name(loads_table)
        )
        return self.read(loads_table).filter(F.col("load_id") == load_id)

    def publish(self, load_id: str, supersedes: Sequence[str] = ()) -> None:
        """Publish a load atomically by appending a single one-row file to the load log."""
        entry = (
            F.lit(load_id),
            F.current_timestamp(),
            F.lit(list(supersedes)).cast(LOG_COLUMNS["supersedes"]),
        )
        self.spark.range(1, numPartitions=1).select(*entry).write.insertInto(
            self._name(LOAD_LOG)
        )

    def set_aside(self, name: str, rejected: DataFrame, load_id: str) -> None:
        """Quarantine a load's rejected rows along with their rejection reasons."""
        rejected.write.parquet(f"{self.location}/rejected/{name}/load_id={load_id}")

    def rejected(self, name: str, load_id: str | None = None) -> DataFrame | None:
        """Return a table's rejected rows from the active loads, with their ``load_id``, or None if there are none.

        Pass the ``load_id`` of a rejected load to inspect the rows that caused it to fail.
        """
        base_path = f"{self.location}/rejected/{name}"
        load_paths = storage.glob(self.spark, f"{base_path}/*")
        selected_ids = (
            {load_id} if load_id or not load_paths else set(self.current_loads())
        )
        selected_paths = [
            path for path in load_paths if path.rpartition("=")[2] in selected_ids
        ]
        return (
            self.spark.read.option("basePath", base_path).parquet(*selected_paths)
            if selected_paths
            else None
        )

    def _name(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _recover_loads(self) -> None:
        """Recover partitions, since an application using a different catalog may have written a load."""
        map_concurrently(
            self.spark,
            TABLES,
            lambda name: self.spark.catalog.recoverPartitions(
                self._name(_loads_table_name(name))
            ),
        )

    def _log(self) -> dict[str, list[str]]:
        """Map each published load id to the ids it supersedes, oldest load first."""
        self.spark.catalog.refreshTable(self._name(LOAD_LOG))
        entries = (
            self.read(LOAD_LOG)
            .select(F.unix_micros("published_at"), "load_id", "supersedes")
            .collect()
        )
        return {load_id: supersedes or [] for _, load_id, supersedes in sorted(entries)}

    def _catalog_kinds(self) -> dict[str, str]:
        """Map each object in the namespace to its type: 'table' or 'view'."""
        if not self.spark.catalog.databaseExists(self.namespace):
            return {}
        registered_location = _database_location(
            self.spark.catalog.getDatabase(self.namespace)
        )
        if registered_location != self.location:
            raise ValueError(
                f"Namespace {self.namespace} belongs to the warehouse at {registered_location}"
            )
        listings = {
            kind: self.spark.sql(f"SHOW {kind}s IN {self.namespace}").collect()
            for kind in ("table", "view")
        }
        return {
            name: kind
            for kind, rows in listings.items()
            for _, name, is_temporary in rows
            if not is_temporary
        }

    def _create_table(self, table: Table) -> None:
        is_fact = table is FACT_SALES
        partition_cols = {"load_id": "string"} | (
            {layout.MONTH: "int"} if is_fact else {}
        )
        self._create_files(
            _loads_table_name(table.name),
            table.columns,
            partition_cols,
            layout.PARQUET_OPTIONS if is_fact else {},
        )
        select_list = ", ".join(f"`{column}`" for column in table.columns)
        load_ids_query = f"SELECT load_id FROM {self._name(LOAD_LOG)}"
        if is_fact:
            load_ids_query += (
                f" EXCEPT SELECT explode(supersedes) FROM {self._name(LOAD_LOG)}"
            )
        loads_table = self._name(_loads_table_name(table.name))
        self._create_view(
            table.name,
            f"SELECT {select_list} FROM {loads_table} WHERE load_id IN ({load_ids_query})",
        )

    def _create_files(
        self, name: str, columns: dict, partition_cols: dict, options: dict
    ) -> None:
        table_path = f"{self.location}/{name}"
        path_existed = storage.exists(self.spark, table_path)
        storage.make_folder(self.spark, table_path)
        options = {**options, "compression": storage.PARQUET_CODEC, "path": table_path}
        options_sql = ", ".join(
            " ".join(map(sql_string, option)) for option in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(name)} ({to_ddl(columns | partition_cols)}) USING parquet "
            f"OPTIONS ({options_sql})"
            + (
                f" PARTITIONED BY ({', '.join(partition_cols)})"
                if partition_cols
                else ""
            )
        )
        if partition_cols and path_existed:
            self.spark.catalog.recoverPartitions(self._name(name))

    def _create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self._name(name)} AS {query}")


def _loads_table_name(name: str) -> str:
    return f"{name}_loads"


def _database_location(database: Database) -> str:
    return unquote(database.locationUri).rstrip("/")


def _active_load_ids(load_log: dict[str, list[str]]) -> list[str]:
    superseded = set().union(*load_log.values())
    return [load_id for load_id in load_log if load_id not in superseded]


def _find_missing_objects(actual: dict[str, str]) -> list[str]:
    expected = {
        name: {name: "view", _loads_table_name(name): "table", LOAD_LOG: "table"}
        for name in TABLES
    }
    expected |= {name: {name: "view"} for name in VIEWS}
    missing = [
        name for name in MODEL_OBJECTS if not expected[name].keys() <= actual.keys()
    ]
    mismatched = [
        name
        for name in expected
        if any(actual.get(obj, kind) != kind for obj, kind in expected[name].items())
    ]
    if mismatched:
        raise ModelError(
            f"Of the wrong kind: {', '.join(mismatched)}; missing: {', '.join(missing) or 'nothing'}"
        )
    return missing
