"""Manage a catalog schema of external Parquet tables under one root directory."""

import atexit
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lotline.session import (
    limit_split_size,
    compressed_writer,
    flatten_partition_folders,
    list_folder,
    make_folder,
    make_scratch_folder,
)

# The placeholder Spark uses for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_name(name: str) -> str:
    """Quote a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: object) -> str:
    """Quote a value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def generate_scratch_schema_name() -> str:
    """Generate a unique name for a scratch schema."""
    return f"lotline_scratch_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedTable:
    """Table data that is fully written but not yet published to the catalog."""

    folder: str
    columns: StructType
    partition_by: str | None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.folder)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables accessed by name, e.g. ``warehouse["fact_shipment"]``.

    All tables are external and all checkpoints are stored under ``root``. A job can therefore resume in a
    session with an empty catalog, re-registering the tables as it runs.

    Published data is never overwritten in place. Full overwrites alternate between the table's primary directory
    and one under ``_standby``, and replaced partitions go to a new numbered directory under ``_versions``. The
    catalog is pointed at the new location once the write completes.
    """

    spark: SparkSession
    schema: str
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, schema: str, root: str | None = None
    ) -> "Warehouse":
        """Open ``schema`` (or ``catalog.schema``), creating it if missing. ``root`` defaults to its location."""
        limit_split_size(spark)
        quoted_schema = ".".join(map(sql_name, schema.split(".")))
        if root:
            root = make_folder(spark, root)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted_schema}"
            + (f" LOCATION {sql_text(root)}" if root else "")
        )
        return cls(
            spark,
            quoted_schema,
            root or unquote(spark.catalog.getDatabase(quoted_schema).locationUri),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse for the lifetime of the application."""
        warehouse = cls.open(
            spark, generate_scratch_schema_name(), make_scratch_folder(spark)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_schema, warehouse)
        return warehouse

    def name(self, table: str) -> str:
        return f"{self.schema}.{sql_name(table)}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def location(self, table: str) -> str:
        """Return a registered table's current location from the catalog."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)} AS JSON"
        ).first()[0]
        return unquote(json.loads(details)["location"])

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def __getitem__(self, table: str) -> DataFrame:
        # Streaming queries write from their own sessions, so the cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def declare(
        self,
        table: str,
        table_schema: StructType,
        comment: str,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        path: str | None = None,
    ) -> None:
        """Register an external table, or add any missing columns if it already exists."""
        if any(column.startswith("_") for column in partition_by):
            raise ValueError(
                "The Hive metastore cannot filter on a partition column that starts with an underscore."
            )
        name = self.name(table)
        if table in self:
            existing_columns = {
                column.lower() for column in self.spark.table(name).columns
            }
            new_fields = [
                field
                for field in table_schema
                if field.name.lower() not in existing_columns
            ]
            if new_fields:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
                )
            return
        self._create(
            table,
            table_schema,
            make_folder(self.spark, path or self.path(table)),
            partition_by,
        )
        self.set_properties(table, {**(properties or {}), "comment": comment})
        if partition_by:
            self._point_partitions(table, self.replaced_partitions(table))

    def drop(self, table: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        comment: str,
        properties: Mapping[str, str] | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema and return it. Readers see the old data until the write completes."""
        self.switch(
            table,
            self.stage(table, df, partition_by),
            {**(properties or {}), "comment": comment},
        )
        return self.spark.table(self.name(table))

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedTable:
        """Write ``df`` to whichever of the table's primary and standby directories is inactive."""
        folder = self.path(table)
        if table in self and not self.is_on_standby(table):
            folder = f"{self.root}/_standby/{table}"
        compressed_writer(df).option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", partition_by
        )
        return StagedTable(folder, df.schema, partition_by)

    def stage_in_files(self, table: str, df: DataFrame, split_by: str) -> StagedTable:
        """Stage an unpartitioned table with a single ``split_by`` value per file. That column is not stored."""
        folder = self.stage(table, df, split_by).folder
        flatten_partition_folders(self.spark, folder, split_by)
        return StagedTable(folder, df.drop(split_by).schema, None)

    def is_on_standby(self, table: str) -> bool:
        return self.location(table).endswith(f"/_standby/{table}")

    def switch(
        self, table: str, staged: StagedTable, properties: Mapping[str, str]
    ) -> None:
        """Publish staged data, preserving existing table properties such as tags.

        The swap is atomic unless the schema changes or either version is partitioned.
        """
        name = self.name(table)
        existing_properties = {}
        can_swap_location = False
        if table in self:
            existing_properties = self.properties(table)
            same_schema = _format_columns_ddl(
                self.spark.table(name).schema
            ) == _format_columns_ddl(staged.columns)
            can_swap_location = (
                same_schema
                and not staged.partition_by
                and not self.is_partitioned(table)
            )
        if can_swap_location:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(staged.folder)}")
        else:
            self.drop(table)
            self._create(
                table,
                staged.columns,
                staged.folder,
                [staged.partition_by] if staged.partition_by else [],
            )
        self.set_properties(table, {**existing_properties, **properties})

    def append(self, table: str, df: DataFrame, comment: str) -> None:
        """Append rows to a log table with schema evolution. New columns are null in existing rows."""
        self.declare(table, df.schema, comment)
        compressed_writer(df).parquet(self.path(table), mode="append")

    def put_partition(
        self, table: str, df: DataFrame, partition_spec: Mapping[str, object]
    ) -> None:
        """Idempotently overwrite one partition of a registered table with ``df``."""
        folder = "/".join(
            f"{column}={value}" for column, value in partition_spec.items()
        )
        compressed_writer(df.drop(*partition_spec)).parquet(
            f"{self.path(table)}/{folder}", mode="overwrite"
        )
        self.add_partition(table, partition_spec)

    def add_partition(self, table: str, partition_spec: Mapping[str, object]) -> None:
        """Register a partition that was written directly to the table's directory."""
        spec_sql = ", ".join(
            f"{sql_name(column)} = {sql_text(value)}"
            for column, value in partition_spec.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({spec_sql})"
        )

    def add_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Write and register partitions that are not yet in the catalog, overwriting any orphaned files in them."""
        writer = compressed_writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(table), mode="overwrite", partitionBy=partition_by)
        self.spark.catalog.recoverPartitions(self.name(table))

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        values: Sequence[int] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Replace the partitions present in ``df``, plus those listed in ``values`` even if they end up empty.

        Set ``rebalance=False`` to skip the shuffle when ``df`` is read directly from those partitions.
        """
        versions_root = f"{self.root}/_versions/{table}"
        version_dir = f"{versions_root}/{1 + max(map(int, list_folder(self.spark, versions_root)), default=0)}"
        for value in values:
            make_folder(self.spark, f"{version_dir}/{partition_by}={value}")
        df = df.hint("rebalance", partition_by) if rebalance else df
        compressed_writer(df).parquet(
            version_dir, mode="append", partitionBy=partition_by
        )
        self._point_partitions(table, self._complete_partitions(version_dir))

    def replaced_partitions(self, table: str) -> dict[str, str]:
        """Return the latest committed location of each replaced partition, keyed by ``column=value``."""
        versions_root = f"{self.root}/_versions/{table}"
        latest_locations = {}
        for version in sorted(list_folder(self.spark, versions_root), key=int):
            latest_locations |= self._complete_partitions(f"{versions_root}/{version}")
        return latest_locations

    def is_partitioned(self, table: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE {self.name(table)}").collect()
        return any(row.col_name == "# Partition Information" for row in rows)

    def partitions(self, table: str) -> list[str]:
        """Return the registered partition values as strings. Assumes a single partition column."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [partition_name.partition("=")[2] for (partition_name,) in rows]

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ({_format_properties_ddl(properties)})"
        )

    def properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())

    def _create(
        self,
        table: str,
        table_schema: StructType,
        folder: str,
        partition_by: Sequence[str],
    ) -> None:
        name = self.name(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(sql_name, partition_by))})"
            if partition_by
            else ""
        )
        storage_clause = f"USING parquet LOCATION {sql_text(folder)} {partition_clause}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_format_columns_ddl(table_schema)}) {storage_clause}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _complete_partitions(self, version_dir: str) -> dict[str, str]:
        names = list_folder(self.spark, version_dir)
        return {
            name: f"{version_dir}/{name}"
            for name in names
            if "=" in name and "_SUCCESS" in names
        }

    def _point_partitions(self, table: str, locations: Mapping[str, str]) -> None:
        existing_values = set(self.partitions(table)) if locations else set()
        add_clauses = []
        for partition_name, location in locations.items():
            column, _, value = partition_name.partition("=")
            spec = f"PARTITION ({sql_name(column)} = {'NULL' if value == _NULL_PARTITION else sql_text(value)})"
            if value in existing_values:
                self.spark.sql(
                    f"ALTER TABLE {self.name(table)} {spec} SET LOCATION {sql_text(location)}"
                )
            else:
                add_clauses.append(f"{spec} LOCATION {sql_text(location)}")
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD {' '.join(add_clauses)}"
            )


def _drop_scratch_schema(warehouse: Warehouse) -> None:
    """Drop a scratch schema from a persistent catalog, unless the session has already been stopped."""
    if SparkSession.getActiveSession() is not None:
        warehouse.spark.sql(f"DROP SCHEMA IF EXISTS {warehouse.schema} CASCADE")


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _format_properties_ddl(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )
