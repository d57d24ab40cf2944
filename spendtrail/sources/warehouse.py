"""A catalog namespace of Parquet tables and the views over them."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from spendtrail.scratch import get_shared_folder
from spendtrail.sources.folders import Folder, Revisions

# Set this to true if every cluster node mounts the ``file:`` directories used as namespace locations.
SHARED_MOUNTS_SETTING = "spark.spendtrail.sharedMounts"


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that produces few, evenly sized files per partition and splits large partitions across tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores."
        )
    return f"`{name}`"


class Warehouse:
    """Manages the tables and views of a namespace, creating the namespace if it does not exist.

    A namespace is ``catalog.schema``, or a schema in the current catalog. ``location`` sets the path of a new namespace
    and defaults to the session's warehouse directory. Without a ``namespace``, a unique one is created in the shared
    scratch directory. Metadata is stored with the data, so tables and views persist across sessions even without a
    metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace or f"scratch_{uuid.uuid4().hex}"
        self._schema = ".".join(map(_quote_identifier, self.namespace.split(".", 1)))
        if not namespace:
            location = location or f"{get_shared_folder(spark)}/{self.namespace}"
        self._refuse_local_disk(location)
        statement = f"CREATE SCHEMA IF NOT EXISTS {self._schema}"
        if location:
            escaped_location = str(location).replace("\\", "\\\\").replace("'", "\\'")
            statement += f" LOCATION '{escaped_location}'"
        spark.sql(statement)
        self.location = self._stored_location()
        self._views = Folder(spark, self.path("_views"))

    def path(self, name: str) -> str:
        """Return the path of a table or other artifact stored in the namespace."""
        return f"{self.location}/{name}"

    def overwrite_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create a table or overwrite its data and schema, and return the stored table.

        The path is derived from the table name, so files left by an interrupted run are overwritten as well.
        """
        writer = partitioned_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.saveAsTable(
            self._qualified(name),
            format="parquet",
            mode="overwrite",
            path=self.path(name),
        )
        return self.spark.table(self._qualified(name))

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table or view, optionally selecting a subset of its columns."""
        df = self.spark.table(self._registered(name))
        return df.select(*columns) if columns else df

    def publish_view(self, name: str, query: str, **tables: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame. ``tables`` fills the query's ``{placeholders}``."""
        self._create_view(name, query, tables)
        Revisions(self._views / name).revise(
            json.dumps({"query": query, "tables": tables})
        )
        return self.spark.table(self._qualified(name))

    def reopen_views(self) -> dict[str, DataFrame]:
        """Re-register every published view in the catalog after refreshing its underlying tables."""
        definitions = {
            name: definition
            for name in self._views.names()
            if (definition := self._definition(name))
        }
        for name, definition in definitions.items():
            for table in definition["tables"].values():
                self.spark.catalog.refreshTable(self._registered(table))
            self._create_view(name, **definition)
        return {name: self.table(name) for name in definitions}

    def _definition(self, view_name: str) -> dict | None:
        return json.loads(Revisions(self._views / view_name).newest()[1] or "null")

    def _create_view(self, name: str, query: str, tables: dict[str, str]) -> None:
        view_sql = query.format(
            **{
                placeholder: self._registered(table)
                for placeholder, table in tables.items()
            }
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {view_sql}")

    def _qualified(self, name: str) -> str:
        return f"{self._schema}.{_quote_identifier(name)}"

    def _registered(self, name: str) -> str:
        """Return a table or view's qualified name, registering it from storage if needed (e.g. without a metastore)."""
        qualified_name = self._qualified(name)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            return qualified_name
        if definition := self._definition(name):
            self._create_view(name, **definition)
        else:
            catalog.createTable(qualified_name, path=self.path(name), source="parquet")
            if any(
                column.isPartition for column in catalog.listColumns(qualified_name)
            ):
                catalog.recoverPartitions(qualified_name)
        return qualified_name

    def _stored_location(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self._schema).locationUri)

    def _refuse_local_disk(self, location: str | None) -> None:
        """Reject node-local paths on a cluster: each executor would write to its own disk, invisible to readers."""
        spark = self.spark
        if (
            spark.sparkContext.master.startswith("local")
            or spark.conf.get(SHARED_MOUNTS_SETTING, "") == "true"
        ):
            return
        if spark.catalog.databaseExists(self._schema):
            location = self._stored_location()
        folder = Folder(spark, location or spark.conf.get("spark.sql.warehouse.dir"))
        if folder.is_local() and not folder.path.startswith(get_shared_folder(spark)):
            raise ValueError(
                f"{folder.path} is on one machine's disk. Set spark.sql.warehouse.dir to a folder that every executor "
                f"can reach, or {SHARED_MOUNTS_SETTING}=true if they all mount this one."
            )
