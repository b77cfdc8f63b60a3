"""Manage tables and views in a single Spark catalog database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tamis.sources.filesystem import qualify_path, exists, list_names
from tamis.sources.tables import create_literal_df
from tamis.workspace import make_temp_path, make_unique_name

KEY_PROPERTY = "declared_key"
DESCRIPTION_SCHEMA = """
    table_name string, position int, column_name string, data_type string, not_null boolean,
    default_value string, key_position int"""


class Warehouse:
    """A database of external Parquet tables under one root directory.

    Each table version is written to its own directory before the catalog is updated to point at
    it. Readers never see a partial update, and dropping or replacing a table deletes no files.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self.folder = qualify_path(spark, folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Warehouse:
        """Create an empty, uniquely named database in the shared directory."""
        return cls(spark, make_unique_name(prefix), make_temp_path(spark, prefix))

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a table or view."""
        return self.spark.table(self.full_name(name))

    def create_table(self, name: str, schema: str, key: Sequence[str] = ()) -> None:
        """Create an empty table, replacing any existing one. The key is recorded, not enforced."""
        self.drop_table(name)
        self._register(name, schema, key, self._new_version(name))

    def attach(self, name: str, schema: str, key: Sequence[str] = ()) -> None:
        """Register a table at its latest complete version if it is missing from the catalog.

        Spark's default catalog does not persist across sessions.
        """
        if self.spark.catalog.tableExists(self.full_name(name)):
            return
        for version_path in reversed(self._versions(name)):
            if exists(self.spark, f"{version_path}/_SUCCESS"):
                return self._register(name, schema, key, version_path)
        raise FileNotFoundError(f"{self.folder} holds no complete version of {name}.")

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog if it exists, keeping its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.write.format("parquet").mode("append").saveAsTable(self.full_name(name))

    def store(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Save a snapshot of `df` as a table that is independent of its source.

        An existing table stays readable until the new files are complete, and is left intact if
        the write fails. If the schema and key are unchanged, the swap is a single catalog update.
        """
        version_path = self._write_version(name, df)
        if (
            self.spark.catalog.tableExists(self.full_name(name))
            and self.read(name).dtypes == df.dtypes
            and self._key(name) == list(key)
        ):
            self._point_at(name, version_path)
        else:
            self.drop_table(name)
            self._register(name, df.schema.toNullable().toDDL(), key, version_path)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, which may be derived from the table itself.

        The swap is a single catalog update made after the new files are complete.
        """
        self._point_at(name, self._write_version(name, df.to(self.read(name).schema)))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.full_name(name)}")

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return one row per table column. `key_position` is 1-based, or 0 for non-key columns."""
        columns = [column for name in names for column in self._describe(name)]
        return create_literal_df(self.spark, columns, DESCRIPTION_SCHEMA)

    def _key(self, name: str) -> list[str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").collect()
        )
        return [
            column for column in properties.get(KEY_PROPERTY, "").split(",") if column
        ]

    def _describe(self, name: str) -> list[tuple]:
        key = self._key(name)
        return [
            (
                name,
                position,
                field.name,
                field.dataType.simpleString(),
                not field.nullable,
                field.metadata.get("CURRENT_DEFAULT"),
                key.index(field.name) + 1 if field.name in key else 0,
            )
            for position, field in enumerate(self.read(name).schema)
        ]

    def _register(
        self, name: str, schema: str, key: Sequence[str], version_path: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({schema}) USING parquet "
            f"LOCATION {_text(version_path)} TBLPROPERTIES ({KEY_PROPERTY} = {_text(','.join(key))})"
        )

    def _write_version(self, name: str, df: DataFrame) -> str:
        version_path = self._new_version(name)
        df.write.parquet(version_path)
        return version_path

    def _point_at(self, name: str, version_path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(name)} SET LOCATION {_text(version_path)}"
        )

    def _versions(self, name: str) -> list[str]:
        table_dir = f"{self.folder}/{name}"
        return [
            f"{table_dir}/{version}" for version in list_names(self.spark, table_dir)
        ]

    def _new_version(self, name: str) -> str:
        return make_unique_name(
            f"{self.folder}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
