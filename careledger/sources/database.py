"""Clinic tables that are loaded lazily and validated against their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from careledger.functions.logic import is_live
from careledger.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    hot_key_threshold,
)
from careledger.sources.files import SharedPath
from careledger.sources.manifest import Manifest, UnfinishedOutputError
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import SCHEMAS, check_schema
from careledger.vocabulary import Vocabulary

SMALL_TABLE_BYTES_SETTING = "spark.careledger.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 16 * 2**20

MAX_BROADCAST_BYTES = 2**20
# Bytes per id. Hot key detection is skipped for tables too small to hold one id for each row of a hot key.
_ID_BYTES = 8


def broadcast_if_small(df: DataFrame, path: str | None) -> DataFrame:
    """Add a broadcast hint to a lookup table if its source files are small. Otherwise Spark picks the join strategy.

    A few codes account for most rows, so a shuffle on the lookup key would be heavily skewed.
    """
    is_small = (
        path is not None
        and SharedPath(df.sparkSession, path).size() <= MAX_BROADCAST_BYTES
    )
    return broadcast(df) if is_small else df


def table_path(folder: str, name: str) -> str:
    """Return the path of a table under ``folder``, either a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


class Database:
    """The tables under ``root`` and the vocabulary used to interpret their codes.

    ``overrides`` maps individual tables to another Parquet path or to any DataFrame, such as a catalog table.
    No rows are filtered on load, since some jobs also need voided rows.
    """

    schemas = SCHEMAS

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        overrides: Mapping[str, str | DataFrame] | None = None,
        codes: Vocabulary | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.codes = codes or Vocabulary()
        self._overrides = dict(overrides or {})
        self._opened: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, ...], HotKeys] = {}
        self._whole: Database | None = None
        if unknown := sorted(self._overrides.keys() - self.schemas.keys()):
            raise KeyError(f"unknown tables: {', '.join(unknown)}")
        manifest = Manifest.read(SharedPath(spark, root)) if root else None
        if manifest and not manifest.complete:
            raise UnfinishedOutputError(
                f"{root} holds the output of a run that has not finished"
            )

    def table(self, name: str) -> DataFrame:
        """Return the full table, loading it and validating its schema on first access."""
        if name not in self._opened:
            path = self.path(name)
            df = self._overrides[name] if path is None else self._read(name, path)
            check_schema(name, df.schema, self.schemas)
            self._opened[name] = df
        return self._opened[name]

    def live(self, name: str) -> DataFrame:
        """Return the non-voided rows of a table."""
        return self.table(name).filter(is_live())

    def hot_keys(self, name: str, *keys: str) -> HotKeys:
        """Return a table's hot keys for the given columns. They are detected on first access and cached."""
        if self._whole:
            return self._whole.hot_keys(name, *keys)
        if (name, *keys) not in self._hot_keys:
            df, path = self.table(name), self.path(name)
            too_small = path is not None and SharedPath(
                self.spark, path
            ).size() < _ID_BYTES * hot_key_threshold(df)
            self._hot_keys[name, *keys] = (
                NO_HOT_KEYS if too_small else find_hot_keys(df, keys)
            )
        return self._hot_keys[name, *keys]

    def is_small(self, *names: str) -> bool:
        """Return whether the tables' total file size is at most ``spark.careledger.smallTableBytes``.

        Shuffling small tables in full is cheaper than an extra pass to prefilter them. A table supplied as a
        DataFrame has no known size and is treated as large.
        """
        paths = [self.path(name) for name in names]
        max_bytes = int(
            self.spark.conf.get(
                SMALL_TABLE_BYTES_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
            )
        )
        return (
            all(paths)
            and sum(SharedPath(self.spark, path).size() for path in paths) <= max_bytes
        )

    def path(self, name: str) -> str | None:
        """Return a table's source path, or ``None`` if it was supplied as a DataFrame."""
        if name in self._overrides:
            override = self._overrides[name]
            return None if isinstance(override, DataFrame) else str(override)
        if self.root is None:
            raise KeyError(
                f"table {name} has no override, and there is no source folder"
            )
        return table_path(self.root, name)

    def paths(self) -> list[str]:
        """Return the paths of all file-backed tables."""
        return [
            path
            for path in map(self.path, self.schemas if self.root else self._overrides)
            if path
        ]

    def replace(self, **tables: str | DataFrame) -> Database:
        """Return a copy of this database with the given tables overridden."""
        new_db = type(self)(
            self.spark, self.root, {**self._overrides, **tables}, self.codes
        )
        new_db._opened = {
            name: df for name, df in self._opened.copy().items() if name not in tables
        }
        new_db._hot_keys = {
            key: hot_keys
            for key, hot_keys in self._hot_keys.copy().items()
            if key[0] not in tables
        }
        return new_db

    def subset(self, **tables: DataFrame) -> Database:
        """Return a copy with the given tables replaced by row subsets. It reuses the hot keys of the full tables."""
        subset_db = self.replace(**tables)
        subset_db._whole = self
        return subset_db

    def sibling(self, source: str | Database) -> Database:
        """Resolve ``source`` to a database. A folder path is opened with this database's vocabulary."""
        return (
            source
            if isinstance(source, Database)
            else Database(self.spark, source, codes=self.codes)
        )

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table does. A DataFrame gets a new value on every call."""
        path = self.path(name)
        return (
            uuid.uuid4().hex if path is None else SharedPath(self.spark, path).version()
        )

    def _read(self, name: str, path: str) -> DataFrame:
        """Read a Parquet table, handling cases where its schema can't be inferred.

        A table partitioned by facility has no files if empty, and no ``location_id`` type if all locations are null.
        """
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(
                    f"there is no table {name} at {path}"
                ) from error
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.read.schema(self.schemas[name]).parquet(path)
        if ("location_id", "void") in df.dtypes:
            return df.withColumn("location_id", lit(None).cast("int"))
        return df


Source = str | Database


def open_database(spark: SparkSession, source: Source, *tables: str) -> Database:
    """Resolve ``source`` to a database and validate the named tables before processing starts."""
    db = source if isinstance(source, Database) else Database(spark, source)
    map_concurrently(spark, tables, db.table)
    return db
