"""Read the source tables from a location.

A location is either a folder containing one ``NAME.parquet`` per table, or ``catalog:DATABASE``
for tables with the same names in the session catalog.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from linguapath.folders import read_parquet_columns
from linguapath.operators.rows import union_all
from linguapath.sources.cleaning import FLAG_COLUMNS, normalize_codes
from linguapath.sources.schemas import (
    BOOLEAN,
    OPTIONAL_COLUMNS,
    SOURCE_SCHEMAS,
    schema_of,
)

CATALOG_PREFIX = "catalog:"

# Hash of a row's source file path. Filtering on it prunes other files from the scan.
FILE_ID = "xxhash64(_metadata.file_path)"


class SourceError(ValueError):
    """A source table is missing or lacks a declared column."""


def get_source_path(location: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single file or a folder of files."""
    return f"{str(location).rstrip('/')}/{name}.parquet"


def is_catalog_location(location: str) -> bool:
    """Return whether ``location`` refers to the catalog rather than a folder."""
    return str(location).startswith(CATALOG_PREFIX)


def scan_source(
    spark: SparkSession, location: str, name: str, strict: bool = False
) -> DataFrame:
    """Read a raw source table with its declared schema.

    Missing ``OPTIONAL_COLUMNS`` are omitted, unless ``strict`` makes them required.
    """
    if name not in SOURCE_SCHEMAS:
        raise SourceError(
            f"unknown source table {name!r}; choose from {sorted(SOURCE_SCHEMAS)}"
        )
    if is_catalog_location(location):
        table = f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        actual_types = (
            dict(spark.table(table).dtypes) if spark.catalog.tableExists(table) else {}
        )
        schema = validate_schema(name, table, actual_types, strict)
        return spark.table(table).to(schema)

    path = get_source_path(location, name)
    actual_types = read_parquet_columns(spark, path)
    schema = validate_schema(name, path, actual_types, strict)
    df = spark.read.schema(schema).parquet(path)
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.select(*schema.names) if "partition" in actual_types.values() else df


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of the table ``name``, with nulls for missing columns."""
    columns_by_name = dict(zip(df.columns, map(col, df.columns)))
    return df.select(
        *(
            columns_by_name.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in SOURCE_SCHEMAS[name]
        )
    )


def validate_schema(
    name: str, location: str, actual_types: dict[str, str], strict: bool
) -> StructType:
    """Check that a table has all required columns and return the schema to read it with.

    Without this check, Spark would fill missing columns with nulls and every report would be
    empty. Flags may be stored as booleans, so cleaned tables can also be used as sources.
    """
    declared_schema = SOURCE_SCHEMAS[name]
    if not actual_types:
        raise SourceError(f"source table {name!r} is missing: no data at {location}")
    optional = () if strict else OPTIONAL_COLUMNS.get(name, ())
    if missing := [
        column
        for column in declared_schema.names
        if column not in (*actual_types, *optional)
    ]:
        raise SourceError(
            f"source table {name!r} at {location} lacks {', '.join(missing)}"
        )
    types = {
        field.name: field.dataType
        for field in declared_schema
        if field.name in actual_types
    }
    types |= {
        flag: BOOLEAN
        for flag in types
        if flag in FLAG_COLUMNS and actual_types[flag] == "boolean"
    }
    return schema_of(**types)


class Sources:
    """The cleaned source tables at a location, each loaded lazily on first access.

    Tables passed as keyword arguments override the stored ones, so a job can run on a filtered
    extract or on a stream.
    """

    def __init__(self, spark: SparkSession, location: str, **tables: DataFrame):
        self.spark = spark
        self.location = location
        self._tables = tables
        self._cleaned: dict[str, DataFrame] = {}
        self._files: dict[str, dict[int, int]] = {}

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        return Sources(self.spark, self.location, **{**self._tables, **tables})

    def as_sent(self, name: str) -> DataFrame:
        """Return the raw table ``name``, before cleaning."""
        if name not in self._tables:
            self._tables[name] = scan_source(self.spark, self.location, name)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """Return the cleaned table ``name``."""
        if name not in self._cleaned:
            self._cleaned[name] = normalize_codes(self.as_sent(name))
        return self._cleaned[name]

    def files(self, names: Sequence[str]) -> dict[int, int]:
        """Map each ``FILE_ID`` in these tables to a checksum of the file's path, size and mtime.

        Only file metadata is read, and each table's listing is cached.
        """
        listing_dfs = []
        for name in set(names) - self._files.keys():
            paths = map(unquote, self.as_sent(name).inputFiles())
            if escaped_paths := [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths
            ]:
                listing_df = self.spark.read.format("binaryFile").load(escaped_paths)
                checksum = xxhash64("path", "length", "modificationTime")
                listing_dfs.append(
                    listing_df.select(lit(name).alias("name"), expr(FILE_ID), checksum)
                )
        for name, file_id, checksum in (
            union_all(listing_dfs).collect() if listing_dfs else ()
        ):
            self._files.setdefault(name, {})[file_id] = checksum
        return {
            file_id: checksum
            for name in names
            for file_id, checksum in self._files.get(name, {}).items()
        }

    def shows_files(self, name: str) -> bool:
        """Return whether a table exposes the file metadata needed for ``FILE_ID``. Views do not."""
        try:
            self.as_sent(name).selectExpr(FILE_ID)
        except AnalysisException:
            return False
        return True

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a checksum of the paths, sizes and modification times of these tables' files."""
        return f"{sum(self.files(names).values()) % 2**64:016X}"

    @property
    def submissions(self) -> DataFrame:
        """One row per version of a provider's monthly submission."""
        return self.table("submissions")

    @property
    def flag_changes(self) -> DataFrame:
        """One row per update to a submission version's ``is_latest`` flag."""
        return self.table("submission_flag_changes")

    @property
    def providers(self) -> DataFrame:
        """One row per organisation."""
        return self.table("providers")

    @property
    def languages(self) -> DataFrame:
        """The language lookup table. Codes and names have a many-to-many relationship."""
        return self.table("language_codes")

    @property
    def patients(self) -> DataFrame:
        """One row per person and submission, unique by ``record_number``."""
        return self.table("patients")

    @property
    def referrals(self) -> DataFrame:
        """One row per pathway and submission. May contain duplicates."""
        return self.table("referrals")

    @property
    def contacts(self) -> DataFrame:
        """One row per appointment and submission. May contain duplicates."""
        return self.table("care_contacts")
