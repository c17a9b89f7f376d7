"""Build small source tables, run SQL on them and compare results."""

import calendar
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from linguapath.operators.skew import ROWS_PER_SLICE_SETTING
from linguapath.sources.reader import get_source_path
from linguapath.sources.schemas import SOURCE_SCHEMAS
from linguapath.sql_definitions import render_cleaned_query, get_sql_definition

JAN, FEB, MAR, APR, MAY = (date(2023, month, 1) for month in range(1, 6))
LANGUAGES = [("en", "English"), ("pl", "Polish"), ("ur", "Urdu")]

# Force the large-table code paths: range pruning, shuffle joins and salting.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SLICE_SETTING: "20",
}


def day(month, day_of_month):
    return month.replace(day=day_of_month)


def build_arrow_table(name, rows):
    """Build an Arrow table from row tuples, using the schema of source table ``name``."""
    schema = SOURCE_SCHEMAS[name]
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder, **tables):
    """Write all source tables from row tuples. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), get_source_path(folder, name)
        )
    return str(folder)


class FakeService:
    """Test data builder that populates a synthetic service's source tables row by row."""

    def __init__(self, languages=LANGUAGES):
        self.tables = {name: [] for name in SOURCE_SCHEMAS}
        self.tables["language_codes"] = list(languages)

    def submission(self, month, provider="A", latest=1, replaces=None, arrived=None):
        """Add a version of a provider's monthly submission and return its submission and audit IDs."""
        audit_id = len(self.tables["submissions"]) + 1
        submission_id = replaces[0] if replaces else 100 + audit_id
        end = day(month, calendar.monthrange(month.year, month.month)[1])
        arrived = arrived or datetime(
            end.year, end.month, end.day, tzinfo=UTC
        ) + timedelta(10)
        row = (audit_id, submission_id, month, end, latest, provider, arrived)
        self.tables["submissions"].append(row)
        return submission_id, audit_id

    def referral(
        self,
        version,
        pathway_id,
        preferred_language="en",
        received=None,
        treated=None,
        discharged=None,
        end_code="46",
        sessions=3,
        flags=(),
        age=30,
        person=None,
        usable="True",
    ):
        """Add a referral and its patient, and return the join keys for its contacts."""
        record_id = len(self.tables["patients"]) + 1
        self.tables["patients"].append((record_id, preferred_language, person))
        flag_values = [
            str(flag in flags)
            for flag in ("completed", "recovered", "improved", "not_case")
        ]
        join_keys = (pathway_id, record_id, *version)
        details = (
            received,
            treated,
            discharged,
            end_code,
            sessions,
            usable,
            *flag_values,
            age,
        )
        self.tables["referrals"].append((*join_keys, *details))
        return join_keys

    def contact(
        self,
        join_keys,
        contact_id,
        contact_date,
        language="en",
        interpreter="4",
        attendance="5",
        kind="02",
    ):
        """Add a contact, by default an attended treatment."""
        row = (
            contact_id,
            *join_keys,
            contact_date,
            attendance,
            kind,
            language,
            interpreter,
            60,
        )
        self.tables["care_contacts"].append(row)

    def write(self, folder):
        return write_tables(folder, **self.tables)


class IncrementalSource:
    """A source directory whose append-only tables receive a new part file with each batch."""

    def __init__(self, service, folder):
        self.service = service
        self.folder = folder
        self.number = 0
        self.sent = dict.fromkeys(("referrals", "care_contacts", "patients"), 0)

    def file(self, name, batch_number):
        return Path(get_source_path(self.folder, name), f"part-{batch_number}.parquet")

    def deliver(self):
        """Append the rows added since the last batch and overwrite all other tables in full."""
        for name, offset in self.sent.items():
            self.file(name, self.number).parent.mkdir(parents=True, exist_ok=True)
            if rows := self.service.tables[name][offset:]:
                pq.write_table(
                    build_arrow_table(name, rows), self.file(name, self.number)
                )
                self.sent[name] += len(rows)
        for name, rows in self.service.tables.items():
            if name not in self.sent:
                pq.write_table(
                    build_arrow_table(name, rows), get_source_path(self.folder, name)
                )
        self.number += 1
        return str(self.folder)


def create_df(spark, rows, schema):
    """Create a DataFrame via Arrow so that it needs no Python workers."""
    parsed_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(parsed_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema))
    )


def connect(source):
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(get_source_path(source, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def query(source, sql):
    """Run ``sql`` in DuckDB and return its rows. The query may reference the cleaned tables."""
    return connect(source).execute(render_cleaned_query(sql)).fetchall()


def sort_rows(rows):
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df):
    return sort_rows(df.collect())


def assert_rows_equal(df, expected):
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual = rows_of(df)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, job_name, source):
    """Assert that ``df`` matches the SQL definition of ``job_name`` and return the expected rows."""
    cursor = connect(source).execute(get_sql_definition(job_name))
    columns = [column[0] for column in cursor.description]
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    expected = cursor.fetchall()
    assert_rows_equal(df, expected)
    return expected


def list_data_files(folder):
    return {path for path in Path(folder).rglob("part-*") if path.suffix != ".crc"}
