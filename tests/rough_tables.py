"""Generate source tables that are much dirtier and more skewed than the sample data.

The nulls, duplicate and conflicting rows, and hot keys are all synthetic test data.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from linguapath.sources.reader import get_source_path
from linguapath.sources.schemas import SOURCE_SCHEMAS
from tests.support import write_tables


def write_dirty_skewed_tables(source, output_dir, seed=7):
    """Write a dirtier copy of ``source`` in which one pathway holds a third of the rows."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(get_source_path(source, name)).to_pylist()
        for name in SOURCE_SCHEMAS
    }

    pathway_ids = sorted({row["pathway_id"] for row in tables["referrals"]} - {None})
    merged_pathway_ids = set(rng.sample(pathway_ids, len(pathway_ids) // 3))
    for name in ("referrals", "care_contacts"):
        for row in tables[name]:
            if row["pathway_id"] in merged_pathway_ids:
                row["pathway_id"] = "POOLED"
        tables[name] += _copies(tables[name], rng)
        _inject_nulls(tables[name], SOURCE_SCHEMAS[name].names, rng)

    person_ids = sorted({row["person_id"] for row in tables["patients"]} - {None})
    merged_person_ids = set(rng.sample(person_ids, len(person_ids) // 10))
    for row in tables["patients"]:
        if row["person_id"] in merged_person_ids:
            row["person_id"] = person_ids[0]
    _inject_nulls(tables["patients"], ["language_code_preferred", "person_id"], rng)

    for row in rng.sample(tables["submissions"], len(tables["submissions"]) // 10):
        row["is_latest"] = rng.choice([0, 1, 1, 2, None])
    tables["language_codes"] += _copies(tables["language_codes"], rng)
    _inject_nulls(tables["language_codes"], ["language_name"], rng)
    _inject_nulls(tables["providers"], ["region_name"], rng)

    for rows in tables.values():
        rng.shuffle(rows)
    as_tuples = {
        name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
    }
    return write_tables(output_dir, **as_tuples)


def _copies(rows, rng):
    """Return duplicates of 10% of the rows, half of them with one value from a random row."""
    duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
    for duplicate in duplicates[::2]:
        column = rng.choice(list(duplicate))
        duplicate[column] = rng.choice(rows)[column]
    return duplicates


def _inject_nulls(rows, columns, rng):
    for row in rows:
        for column in columns:
            if rng.random() < 0.02:
                row[column] = None


def write_low_cardinality_tables(output_dir, seed):
    """Write random tables with few distinct values, so ties and key collisions are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_flag():
        return nullable(choice(["True", "true ", "TRUE", "True", "false", " true"]))

    def jitter_date(start):
        return nullable(
            start + timedelta(choice([-200, -127, -29, -1, 0, 0, 1, 1, 19, 19, 28, 40]))
        )

    submissions = []
    for submission_id in range(24):
        provider = choice("ABCDEF")
        month = choice([1, 2, 3, 7, 8, 9, 10, 11, 11, 12, 12])
        for _ in range(choice([1, 2, 3])):
            start = date(2023, month, choice([1, 1, 2]))
            arrived_at = datetime(2023, month, 28, 23, tzinfo=UTC) + timedelta(
                choice([3, 3, 33, 95])
            )
            period = (start, start.replace(day=choice([20, 28])))
            is_latest = nullable(choice([0, 1, 1]))
            audit_id = 500 - len(submissions)
            submissions.append(
                (audit_id, submission_id, *period, is_latest, provider, arrived_at)
            )

    codes = [
        "en",
        "EN ",
        "en",
        "pl",
        "PL",
        "ur",
        "nb",
        "nn",
        "two",
        "none",
        "Polsh",
        "",
        " en",
    ]
    patients = [
        (n, nullable(choice(codes)), nullable(rng.randrange(40))) for n in range(80)
    ]

    def random_join_keys():
        audit_id, submission_id, start, *_ = choice(submissions)
        pathway_id = choice(
            ["p", "P", "P ", "é", f"{submission_id}-{choice('abcd')}", f"{audit_id}"]
        )
        return (
            nullable(pathway_id),
            nullable(rng.randrange(84)),
            nullable(submission_id),
            audit_id,
        ), start

    referrals, contacts = [], []
    for _ in range(700):
        join_keys, start = random_join_keys()
        dates = (
            jitter_date(start),
            nullable(jitter_date(start), 0.3),
            nullable(jitter_date(start), 0.4),
        )
        details = (
            nullable(choice(["46", "46 ", "42", "95", "x", ""])),
            nullable(choice([-1, 0, 2, 3, 9])),
        )
        age = nullable(choice([-1, 16, 25, 26, 70, 999]))
        referrals.append(
            (*join_keys, *dates, *details, *(random_flag() for _ in range(5)), age)
        )
    for _ in range(1800):
        join_keys, start = random_join_keys()
        contact_codes = (
            nullable(choice(["5", "05", "6 ", "5", "3", "2", " 5"])),
            nullable(choice(["2", " 3", "1"])),
        )
        language_fields = (
            nullable(choice(codes)),
            nullable(choice(["1", "2", "3", "4", "5", "5 ", "x", "01"])),
        )
        contact_id = nullable(choice(["a", "A", "b", str(rng.randrange(300))]))
        contacts.append(
            (
                contact_id,
                *join_keys,
                jitter_date(start),
                *contact_codes,
                *language_fields,
                choice([0, 60, 999]),
            )
        )

    language_names = {
        "en": "English",
        "pl": "Polish",
        "PL ": "Polish",
        "ur": "Urdu",
        "none": None,
    }
    language_names |= {
        "nb": "Norwegian",
        "nn": "Norwegian",
        "two": "One name",
        "TWO": "Another name",
    }
    mergers = {"A": None, "B": "A", "C": "D", "D": "C", "E": "unlisted"}
    return write_tables(
        output_dir,
        submissions=submissions,
        providers=[
            (p, p, nullable(choice("NS"), 0.3), successor)
            for p, successor in mergers.items()
        ],
        language_codes=list(language_names.items()),
        patients=patients,
        referrals=referrals + referrals[::9],
        care_contacts=contacts + contacts[::9],
    )
