"""Extracts that arrive as raw files give the cube of the same records."""

import csv
import datetime as dt
import io
import tempfile
from collections import Counter

import pytest

from retentio.operators.cleaning import NoSnapshotError
from retentio.plans import flow, raw_files

SCHEMA = "file_id long, dataset string, source_file string, landed_ts timestamp, content binary"
DAY = dt.datetime(2024, 2, 1, 5, tzinfo=dt.timezone.utc)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def as_file(records, names, encoding="utf-8"):
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\r\n" if encoding == "utf-8" else "\n")
    writer.writerow(names)
    writer.writerows(records)
    return text.getvalue().encode(encoding, "strict")


def files_of(spark, tables_dir, parts):
    """The newest extracts as files: ``parts`` of each, columns in another order in every other file."""
    found = []
    for dataset, (table, columns) in raw_files.EXTRACTS.items():
        extract = spark.read.parquet(f"{tables_dir}/{table}.parquet").where("ingest_date = '2024-02-01'").select(*columns).collect()
        for k in range(parts):
            order = list(reversed(range(len(columns)))) if k % 2 else list(range(len(columns)))
            names = [f" {columns[i].replace('_', '--')} " if k % 2 else columns[i].upper() for i in order]
            records = [[record[i] for i in order] + [""] for record in extract[k::parts]]
            found.append((dataset, f"{dataset}_{k}.csv", DAY, as_file(records, [*names, "an extra column"])))
        # Neither an earlier copy, nor an older day, nor a file without bytes adds anything.
        old = as_file([["1"] * len(columns)], columns)
        found += [(dataset, f"{dataset}_0.csv", DAY - dt.timedelta(hours=1), old), (dataset, "other.csv", DAY - dt.timedelta(days=1), old),
                  (dataset, "empty.csv", DAY, b"")]
    return spark.createDataFrame([(k, *file) for k, file in enumerate(found)], SCHEMA)


def test_a_dataset_without_files_stops_the_run(spark, sf001):
    files = files_of(spark, sf001, 1).where("dataset = 'clientes'")
    with pytest.raises(NoSnapshotError, match="transacoes"):
        raw_files.refresh_from_files(spark, files, spark.range(0), tempfile.mkdtemp(prefix="raw-files-"))


def test_other_columns_keep_a_record_and_the_first_of_equal_headers_counts(spark):
    content = b"id,ID,Canal\n1,2,x\n,,web\n,,NA\n3\n"
    files = spark.createDataFrame([(content, DAY.date())], "content binary, ingest_date date")
    found = [(r.id, r.data, r[raw_files.OTHER]) for r in raw_files.snapshot(files, ("id", "data")).collect()]
    assert found == [("1", None, "2"), (None, None, "web"), (None, None, None), ("3", None, None)]
