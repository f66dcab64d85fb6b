"""The history of daily copies gives back every copy."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from retentio.plans import queries as jobs
from retentio.sources.history import copy_of, fold_in, folded_days, history


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_copy_is_rebuilt(spark):
    root = tempfile.mkdtemp(prefix="history-")
    copies = {  # Calendar gaps don't end a run of landed days.
        dt.date(2024, 1, 1): [("a", None), ("a", None), ("b", "x"), (None, None), ("c", "1")],
        dt.date(2024, 1, 2): [("a", None), ("b", "x"), (None, None), ("C", "1")],
        dt.date(2024, 1, 9): [("a", None), ("b", "x"), ("c", "1")],
        dt.date(2024, 1, 10): [],
        dt.date(2024, 1, 11): [("b", "x"), ("b", "x")],
    }
    frames = {day: spark.createDataFrame(copy, "k string, v string") for day, copy in copies.items()}
    for day, frame in frames.items():
        fold_in(frame, day, root)
    for day, copy in copies.items():
        assert rows(copy_of(spark, root, day)) == Counter(copy)
    before = rows(history(spark, root))
    d = lambda n: dt.date(2024, 1, n)
    assert before == Counter([
        ("a", None, 2, d(1), d(1)), ("a", None, 1, d(2), d(9)), ("b", "x", 1, d(1), d(9)), (None, None, 1, d(1), d(2)),
        ("c", "1", 1, d(1), d(1)), ("C", "1", 1, d(2), d(2)), ("c", "1", 1, d(9), d(9)), ("b", "x", 2, d(11), None)])
    fold_in(frames[d(11)], d(11), root)
    assert rows(history(spark, root)) == before
    assert folded_days(spark, root) == list(copies)
    with pytest.raises(ValueError):
        fold_in(frames[d(1)], d(5), root)


def test_raw_transactions(spark, sf001):
    found = jobs.transaction_copy_history(spark, sf001)
    extract = spark.read.parquet(f"{sf001}/transaction_extract.parquet")
    newest = extract.where(extract.ingest_date == jobs.flow.snapshot_dates(extract)[-1])
    kept = found.where("valid_to is null")
    assert kept.agg({"copies": "sum"}).first()[0] == newest.count()
    assert rows(kept.drop("copies", "valid_from", "valid_to")) == rows(newest.drop("ingest_date").distinct().select(*kept.columns[:5]))
