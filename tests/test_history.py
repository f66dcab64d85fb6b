"""The cubes of all landed days, and silver tables without invalid rows."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

from retentio.operators import quarantine
from retentio.plans import backfill, flow
from retentio.plans import queries as jobs
from retentio.sources import published


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_day_has_the_cube_of_its_own_snapshots(spark, sf001):
    days, root = tempfile.mkdtemp(prefix="days-"), tempfile.mkdtemp(prefix="history-")
    for name in ("customer_extract", "transaction_extract"):
        extract = spark.read.parquet(f"{sf001}/{name}.parquet")
        extract.where("ingest_date = '2024-01-31'").write.parquet(f"{days}/{name}.parquet")
    spark.read.parquet(f"{sf001}/city_canon.parquet").write.parquet(f"{days}/city_canon.parquet")
    first = rows(backfill.backfill(spark, days, root))
    assert set(first) == {(dt.date(2024, 1, 31), *row) for row in rows(flow.gold_cube(spark, days))}
    # A later snapshot adds a day and leaves the earlier one alone.
    both = rows(backfill.backfill(spark, sf001, root))
    newest = Counter({(dt.date(2024, 2, 1), *row): n for row, n in rows(flow.gold_cube(spark, sf001)).items()})
    assert both == first + newest
    journal = spark.read.json(f"{root}/journal").count()
    assert rows(backfill.backfill(spark, sf001, root)) == both
    assert spark.read.json(f"{root}/journal").count() == journal
    assert rows(backfill.backfill(spark, sf001, root, again=(dt.date(2024, 1, 31),))) == both
    assert published.read(spark, root, "match_coverage/2024-01-31").first().n_rows > 0


def test_rejected_and_accepted_rows_are_the_input(spark, sf001):
    customers, transactions = (df.cache() for df in flow.silver_rows(spark, sf001, cities=False))
    good, bad = quarantine.split_customers(customers)
    assert rows(good) + rows(bad.drop("reasons")) == rows(customers)
    versions = defaultdict(Counter)
    for row in customers.collect():
        versions[row.ID_PESSOA][tuple(row)] += 1
    assert rows(good) == Counter(next(iter(found)) for id_, found in versions.items() if id_ is not None and len(found) == 1)
    fine, off = quarantine.split_transactions(transactions, good)
    assert rows(fine) + rows(off.drop("reasons")) == rows(transactions)
    known, expected = {r.ID_PESSOA for r in good.collect()}, Counter()
    for r in transactions.collect():
        date_ok = r.DATA is not None and dt.date(2000, 1, 1) <= r.DATA <= dt.date(2024, 2, 1)
        amount_ok = r.VALOR_TRANSACAO is not None and 0 < r.VALOR_TRANSACAO <= 1_000_000
        for reason, holds in (("id_unknown", r.ID_PESSOA not in known), ("date_invalid", not date_ok), ("amount_invalid", not amount_ok)):
            expected["transacoes", r.ID_PESSOA, reason] += holds
    for id_, found in versions.items():
        n = sum(found.values())
        expected["clientes", id_, "id_missing"] = n if id_ is None else 0
        expected["clientes", id_, "id_conflict"] = n if id_ is not None and len(found) > 1 else 0
        expected["clientes", id_, "repeated"] = n - 1 if id_ is not None and len(found) == 1 else 0
    counted = {(r.dataset, r.ID_PESSOA, r.reason): r.n_rows for r in jobs.load_silver_with_quarantine(spark, sf001).collect()}
    assert counted == dict(+expected)
