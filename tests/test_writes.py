"""Jobs that leave tables behind: reruns replace instead of appending,
merges touch only changed ids, CSV snapshots read back without loss."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retentio.operators import merge, silver
from retentio.plans import flow, refresh
from retentio.plans import queries as jobs
from retentio.sources import published, sinks


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_rerun_gives_the_same_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")

    def tables():
        dated = {t: rows(spark.read.parquet(f"{out}/{t}")) for t in ("validated/clientes", "validated/transacoes", "final/clientes", "final/transacoes")}
        names = ("silver_transacoes", "gold_cubo_clientes", "gold_sanity_checks", "city_match_coverage")
        return dated | {t: rows(published.read(spark, out, t)) for t in names}

    first = rows(refresh.refresh_raw_to_gold(spark, sf001, out))
    before = tables()
    assert rows(refresh.refresh_raw_to_gold(spark, sf001, out)) == first
    assert tables() == before
    assert first == rows(flow.gold_cube(spark, sf001))


def test_refreshing_two_days_gives_the_second_days_cube(spark, sf001):
    days = tempfile.mkdtemp(prefix="refresh-days-")
    for name in ("customer_extract", "transaction_extract"):
        extract = spark.read.parquet(f"{sf001}/{name}.parquet")
        extract.where("ingest_date = '2024-01-31'").write.parquet(f"{days}/first/{name}.parquet")
        extract.write.parquet(f"{days}/second/{name}.parquet")
    for day in ("first", "second"):
        spark.read.parquet(f"{sf001}/city_canon.parquet").write.parquet(f"{days}/{day}/city_canon.parquet")
        cube = refresh.refresh_raw_to_gold(spark, f"{days}/{day}", f"{days}/out")
    assert rows(cube) == rows(flow.gold_cube(spark, sf001))
    # Every violating key is reported.
    reported = published.read(spark, f"{days}/out", "silver_clientes_key_violations")
    assert rows(reported) == rows(silver.primary_key_violations(flow.silver_customer_rows(spark, sf001)))


def test_failed_key_check_keeps_previous_silver_customers(spark, sf001):
    out = tempfile.mkdtemp(prefix="silver-")
    customers = flow.silver_customer_rows(spark, sf001, cities=False)
    good = customers.where("ID_PESSOA is not null").dropDuplicates(["ID_PESSOA"])
    stored = rows(silver.publish_customers(good, out, "clientes"))
    # The extract carries repeated customer ids.
    with pytest.raises(silver.PrimaryKeyViolation):
        silver.publish_customers(customers, out, "clientes")
    assert rows(published.read(spark, out, "clientes")) == stored == rows(good)


def test_tables_are_replaced_together_or_not_at_all(spark):
    out = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(KeyError):
        published.read(spark, out, "a")
    published.publish(out, {"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(Exception, match="made up"):
        published.publish(out, {"a": spark.range(9), "b": spark.range(2).selectExpr("raise_error('made up') as id")})
    assert [published.read(spark, out, name).count() for name in "ab"] == [3, 4]
    published.publish(out, {"b": spark.range(1)})
    assert [published.read(spark, out, name).count() for name in "ab"] == [3, 1]


def test_merge_updates_changed_ids_only(spark, sf001):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    old = flow.silver_customer_rows(spark, sf001, dt.date(2024, 1, 31))
    new = flow.silver_customer_rows(spark, sf001, dt.date(2024, 2, 1))
    v0 = merge.merge_snapshot(spark, old, path)
    v1 = merge.merge_snapshot(spark, new, path)
    v2 = merge.merge_snapshot(spark, new, path)
    assert (v0, v1, v2) == (0, 1, 1)
    assert merge.merge_snapshot(spark, new.repartition(7, "CIDADE"), path) == 1
    merged = merge.current_table(spark, path)
    new_ids = {r[0] for r in new.select("ID_PESSOA").where(F.col("ID_PESSOA").isNotNull()).distinct().collect()}
    old_ids = {r[0] for r in old.select("ID_PESSOA").where(F.col("ID_PESSOA").isNotNull()).distinct().collect()}
    got = {r.ID_PESSOA: r.INGEST_DATE for r in merged.collect()}
    assert set(got) == new_ids | old_ids
    assert all(got[i] == dt.date(2024, 2, 1) for i in new_ids)
    assert all(got[i] == dt.date(2024, 1, 31) for i in old_ids - new_ids)
    # The second version holds only ids of the newer snapshot.
    v1_rows = spark.read.parquet(path).where("version = 1").select("ID_PESSOA").distinct().collect()
    assert {r[0] for r in v1_rows} <= new_ids


def test_csv_snapshot_reads_back_as_written(spark, sf001):
    validated = flow.validated_transactions(spark, sf001)
    back = jobs.csv_snapshot_sink(spark, sf001)
    want = Counter(
        (r.ID_PESSOA, r.PRODUTO, r.NUM_LOJA, str(r.INGEST_DATE)) for r in validated.collect()
    )
    got = Counter((r.ID_PESSOA, r.PRODUTO, r.NUM_LOJA, r.INGEST_DATE) for r in back.collect())
    assert got == want
    parsed = back.select(F.col("VALOR_TRANSACAO").cast("double").alias("v"))
    assert sorted(r.v for r in parsed.collect() if r.v is not None) == sorted(
        r.VALOR_TRANSACAO for r in validated.collect() if r.VALOR_TRANSACAO is not None
    )


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_validated_rows_need_no_sort_to_be_written_by_date(spark, sf001, capsys):
    validated = flow.validated_transactions(spark, sf001)
    assert "Sort" not in plan_of(validated.sortWithinPartitions("INGEST_DATE"), capsys)


def test_a_validated_snapshot_needs_no_sort_to_be_written_by_date(spark, sf001, capsys):
    validated = jobs.validate_transaction_snapshot(spark, sf001)
    assert "Sort" not in plan_of(validated.sortWithinPartitions("INGEST_DATE"), capsys)


def test_standardised_rows_need_no_sort_to_be_written_by_date(spark, sf001, capsys):
    standardised = flow.standardized_transactions(spark, sf001)
    assert "Sort" not in plan_of(standardised.sortWithinPartitions("INGEST_DATE"), capsys)


def test_rows_read_back_for_one_date_need_no_sort_to_be_written_again(spark, capsys):
    day = dt.date(2024, 2, 1)
    rows_of_day = spark.range(3).withColumn("INGEST_DATE", F.lit(day))
    stored = sinks.write_parquet_by_date(rows_of_day, tempfile.mkdtemp(prefix="by-date-"), date=day)
    assert "Sort" not in plan_of(stored.sortWithinPartitions("INGEST_DATE"), capsys)
    assert rows(stored) == rows(rows_of_day)


def test_purchases_are_parsed_before_rows_are_dropped(spark, sf001, capsys):
    assert "RLIKE" not in plan_of(jobs._purchases(spark, sf001), capsys)
