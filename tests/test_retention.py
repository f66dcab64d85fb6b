"""Cohorts, moves between products and repurchase scores, against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators import reports, retention, rfv
from retentio.plans import flow

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def silver(spark, sf01):
    customers, transactions = flow.silver_rows(spark, sf01, cities=False)
    return customers.cache(), transactions.cache()


@pytest.fixture(scope="module")
def dated(silver):
    return [r for r in silver[1].collect() if r.VALOR_TRANSACAO and r.VALOR_TRANSACAO > 0 and r.ID_PESSOA is not None and r.DATA]


def month(day, ahead=0):
    return dt.date(day.year + (day.month - 1 + ahead) // 12, (day.month - 1 + ahead) % 12 + 1, 1)


def test_cohorts_follow_customers_by_month(silver, dated):
    active = defaultdict(set)
    for r in dated:
        if r.PRODUTO_PADRONIZADO in (reports.PRE_PAGO, reports.RECARGA):
            active[r.ID_PESSOA, r.PRODUTO_PADRONIZADO].add(month(r.DATA))
    expected = defaultdict(lambda: [0, 0])
    cohorts = defaultdict(int)
    for (customer, product), months in active.items():
        other = active.get((customer, reports.RECARGA if product == reports.PRE_PAGO else reports.PRE_PAGO), set())
        cohorts[product, min(months)] += 1
        for ahead in range(60):
            at = month(min(months), ahead)
            if at in months or at in other:
                expected[product, min(months), ahead][at not in months] += 1
    found = {tuple(r)[:3]: tuple(r)[3:] for r in retention.product_retention_cohorts(silver[1]).collect()}
    assert found == {key: (cohorts[key[:2]], *counts) for key, counts in expected.items()}
    assert all(same == n and other == 0 for (_, _, ahead), (n, same, other) in found.items() if ahead == 0)


def test_spending_around_the_move_to_the_top_up(silver, dated):
    moves = {r.ID_PESSOA: r.first_recarga for r in reports.cross_product_adoption(*silver).collect() if r.status == "migrated"}
    spent = {c: [Decimal(0)] * 3 for c, day in moves.items() if day + 90 * DAY <= dt.date(2024, 2, 1)}
    for r in dated:
        if r.ID_PESSOA in spent:
            ahead = (r.DATA - moves[r.ID_PESSOA]).days
            spent[r.ID_PESSOA][0] += r.VALOR_TRANSACAO * (-90 <= ahead < 0)
            spent[r.ID_PESSOA][1] += r.VALOR_TRANSACAO * (0 <= ahead < 90)
            spent[r.ID_PESSOA][2] += r.VALOR_TRANSACAO * (0 <= ahead < 90 and r.PRODUTO_PADRONIZADO == reports.PRE_PAGO)
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0])
    for customer, (before, after, voucher) in spent.items():
        row = expected[month(moves[customer])]
        for k, value in enumerate((1, before, after, voucher, after < before)):
            row[k] += value
    assert {r[0]: list(r)[1:] for r in retention.migration_revenue(*silver).collect()} == dict(expected)


def test_segments_of_each_month_follow_the_purchases_until_then(spark, silver, dated):
    first, last = dt.date(2022, 2, 1), dt.date(2024, 2, 1)
    history = retention.monthly_segments(silver[1], first, last).collect()
    found = {(r.ref_date, r.ID_PESSOA): r for r in history}
    purchases = defaultdict(list)
    for r in dated:
        purchases[r.ID_PESSOA].append((r.DATA, r.VALOR_TRANSACAO))
    expected = {}
    for ahead in range(25):
        for customer, bought in purchases.items():
            past = [(day, value) for day, value in bought if day <= month(first, ahead)]
            if past:
                expected[month(first, ahead), customer] = (
                    (month(first, ahead) - max(past)[0]).days, len(past), sum(value for _, value in past))
    assert len(history) == len(found)
    assert {key: (r.recencia_dias, r.frequencia, r.valor_total) for key, r in found.items()} == expected
    for (day, customer), r in found.items():
        before = found.get((month(day, -1), customer))
        assert r.cluster_before == (before and before.cluster_rfv)
    # At the reference date the segments are the overall ones, for customers without later or undated purchases.
    undated = {r.ID_PESSOA for r in rfv.positive_amounts(silver[1]).where("DATA is null").collect()}
    same = [r for r in rfv.customer_segments(*silver).collect()
            if r.ID_PESSOA in purchases and r.ID_PESSOA not in undated and max(purchases[r.ID_PESSOA])[0] <= last]
    assert same and all(found[last, r.ID_PESSOA].cluster_rfv == r.cluster_rfv_total for r in same)


def test_scores_rank_as_well_as_purchase_counts_and_ignore_the_future(spark, dated):
    cutoff = dt.date(2023, 12, 3)
    purchases = spark.createDataFrame([(r.ID_PESSOA, r.DATA) for r in dated], "ID_PESSOA long, DATA date").cache()
    scored = retention.repurchase_propensity(purchases, cutoff).cache()
    counts = purchases.where(F.col("DATA") < F.lit(cutoff)).groupBy("ID_PESSOA").agg(F.count(F.lit(1)).cast("double").alias("score"))
    by_count = retention.ranking_quality(counts.join(scored.drop("score"), "ID_PESSOA"))
    assert retention.ranking_quality(scored) > by_count - 0.01
    past = retention.repurchase_propensity(purchases.where(F.col("DATA") < F.lit(cutoff)), cutoff).collect()
    now = {r.ID_PESSOA: r for r in scored.collect()}
    assert len(past) == len(now) and not any(r.bought for r in past)
    assert all(r.score == pytest.approx(now[r.ID_PESSOA].score) and 0 <= r.score <= 1 for r in past)
    later = {r.ID_PESSOA for r in dated if cutoff <= r.DATA < cutoff + 60 * DAY}
    assert all(r.bought == (r.ID_PESSOA in later) for r in now.values())


def test_customers_without_a_past_to_learn_from_are_ranked_by_purchases(spark):
    rows = spark.createDataFrame([(k % 3, dt.date(2023, 12, 1)) for k in range(7)], "ID_PESSOA long, DATA date")
    found = {r.ID_PESSOA: r.score for r in retention.repurchase_propensity(rows, dt.date(2023, 12, 3)).collect()}
    assert found[0] > found[1] == found[2] > 0
    assert retention.repurchase_propensity(rows.limit(0), dt.date(2023, 12, 3)).collect() == []


def test_migration_curve_follows_customers_one_by_one(spark, sf001):
    customers, transactions = flow.silver_rows(spark, sf001, cities=False)
    end, starts = dt.date(2024, 2, 1), defaultdict(dict)
    for r in transactions.where("VALOR_TRANSACAO > 0").collect():
        if r.DATA is not None and r.DATA <= end:
            old = starts[r.ID_PESSOA].get(r.PRODUTO_PADRONIZADO, r.DATA)
            starts[r.ID_PESSOA][r.PRODUTO_PADRONIZADO] = min(old, r.DATA)
    waits = defaultdict(list)
    for id_pessoa, tier in {(r.ID_PESSOA, r.NIVEL_CLIENTE) for r in customers.collect()}:
        voucher, top_up = (starts[id_pessoa].get(p) for p in ("Vale Pre Pago", "Recarga Digital"))
        if id_pessoa is not None and voucher and (top_up is None or top_up > voucher):
            waits[tier].append((((top_up or end) - voucher).days, top_up is not None))
    expected = {}
    for tier, each in waits.items():
        share = 1.0
        for days in sorted({days for days, moved in each if moved}):
            at_risk, moved = sum(d >= days for d, _ in each), each.count((days, True))
            share *= 1 - moved / at_risk
            expected[tier, days] = (at_risk, moved, pytest.approx(share))
    found = {(r.NIVEL_CLIENTE, r.days): (r.n_at_risk, r.n_moved, r.share_waiting) for r in retention.migration_curve(customers, transactions).collect()}
    assert expected and found == expected
