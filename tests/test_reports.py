"""Report jobs against brute-force pandas versions computed from the same
silver rows (collected: the test tables are small)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from retentio.operators import reports, rfv
from retentio.plans import flow
from retentio.plans import queries as jobs

CANON = ("Vale Pre Pago", "Recarga Digital")


@pytest.fixture(scope="module")
def silver(spark, sf01):
    cust = flow.silver_customer_rows(spark, sf01)
    tx = flow.silver_transaction_rows(spark, sf01)
    return cust, tx, cust.toPandas(), tx.toPandas()


def positive(tx: pd.DataFrame) -> pd.DataFrame:
    return tx[tx["VALOR_TRANSACAO"].notna() & (tx["VALOR_TRANSACAO"] > 0)]


def rows(df) -> Counter:
    return Counter(tuple(None if pd.isna(v) else v for v in r) for r in df.collect())


def key(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_volume_pivot(silver):
    cust, tx, c, t = silver
    p = positive(t)
    p = p[p["ID_PESSOA"].notna()]
    def vol(prod=None):
        q = p if prod is None else p[p["PRODUTO_PADRONIZADO"] == prod]
        return q.groupby("ID_PESSOA")["VALOR_TRANSACAO"].sum()
    tot, rec, pre = vol(), vol("Recarga Digital"), vol("Vale Pre Pago")
    want = Counter()
    for r in c.itertuples():
        i = key(r.ID_PESSOA)
        get = lambda s: Decimal(s.get(i, Decimal("0.00"))) if i is not None else Decimal("0.00")
        want[(i, key(r.CIDADE_PADRONIZADA), key(r.NIVEL_CLIENTE), get(tot), get(rec), get(pre))] += 1
    got = rows(reports.customer_volume_pivot(cust, tx))
    assert got == want


def test_metrics_by_product(silver):
    _cust, tx, _c, t = silver
    p = positive(t)
    want = Counter()
    for (i, prod), g in p.groupby([p["ID_PESSOA"].astype("object"), p["PRODUTO_PADRONIZADO"].astype("object")], dropna=False):
        dates = g["DATA"].dropna()
        want[(key(i), key(prod), dates.max() if len(dates) else None, len(g), g["VALOR_TRANSACAO"].sum())] += 1
    assert rows(rfv.metrics_by_product(tx)) == want


def test_store_and_monthly_summaries(silver):
    _cust, tx, _c, t = silver
    p = positive(t)
    want = Counter()
    for (s, prod), g in p.groupby([p["NUM_LOJA"], p["PRODUTO_PADRONIZADO"]], dropna=False):
        want[(key(s), key(prod), len(g), g["VALOR_TRANSACAO"].sum(), g["ID_PESSOA"].dropna().nunique())] += 1
    assert rows(reports.store_product_summary(tx)) == want
    m = p[p["DATA"].notna() & p["PRODUTO_PADRONIZADO"].isin(CANON)].copy()
    m["month"] = m["DATA"].map(lambda d: d.replace(day=1))
    want = Counter()
    for (mo, prod), g in m.groupby(["month", "PRODUTO_PADRONIZADO"]):
        want[(mo, prod, len(g), g["VALOR_TRANSACAO"].sum(), g["ID_PESSOA"].dropna().nunique())] += 1
    assert rows(reports.monthly_product_trend(tx)) == want


def test_cross_product_adoption(silver):
    cust, tx, c, t = silver
    known = set(c["ID_PESSOA"].dropna())
    p = positive(t)
    p = p[p["PRODUTO_PADRONIZADO"].isin(CANON) & p["ID_PESSOA"].isin(known)]
    want = Counter()
    for i, g in p.groupby("ID_PESSOA"):
        v = g[g["PRODUTO_PADRONIZADO"] == "Vale Pre Pago"]
        r = g[g["PRODUTO_PADRONIZADO"] == "Recarga Digital"]
        fv = v["DATA"].dropna().min() if v["DATA"].notna().any() else None
        fr = r["DATA"].dropna().min() if r["DATA"].notna().any() else None
        if len(r) == 0:
            st = "vale_only"
        elif len(v) == 0:
            st = "recarga_only"
        elif fv is None or fr is None:
            st = "undated"
        else:
            st = "migrated" if fr > fv else "recarga_first" if fr < fv else "same_day"
        want[(i, fv, fr, st)] += 1
    assert rows(reports.cross_product_adoption(cust, tx)) == want


def test_product_engagement(spark, sf01):
    cube = flow.gold_cube(spark, sf01)
    c = cube.toPandas()
    want = Counter()
    for (prod, seg), g in c.groupby([c["PRODUTO"].astype("object"), c["cluster_rfv_prod"]], dropna=False):
        want[(key(prod), seg, len(g), g["ID_PESSOA"].dropna().nunique(), g["valor_total_prod"].sum(),
              round(g["rfv_score_prod"].mean(), 9), round(g["rfv_score_total"].mean(), 9))] += 1
    got = Counter()
    for r in reports.product_engagement(cube).collect():
        got[(r[0], r[1], r[2], r[3], r[4], round(r[5], 9), round(r[6], 9))] += 1
    assert got == want


def test_snapshot_changes(spark, sf01):
    old = flow.silver_customer_rows(spark, sf01, dt.date(2024, 1, 31)).toPandas()
    new = flow.silver_customer_rows(spark, sf01, dt.date(2024, 2, 1)).toPandas()
    def single(df):
        df = df[df["ID_PESSOA"].notna()]
        counts = df["ID_PESSOA"].value_counts()
        return {i: r for i, r in df.set_index("ID_PESSOA").iterrows()}, counts
    o, oc = single(old)
    n, nc = single(new)
    want = Counter()
    for i in set(o) | set(n):
        if oc.get(i, 1) != 1 or nc.get(i, 1) != 1:
            continue
        if i not in o:
            ch = "new"
        elif i not in n:
            ch = "missing"
        else:
            a, b = o[i], n[i]
            same = lambda x, y: (key(x) is None and key(y) is None) or key(x) == key(y)
            ch = "same" if same(a.NIVEL_CLIENTE, b.NIVEL_CLIENTE) and same(a.CIDADE_PADRONIZADA, b.CIDADE_PADRONIZADA) else "changed"
        want[(i, ch, key(o[i].NIVEL_CLIENTE) if i in o else None, key(n[i].NIVEL_CLIENTE) if i in n else None)] += 1
    assert rows(jobs.customer_snapshot_changes(spark, sf01)) == want


def test_approximate_statistics_hold_their_error_bounds(spark, sf01, silver):
    _cust, tx, _c, t = silver
    p = positive(t)
    exact = {key(k): g["ID_PESSOA"].dropna().nunique()
             for k, g in p.groupby(p["PRODUTO_PADRONIZADO"].astype("object"), dropna=False)}
    for prod, est in reports.approx_distinct_buyers_by_product(tx).collect():
        assert abs(est - exact[prod]) <= 0.05 * exact[prod]
    totals = p[p["ID_PESSOA"].notna()].groupby("ID_PESSOA")["VALOR_TRANSACAO"].sum().sort_values().tolist()
    n = len(totals)
    got = sorted(jobs.approx_customer_value_quantiles(spark, sf01).collect())
    values = [v for _p, v in got]
    assert values == sorted(values)
    for prob, v in got:
        ranks = [i + 1 for i, x in enumerate(totals) if x == v]
        assert ranks and min(abs(r - prob * n) for r in ranks) <= 0.01 * n + 1
