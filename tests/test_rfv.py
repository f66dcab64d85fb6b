"""The RFV cube on a small hand-built case and on every band edge."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators import rfv

D = dt.date


def build(spark):
    customers = spark.createDataFrame(
        [(i, f"City {i}", Decimal(1)) for i in range(1, 8)],
        "ID_PESSOA bigint, CIDADE_PADRONIZADA string, NIVEL_CLIENTE decimal(6,0)",
    )
    lines = [
        (1, "Recarga Digital", D(2024, 1, 2), "100.00", 10),
        (1, "Vale Pre Pago", D(2023, 6, 5), "49.99", 1),
        (2, "Vale Pre Pago", D(2024, 1, 1), "100.00", 6),
        (3, None, D(2023, 10, 4), "70.00", 3),
        (4, "Vale Pre Pago", D(2024, 1, 20), "0.00", 1),
        (4, "Vale Pre Pago", D(2024, 1, 21), "-10.00", 1),
        (5, "Recarga Digital", None, "50.00", 1),
        (6, "Recarga Digital", D(2024, 2, 10), "10.00", 1),
        (99, "Recarga Digital", D(2024, 1, 15), "20.00", 1),
        (None, "Recarga Digital", D(2024, 1, 15), "-5.00", 1),
    ]
    rows = [(i, p, d, Decimal(v)) for i, p, d, v, n in lines for _ in range(n)]
    tx = spark.createDataFrame(
        rows, "ID_PESSOA bigint, PRODUTO_PADRONIZADO string, DATA date, VALOR_TRANSACAO decimal(18,2)"
    )
    return customers, tx


EXPECTED = {
    (1, "Recarga Digital"): (30, 10, Decimal("1000.00"), 5, 5, 5, "Clientes VIP", 15, "Clientes VIP"),
    (1, "Vale Pre Pago"): (241, 1, Decimal("49.99"), 1, 2, 1, "Adormecidos", 15, "Clientes VIP"),
    (2, "Vale Pre Pago"): (31, 6, Decimal("600.00"), 4, 4, 4, "Engajados", 12, "Engajados"),
    (3, None): (120, 3, Decimal("210.00"), 3, 3, 3, "Em risco", 9, "Em risco"),
    (4, None): (None, 0, Decimal("0.00"), 1, 1, 1, "Inativos", 3, "Inativos"),
    (5, "Recarga Digital"): (None, 1, Decimal("50.00"), 1, 2, 2, "Adormecidos", 5, "Adormecidos"),
    (6, "Recarga Digital"): (-9, 1, Decimal("10.00"), 5, 2, 1, "Em risco", 8, "Em risco"),
    (7, None): (None, 0, Decimal("0.00"), 1, 1, 1, "Inativos", 3, "Inativos"),
}


def test_product_rows_add_up_to_totals(spark):
    customers, tx = build(spark)
    cube = rfv.rfv_cube(customers, tx)
    sums = cube.groupBy("ID_PESSOA").agg(
        F.sum("frequencia_prod").alias("f"), F.first("frequencia_total").alias("ft"),
        F.sum("valor_total_prod").alias("v"), F.first("valor_total_geral").alias("vt"),
    ).collect()
    for r in sums:
        assert r.f == r.ft and r.v == r.vt


@pytest.mark.parametrize(
    "recency, score", [(30, 5), (31, 4), (60, 4), (61, 3), (120, 3), (121, 2), (240, 2), (241, 1), (None, 1), (-5, 5)]
)
def test_recency_band_edges(spark, recency, score):
    df = spark.createDataFrame([(recency,)], "r int")
    assert df.select(rfv.score_at_most(F.col("r"), rfv.DEFAULT_BANDS.recency)).first()[0] == score


@pytest.mark.parametrize("freq, score", [(0, 1), (1, 2), (2, 2), (3, 3), (5, 3), (6, 4), (9, 4), (10, 5)])
def test_frequency_band_edges(spark, freq, score):
    df = spark.createDataFrame([(freq,)], "f bigint")
    assert df.select(rfv.score_at_least(F.col("f"), rfv.DEFAULT_BANDS.frequency)).first()[0] == score


@pytest.mark.parametrize(
    "value, score",
    [("49.99", 1), ("50", 2), ("199.99", 2), ("200", 3), ("499.99", 3), ("500", 4), ("999.99", 4), ("1000", 5)],
)
def test_value_band_edges(spark, value, score):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(18,2)")
    assert df.select(rfv.score_at_least(F.col("v"), rfv.DEFAULT_BANDS.value)).first()[0] == score


def test_every_score_has_its_segment(spark):
    df = spark.createDataFrame([(s,) for s in range(3, 16)], "s int")
    got = [r[0] for r in df.select(rfv.segment_name(F.col("s"))).collect()]
    assert got == ["Inativos"] + ["Adormecidos"] * 3 + ["Em risco"] * 3 + ["Engajados"] * 3 + ["Clientes VIP"] * 3


def test_custom_bands_with_defaults_equal_default(spark):
    customers, tx = build(spark)
    a = rfv.customer_segments(customers, tx).collect()
    b = rfv.customer_segments(customers, tx, rfv.REFERENCE_DATE, rfv.Bands()).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
