"""Matching reports and quality checks on small hand-written tables."""

import datetime as dt

from retentio.operators import matching, silver


def rows(df):
    return [tuple(r) for r in df.collect()]


def standardized(spark):
    return spark.createDataFrame(
        [("manaus ", "Manaus", "manaus", 100.0), ("manaus ", "Manaus", "manaus", 100.0), ("Manaos", "Manaus", "manaus", 91.5),
         ("belem", "Belem", "belem", 90.0), ("???", None, None, None), (None, None, None, 12.0)],
        "CIDADE string, CIDADE_PADRONIZADA string, CITY_MATCH_KEY string, CITY_MATCH_SCORE double")


def test_most_frequent_labels(spark):
    values = ["pre pago", " PRE PAGO ", "recarga", "Recarga", "chip", "app", None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "product string")
    assert rows(matching.infer_canonical_topk("product", df, k=3)) == [(1, "Pre Pago", 2), (2, "Recarga", 2), (3, "App", 1)]


def test_mapping_audit_lists_each_mapping_once_with_nulls_last(spark):
    assert rows(matching.mapping_audit(standardized(spark))) == [
        ("belem", "Belem", "belem", 90.0), ("Manaos", "Manaus", "manaus", 91.5), ("manaus ", "Manaus", "manaus", 100.0),
        ("???", None, None, None), (None, None, None, 12.0)]


def test_match_coverage(spark):
    table = standardized(spark)
    assert rows(matching.match_coverage(table, 91.0)) == [(6, 3, 50.0)]
    assert rows(matching.match_coverage(table.limit(0), 91.0)) == [(0, 0, None)]


def test_distinct_labels_count_rows(spark):
    assert rows(matching.distinct_labels(standardized(spark), "CIDADE_PADRONIZADA")) == [("Belem", 1), ("Manaus", 3), (None, 2)]


def test_duplicate_keys_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (None, "a")], "id int, product string")
    assert sorted(rows(silver.duplicate_keys(df, ["id", "product"])), key=str) == [(1, "a", 2), (None, "a", 3)]
