"""City and product standardisation against a brute-force Python version on
the real tables: every distinct raw value scored against every canonical key."""

from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from retentio.functions import fuzzy, text
from retentio.operators import matching
from retentio.plans import flow


@lru_cache(None)
def key_of(value):
    row = SparkSession.active().createDataFrame([(value,)], "s string").select(text.match_key(F.col("s")))
    return row.first()[0]


def python_index(labels):
    """(key -> (position, label)) with first position and last label."""
    index = {}
    for pos, label in labels:
        key = key_of(label)
        if not key:
            continue
        if key in index:
            index[key] = (index[key][0], label)
        else:
            index[key] = (pos, label)
    return index


def python_best(raw, index):
    q = key_of(raw)
    if not q or not index:
        return q, None
    return q, max(((fuzzy.exact_weighted_ratio(q, k), -p, k, lab) for k, (p, lab) in index.items()))


def python_display(s):
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split())


def test_city_standardisation_matches_brute_force(spark, sf01):
    std = flow.standardized_customers(spark, sf01)
    dim = flow.city_index(spark, sf01).collect()
    index = {r.key: (r.position, r.label) for r in dim}
    lines = spark.read.parquet(f"{sf01}/city_canon.parquet").orderBy("line_no").collect()
    kept = [line.line.strip() for line in lines if line.line.strip()]
    assert index == python_index(list(enumerate(kept, start=1)))
    seen = {}
    for r in std.select("CIDADE", "CIDADE_PADRONIZADA", "CITY_MATCH_KEY", "CITY_MATCH_SCORE").distinct().collect():
        assert r.CIDADE not in seen, "one raw city maps to one result"
        seen[r.CIDADE] = r
        if r.CIDADE is None:
            assert (r.CIDADE_PADRONIZADA, r.CITY_MATCH_KEY, r.CITY_MATCH_SCORE) == (None, None, 0.0)
            continue
        q, best = python_best(r.CIDADE, index)
        if best is None:
            assert (r.CIDADE_PADRONIZADA, r.CITY_MATCH_KEY, r.CITY_MATCH_SCORE) == (python_display(r.CIDADE), None, 0.0)
        elif best[0] >= 80:
            assert (r.CIDADE_PADRONIZADA, r.CITY_MATCH_KEY) == (python_display(best[3]), best[2])
            assert r.CITY_MATCH_SCORE == float(best[0])
        else:
            assert (r.CIDADE_PADRONIZADA, r.CITY_MATCH_KEY) == (python_display(r.CIDADE), None)
            assert r.CITY_MATCH_SCORE == float(best[0])


def test_product_standardisation_matches_brute_force(spark, sf01):
    std = flow.standardized_transactions(spark, sf01)
    index = python_index([(1, "Vale Pre Pago"), (2, "Recarga Digital")])
    for r in std.select("PRODUTO", "PRODUTO_PADRONIZADO").distinct().collect():
        if r.PRODUTO is None:
            assert r.PRODUTO_PADRONIZADO is None
            continue
        q, best = python_best(r.PRODUTO, index)
        want = best[3] if best is not None and best[0] >= 80 else r.PRODUTO
        assert r.PRODUTO_PADRONIZADO == want, r.PRODUTO


def test_matching_keeps_row_count(spark, sf01):
    v = flow.validated_customers(spark, sf01)
    assert matching.standardize_cities(v, flow.city_index(spark, sf01)).count() == v.count()


def test_canonical_index_clash_and_empty_keys(spark):
    dim = spark.createDataFrame(
        [(1, "Belem"), (2, "Manaus"), (3, "Belém"), (4, "42")], "position int, label string"
    )
    got = {r.key: (r.position, r.label) for r in matching.canonical_index(dim).collect()}
    assert got == {"belem": (1, "Belém"), "manaus": (2, "Manaus")}


def test_empty_index_leaves_cities_unmatched(spark):
    rows = spark.createDataFrame([("porto x",), (None,), ("123",)], "CIDADE string")
    empty = spark.createDataFrame([], "key string, position int, label string")
    got = [tuple(r) for r in matching.standardize_cities(rows, empty).orderBy(F.col("CIDADE").asc_nulls_first()).collect()]
    assert got == [(None, None, None, 0.0), ("123", "123", None, 0.0), ("porto x", "Porto X", None, 0.0)]


def test_tie_goes_to_first_position(spark):
    dim = spark.createDataFrame([(1, "Manaus"), (2, "Manacapuru")], "position int, label string")
    rows = spark.createDataFrame([("mana",), ("manao",)], "CIDADE string")
    got = {r.CIDADE: (r.CIDADE_PADRONIZADA, r.CITY_MATCH_SCORE)
           for r in matching.standardize_cities(rows, matching.canonical_index(dim)).collect()}
    assert got == {"mana": ("Manaus", 90.0), "manao": ("Manacapuru", 80.0)}
