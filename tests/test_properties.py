"""Laws of the cleaning and key functions on generated text, and results that
do not depend on partitioning."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.functions import text
from retentio.operators import rfv
from tests.test_rfv import build

# Generated cells mix letters, accents, digits, punctuation and odd
# whitespace (tabs, no-break and ideographic spaces, separators).
ALPHABET = "aAbBçÇéÉíÍãõôzZ019 -/'.,\t 　 \u001cﬁ"
cells = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=20)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(cells)
def test_cleaning_functions_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for fn in (text.unicode_trim, text.blank_to_null, text.clean_text, text.match_key,
               text.display_label, text.normalize_name):
        once = df.select(fn(F.col("s")).alias("x"))
        pairs = once.select("x", fn(F.col("x")).alias("y")).collect()
        assert all(r.x == r.y for r in pairs), fn.__name__


@settings(max_examples=15, deadline=None)
@given(cells)
def test_match_keys_hold_letters_and_spaces_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.match_key(F.col("s"))).collect()]
    assert all(set(k) <= set("abcdefghijklmnopqrstuvwxyz \t\u001c") for k in got)


def test_cube_does_not_depend_on_partitioning(spark):
    customers, tx = build(spark)
    base = Counter(tuple(r) for r in rfv.rfv_cube(customers, tx).collect())
    for n in (1, 3, 7):
        again = rfv.rfv_cube(customers.repartition(n), tx.repartition(n, "PRODUTO_PADRONIZADO"))
        assert Counter(tuple(r) for r in again.collect()) == base
