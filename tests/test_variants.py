"""Clusters of similar keys against the score of every pair."""

import random
import uuid

import pytest

from retentio.functions.fuzzy import weighted_ratio
from retentio.operators.components import connected_components
from retentio.operators.variants import variant_clusters
from retentio.plans import queries
from retentio.session import new_run_dir


def clusters_of_all_pairs(keys):
    root = {key: key for key in keys}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in keys:
        for b in keys:
            if a < b and weighted_ratio(a, b) >= 80:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {key: top(key) for key in keys}


def random_keys(seed):
    """Made-up keys: short ones, repeated words, typing errors and shared words."""
    rng = random.Random(seed)
    word = lambda low, high, letters: "".join(rng.choices(letters, k=rng.randint(low, high)))
    words = [word(1, 9, "abcdefghijklmnopqrstuvwxyz") for _ in range(40)]
    keys = {"na", "n a", "nan", "a", "a a a", "b"}
    for _ in range(55):
        key = " ".join(rng.choices(words, k=rng.randint(1, 4)))
        keys.add(key)
        i = rng.randrange(len(key))
        keys.add(" ".join((key[:i] + rng.choice(["", "x", "q "]) + key[i + 1 :]).split()))
    return sorted(keys - {""})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_equal_those_of_all_pairs(spark, seed):
    keys = random_keys(seed)
    found = variant_clusters(spark.createDataFrame([(k,) for k in keys], "key string"), new_run_dir(spark, "variants")).collect()
    expected = clusters_of_all_pairs(keys)
    assert {r.key: r.cluster_key for r in found} == expected
    assert len(found) == len(keys)
    assert all(r.cluster_size == list(expected.values()).count(r.cluster_key) for r in found)


def test_city_clusters(spark, sf01):
    rows = queries.city_variant_clusters(spark, sf01).collect()
    assert {r.key: r.cluster_key for r in rows} == clusters_of_all_pairs([r.key for r in rows])
    used = queries.flow.validated_customers(spark, sf01).where("CIDADE rlike '[A-Za-z]'").count()
    assert sum(r.n_rows for r in rows) == used


def test_no_keys(spark):
    assert variant_clusters(spark.createDataFrame([], "key string"), new_run_dir(spark, "variants")).count() == 0


def test_long_chains_are_connected(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (200, 200)], "a int, b int")
    found = {r.node: r.root for r in connected_components(links, new_run_dir(spark, uuid.uuid4().hex)).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}
