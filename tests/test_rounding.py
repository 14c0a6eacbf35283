"""Exact half-up means and sums against Python decimals on random groups."""

import random
from decimal import ROUND_HALF_UP, Decimal


from fareflow.functions.rounding import exact_mean_2dp, exact_sum_2dp, plain_mean


def _half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_mean_and_sum_match_decimals(spark):
    rng = random.Random(7)
    rows = []
    for group in range(400):
        size = rng.randint(1, 9)
        for _ in range(size):
            cents = rng.randint(-5000, 5000)
            # Made-up fares; every third group is built to land on exact half-cent means.
            fare = cents / 100 if group % 3 else (rng.choice([1, 3]) * 5 + 10 * rng.randint(-50, 50)) / 1000
            rows.append((group, fare))
    df = spark.createDataFrame(rows, "g int, fare double")
    got = {
        r.g: (r.mean, r.total)
        for r in df.groupBy("g").agg(exact_mean_2dp("fare").alias("mean"), exact_sum_2dp("fare").alias("total")).collect()
    }
    by_group = {}
    for g, fare in rows:
        by_group.setdefault(g, []).append(Decimal(repr(fare)))
    for g, fares in by_group.items():
        mean = sum(fares) / len(fares)
        assert got[g] == (_half_up(mean), _half_up(sum(fares))), (g, fares)


def test_means_skip_nulls_and_are_null_when_empty(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (2, None)], "g int, x double")
    got = {r.g: (r.m, r.p) for r in df.groupBy("g").agg(exact_mean_2dp("x").alias("m"), plain_mean("x").alias("p")).collect()}
    assert got == {1: (2.0, 2.0), 2: (None, None)}


def test_plain_mean_does_not_depend_on_partitioning(spark):
    values = [0.1 * i for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    one = df.coalesce(1).agg(plain_mean("x")).first()[0]
    many = df.repartition(7).agg(plain_mean("x")).first()[0]
    assert one == many
