import itertools

import numpy as np

from tessera.plans.text import association_rules


def test_planted_bundles_become_rules_with_correct_measures(spark):
    rng = np.random.default_rng(9)
    items = [f"i{k:02d}" for k in range(12)]
    baskets = []
    for b in range(1500):
        basket = set(rng.choice(items, size=rng.integers(1, 3), replace=False))
        if rng.random() < 0.2:
            basket |= {"i00", "i01", "i02"}
        baskets.append((b, sorted(basket)))
    df = spark.createDataFrame(baskets, "basket int, items array<string>")
    got = {(tuple(r.antecedent), tuple(r.consequent)): r for r in association_rules(df, min_support=0.05).collect()}
    assert (("i00",), ("i01", "i02")) in got
    n = len(baskets)

    def support(s):
        return sum(set(s) <= set(b) for _, b in baskets) / n
    for (a, c), r in got.items():
        both = tuple(sorted(a + c))
        assert abs(r.support - support(both)) < 1e-12
        assert abs(r.confidence - support(both) / support(a)) < 1e-12
        assert abs(r.lift - support(both) / support(a) / support(c)) < 1e-9
        assert r.lift >= 1.2
    # Every qualifying rule among frequent sets is present.
    for size in (2, 3):
        for s in itertools.combinations(items[:4], size):
            if support(s) < 0.05:
                continue
            for k in range(1, size):
                for a in itertools.combinations(s, k):
                    c = tuple(x for x in s if x not in a)
                    if support(s) / support(a) / support(c) >= 1.2:
                        assert (a, c) in got
