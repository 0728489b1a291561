import numpy as np
import pandas as pd

from tessera.operators.nearest import nearest_rows


def test_nearest_rows_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(5000, 3)) * [1, 5, 0.2]
    points[:900] = points[0]
    points[900:1500, 0] = 0.0
    table = pd.DataFrame(points, columns=list("abc")).assign(key=[f"k{i:04d}" for i in range(5000)])
    found = []
    for parts in (2, 16):
        df = spark.createDataFrame(table).repartition(parts)
        rows = nearest_rows(df, "key", list("abc"), 5, cell_rows=200).collect()
        found.append({r["key"]: [(n["key"], n["far"]) for n in r["near"]] for r in rows})
        assert len(rows) == 5000
    assert found[0] == found[1]
    for i in range(5000):
        far = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        near = found[0][f"k{i:04d}"]
        assert len({k for k, _ in near} - {f"k{i:04d}"}) == 5
        assert np.allclose([d for _, d in near], np.sort(np.delete(far, i))[:5])
        assert np.allclose([far[int(k[1:])] for k, _ in near], [d for _, d in near])
