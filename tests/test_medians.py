"""Exact medians over groups that spread over several tasks."""

import random
import statistics


def test_medians_are_exact(spark):
    from candela.operators.analytics import exact_medians
    draw = random.Random(6)
    rows = [(g, float(draw.choice([0, 0, draw.randrange(n)]))) for g, n in (("a", 900), ("b", 9), ("c", 400)) for _ in range(draw.randrange(400, 900))]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    got = exact_medians(spark.createDataFrame(rows, "kind string, size double").repartition(5), "kind", "size").collect()
    want = {g: statistics.median(v for k, v in rows if k == g) for g in {k for k, v in rows if v is not None}}
    assert len(got) == len(want) and {r.kind: r["median"] for r in got} == want
