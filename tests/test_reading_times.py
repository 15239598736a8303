"""Reading times and exact medians against plain Python."""

from __future__ import annotations

import random
from bisect import bisect_right
from statistics import median

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.reading import exact_medians, page_reading_times
from clicktrail.schema import event_struct


@pytest.mark.parametrize("bucket_size", [1, 7, 1 << 16])
def test_medians(spark, bucket_size):
    rng = random.Random(5)
    groups = {f"g{n}": [rng.choice([3, rng.randrange(-50, 200_000)]) for _ in range(n)] for n in range(1, 40)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v bigint")
    got = exact_medians(rows, ["g"], "v", bucket_size).collect()
    assert {r["g"]: r["median"] for r in got} == {g: median(values) for g, values in groups.items()}
    assert len(got) == len(groups)


def test_page_is_read_until_the_next_later_view(spark):
    rng = random.Random(6)
    # Several views at one time, and pauses that are longer than a stretch.
    times = sorted(rng.choice([n, n * 40]) for n in range(300))
    views = spark.createDataFrame([(t, f"T{i}") for i, t in enumerate(times)], "timestamp bigint, javaType string")
    given = {"eventType": F.lit("pageView"), "sessionId": F.lit("s"), "javaPackage": F.lit("p"),
             "detectedDuplicate": F.lit(False), "timestamp": F.col("timestamp"), "javaType": F.col("javaType")}
    events = views.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in event_struct().fields])
    later = [times[i:][0] if (i := bisect_right(times, t)) < len(times) else None for t in times]
    wanted = {f"T{i}": None if n is None else n - t for i, (t, n) in enumerate(zip(times, later))}
    got = page_reading_times(events.unionByName(events), stretch_ms=100).collect()
    assert {r["javaType"]: r["reading_ms"] for r in got} == wanted and len(got) == len(wanted)
