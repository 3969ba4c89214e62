import datetime as dt

import numpy as np

from mercato.plans import joblog
from mercato.streaming.debounce import bursts_batch, debounce_stream

D = dt.datetime


def test_relative_labels_and_health(spark):
    jobs = spark.createDataFrame([
        (1, "pos", "completed", D(2024, 12, 31, 23, 59, 30), D(2024, 12, 31, 23, 59, 30)),
        (2, "online", "failed", D(2024, 12, 31, 20), D(2024, 12, 31, 22, 30)),
        (3, "online", "completed", D(2024, 12, 31, 20), D(2024, 12, 31, 22, 31)),   # same time, lower id loses
        (4, "feedback", "running", D(2024, 12, 20), D(2024, 12, 31, 23, 15)),
    ], "jobId bigint, source string, status string, createdAt timestamp, updatedAt timestamp")
    h = {r["source"]: (r["health"], r["lastSyncLabel"]) for r in joblog.source_health(jobs).collect()}
    assert h == {"pos": ("healthy", "Just now"), "online": ("healthy", "1h ago"),
                 "feedback": ("degraded", "45m ago"), "inventory": ("degraded", "Never")}
    st = {r["jobId"]: r["newStatus"] for r in joblog.stale_job_reconciliation(jobs).collect()}
    assert st[4] == "failed" and st[1] == "completed"


def test_bursts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    gaps = rng.choice([10, 100, 299, 300, 301, 5000], 300)
    ts = np.cumsum(gaps)
    rows = [(int(i), "t" + str(i % 3), D(2024, 1, 1) + dt.timedelta(seconds=int(s))) for i, s in enumerate(ts)]
    rows += rows[:20]  # made-up re-deliveries of the same events
    ev = spark.createDataFrame(rows, "eventId bigint, tableName string, receivedAt timestamp")
    got = sorted((r["burstStart"], r["runAt"], r["eventCount"]) for r in bursts_batch(ev, 300).collect())
    exp, start, last, n = [], None, None, 0
    for s in ts:
        t = D(2024, 1, 1) + dt.timedelta(seconds=int(s))
        if last is not None and (t - last).total_seconds() < 300:
            last, n = t, n + 1
            continue
        if last is not None:
            exp.append((start, last + dt.timedelta(seconds=300), n))
        start, last, n = t, t, 1
    exp.append((start, last + dt.timedelta(seconds=300), n))
    assert got == exp
