import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from mercato.plans.pos_ingest import pos_csv_ingest
from mercato.streaming.late_rows import late_counts, late_lines, quarantine_stream, quarantined
from mercato.tables import feeds

D = dt.datetime


def test_late_lines_match_upload_by_upload_loop(spark):
    # Made-up uploads: times drift, some lines are weeks late, some dated after their upload.
    rng = np.random.default_rng(11)
    uploads, lines, lid = [], [], 0
    for k in range(12):
        received = D(2024, 1, 1) + dt.timedelta(days=3 * k)
        uploads.append((f"f{k:02d}.csv", received))
        for _ in range(15):
            lid += 1
            offset = int(rng.choice([-1, -2, -20, -40, 5]))
            lines.append((lid, f"f{k:02d}.csv", received + dt.timedelta(days=offset, hours=int(rng.integers(0, 23)))))
    up = spark.createDataFrame(uploads, "fileName string, receivedAt timestamp")
    ln = spark.createDataFrame(lines, "lineId bigint, fileName string, transactionDatetime timestamp")
    got = sorted((r["lineId"], r["watermark"]) for r in late_lines(ln, up, 7).collect())
    exp, seen = [], None
    for name, received in sorted(uploads, key=lambda u: (u[1], u[0])):
        own = [x for x in lines if x[1] == name]
        wm = None if seen is None else seen - dt.timedelta(days=7)
        exp += [(x[0], wm) for x in own if wm is not None and x[2] < wm]
        ok = [x[2] for x in own if x[2] <= received]
        if ok:
            seen = max(ok) if seen is None else max(seen, max(ok))
    assert got == sorted(exp) and len(exp) > 0


def test_stream_with_restarts_equals_batch(spark, sf_small, tmp_path):
    f = feeds(spark, sf_small)
    rows = f.pos_csv_rows.withColumn("day", F.to_date("receivedAt"))
    days = [r[0] for r in rows.select("day").distinct().sort("day").collect()]
    schema = rows.drop("day").schema
    for k in range(3):  # uploads land in three goes, the job runs after each
        part = days[k * len(days) // 3: (k + 1) * len(days) // 3]
        landed = rows.filter(F.col("day").isin(part)).drop("day").repartition(1).sortWithinPartitions("receivedAt", "fileName")
        landed.write.mode("append").parquet(str(tmp_path / "landing"))
        quarantine_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), f.stores, f.cashiers, f.products, schema)
    lines = pos_csv_ingest(f).select("lineId", "fileName", "transactionDatetime")
    uploads = f.pos_csv_rows.groupBy("fileName").agg(F.min("receivedAt").alias("receivedAt"))
    expected = sorted(map(tuple, late_lines(lines, uploads).collect()))
    assert sorted(map(tuple, quarantined(spark, str(tmp_path / "out")).collect())) == expected and expected
    counts = {r["fileName"]: r["lateLines"] for r in late_counts(spark, str(tmp_path / "out")).collect()}
    assert {name: n for name, n in counts.items() if n} == {name: sum(e[1] == name for e in expected) for name in {e[1] for e in expected}}
