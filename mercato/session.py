"""Session settings and run parameters shared by all jobs."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Settings every job relies on: UTC wall clock (naive feed timestamps are UTC),
# adaptive execution for runtime join selection, skew splitting and partition
# coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mercato", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the mercato jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or persist intermediate tables write below it,
    so the files survive the loss of any executor.  In local mode all tasks run
    on this machine, so there a new temporary folder serves if none is named.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="mercato-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/mercato/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checkpoint_df(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def as_of_ts(as_of: str | _dt.datetime | None = None) -> Column:
    """The run time as a UTC timestamp literal."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def as_of_date(as_of: str | _dt.datetime | None = None) -> Column:
    """The run date (UTC) of ``as_of``."""
    return F.to_date(as_of_ts(as_of))
