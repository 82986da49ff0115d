"""Session settings and the shared folder where jobs write their tables.

Jobs never invent machine-local scratch space: every written table lives
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent (a laptop or a unit test) does :func:`work_root`
create a folder of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), UTC wall clock,
# and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local session (tests, a laptop) gets a new folder of its own; a cluster
    session must name shared storage, so it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for cluster runs")
        root = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def concurrently(tasks: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark actions from driver threads; the first failure is raised."""
    if len(tasks) == 1:
        tasks[0]()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/rivulet/{label}-{uuid.uuid4().hex[:12]}"
