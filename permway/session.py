"""Session settings and the shared work folder.

Every table the library writes lives below the folder that the cluster names in
``spark.checkpoint.dir``. That folder must be on storage all executors share,
so that written tables and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A file's size says little about its rows: compressed lines grow many times over when they
    # are read and cut up. So tables are sent to every task only once their size was measured.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    # Projections and geodesic distances take long for few bytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew-join splitting and joins chosen by measured sizes, and pin the time zone."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def small_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Hand rows of a few numbers to Python without measuring each batch after every row.

    Spark does that to keep batches below ``maxBytesPerBatch``, and it takes several
    times longer than to hand the row over. Its largest value turns that off; such
    rows stay small by ``maxRecordsPerBatch``. Queries have to run inside the block.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which must be set.

    It has to be on storage that all executors share: a machine-local folder
    would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir() or value


def new_work_root(spark: SparkSession, name: str = "build") -> str:
    """A fresh folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/permway/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``permway`` importable on executors by adding it as a Python file once per
    application (for clusters where it is not installed)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="permway-pkg-")) / "permway.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for f in package.rglob("*"):
            if f.is_file() and "__pycache__" not in f.parts:
                z.write(f, f"permway/{f.relative_to(package)}")
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)
