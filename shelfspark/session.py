"""Session settings and the shared work folder.

Every report in this package works on UTC calendar dates, so the session
time zone is pinned to UTC.  Jobs that write tables (logs, outboxes, stream
state) place them under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for a scan-join-aggregate workload: adaptive execution re-plans
# joins from runtime sizes, coalesces small shuffle partitions and splits
# skewed ones (one title draws about a tenth of all holds).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfspark",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all report dates are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    """True if driver and tasks share one machine's disk; ``local-cluster`` stands in for a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``.  A local session without the
    setting gets a new private folder (and the setting); on a cluster the
    setting is required, because executors must share the folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfspark-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import this package on executors that do not have it installed."""
    context = spark.sparkContext
    name = f"{__package__}-{context.applicationId}.zip"
    if name not in context._python_includes:
        archive = f"{tempfile.mkdtemp(prefix=f'{__package__}-code-')}/{name}"
        root = Path(__file__).parent
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(archive)


def work_dir(spark: SparkSession, source, job: str) -> str:
    """Folder for a job's own tables, kept apart per source tables.

    ``source`` is the folder the tables come from (or any label); jobs over
    different sources never share logs or stream state.
    """
    label = source if isinstance(source, str) else getattr(source, "label", "tables")
    digest = hashlib.sha1(label.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shelfspark/{digest}/{job}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` lies in, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists; a file system that cannot be asked raises its own error."""
    system, place = file_system(spark, path)
    return system.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a single file rather than a folder of files."""
    system, place = file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()
