"""Session construction and the shared work folder.

Jobs that write tables, checkpoints or lineage cuts put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a cluster). A session without that setting only gets a private folder
when it runs in local mode, as tests do.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every fleet job relies on: UTC session time, adaptive execution
#: with skew splitting for hot vehicles, and Arrow for the codec batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the fleet defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    the setting gets a fresh private folder, which is then also set as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "so checkpoints and job tables survive executor loss")
    root = tempfile.mkdtemp(prefix="fleetstream-")
    spark.sparkContext.setCheckpointDir(root)
    return root


#: Folders this process named for jobs that were given none.
_work_dirs: list[str] = []


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    folder = f"{checkpoint_root(spark)}/fleetstream/{label}-{uuid.uuid4().hex}"
    _work_dirs.append(folder)
    return folder


def remove_work_dirs(spark: SparkSession) -> None:
    """Delete the work folders of the jobs this process has run so far.

    Their results are read from these folders, so call this once the results have been written
    elsewhere. Folders and tables that the caller named stay.
    """
    while _work_dirs:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_work_dirs.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unique_name(label: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def name_for(label: str, location: str) -> str:
    """A catalog name tied to a table location, so a restarted job finds its table again."""
    return f"{label}_{hashlib.sha1(location.encode()).hexdigest()[:12]}"
