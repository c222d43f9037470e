"""Session helpers: building a session and locating the shared work area.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so written tables survive the loss of any executor and reading
them back cuts long lineages.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting handles hot keys, and timestamps are read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or from the checkpoint directory set on
    the context. On a cluster it raises when neither is set, since jobs never
    fall back to a machine-local folder there; a local-mode session gets a
    folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no shared storage to name: a fresh
        # folder of its own is set as the checkpoint directory.
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df):
    """``df.checkpoint()`` in the session's shared checkpoint folder: the rows
    are written once and later reads start from them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


_RUN_DIRS: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Paths inside it belong to this run: writers may replace them.
    """
    path = f"{checkpoint_root(spark)}/quarry/{job}/run-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def made_in_this_run(path: str) -> bool:
    """Whether ``path`` lies in a run folder created by this process."""
    return any(path == d or path.startswith(d + "/") for d in _RUN_DIRS)


def path_write_mode(path: str) -> str:
    """``overwrite`` for paths this run created, else ``errorifexists``: a
    path given from outside is never deleted."""
    return "overwrite" if made_in_this_run(path) else "errorifexists"


def ship_package(spark: SparkSession) -> None:
    """Send this package's functions to the Python workers with the tasks.

    Jobs that run Python on executors (``mapInPandas``, pandas UDFs) need the
    package's code there. It travels inside the serialized functions, so no
    archive is written anywhere and any kind of checkpoint storage will do.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
