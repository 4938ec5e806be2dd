"""Where jobs write: fresh folders under the cluster's shared checkpoint folder.

Jobs never write over a table they read. Each output goes to a new folder below
``spark.checkpoint.dir`` (the shared folder a cluster names for checkpoints), and readers
switch to it afterwards. Only a local session without that setting gets a private
temporary folder, so tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write into; checkpoints of the session go below it."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="orbitledger-")
        sc.setCheckpointDir(root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_made: list[str] = []


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder for one output of one run."""
    location = f"{work_root(spark)}/orbitledger/{kind}/{uuid.uuid4().hex}"
    _made.append(location)
    return location


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it does not exist."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return []
    return [entry.getPath().getName() for entry in system.listStatus(folder) if entry.isDirectory()]


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders of the shared storage; callers pass only what they wrote in this run."""
    sc = spark.sparkContext
    for folder in folders:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def clear_working_tables(spark: SparkSession) -> None:
    """Delete every private folder that jobs of this process have written.

    Call it once their results have been read or stored elsewhere: DataFrames that jobs have
    returned may still read from these folders. Tables published to a ``state_dir`` are not
    among them.
    """
    remove_folders(spark, _made)
    _made.clear()
