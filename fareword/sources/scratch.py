"""Intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fareword.session import is_local
from fareword.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareword-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    checkpoint_dir = Folder(spark, ensure_checkpoint_dir(spark))
    scratch_dir = checkpoint_dir.create_child(f"fareword-{purpose}-{uuid.uuid4().hex}")
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and truncate its lineage. The low setup cost suits aggregates."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as Parquet in a scratch directory.

    Prefer this to ``checkpoint`` for large results: it is smaller and several times faster to read.
    """
    spark = table.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
