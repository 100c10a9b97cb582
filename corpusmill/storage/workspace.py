"""Scratch and default output directories on the cluster's configured shared storage."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from corpusmill.session import temporary_settings
from corpusmill.storage.folders import Location

logger = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="corpusmill-")).as_uri()


def shared_folder(spark: SparkSession) -> Location:
    """Return the workspace under ``spark.checkpoint.dir``, which all executors can read and write.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        path = _get_local_temp_folder()
    return Location(spark, path) / "corpusmill"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> Location:
    """Return ``out_dir`` if provided, otherwise a unique location on shared storage."""
    if out_dir is not None:
        return Location(spark, str(out_dir))
    job_dir = shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    logger.info("Writing the output of %s to %s", job_name, job_dir.path)
    return job_dir


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table on shared storage and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning on later reads and
    gives Spark accurate size statistics for join planning. It is deleted on application exit.
    """
    spark = df.sparkSession
    staging_dir = (shared_folder(spark) / f"stage-{uuid.uuid4().hex}").make_temporary()
    path = (staging_dir / "rows").path
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class ScratchSpace:
    """A staging area for multi-step jobs whose disk usage must not accumulate across steps.

    Each step's shuffle files are cleaned up as soon as its table is written.
    """

    folder: Location

    def stage(self, df: DataFrame) -> DataFrame:
        """Like :func:`stage`, but the table is deleted when the scratch space is closed."""
        path = (self.folder / uuid.uuid4().hex).path
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Stage a result that must remain readable after the scratch space is closed."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return stage(df)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Create a scratch directory on shared storage for the duration of a ``with`` block."""
    with (
        shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    ).made_for_block() as scratch_dir:
        yield ScratchSpace(scratch_dir)


def stage_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, staging each result.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    The final table is retained until the application exits.
    """
    with ExitStack() as stack:
        for step_number, step in enumerate(steps, 1):
            with stack.pop_all():
                scratch = stack.enter_context(scratch_space(df.sparkSession))
                materialize = (
                    scratch.keep if step_number == len(steps) else scratch.stage
                )
                df = materialize(step(df))
    return df
