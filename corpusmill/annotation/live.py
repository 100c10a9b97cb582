"""Label a corpus with batched requests to a language model."""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, concat, isnotnull, lit, to_json

from corpusmill.annotation.chat import LanguageModel, try_call_model
from corpusmill.annotation.prompts import batch_prompts
from corpusmill.annotation.replies import explode_answers, apply_answers, with_answers
from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.functions.text import digest
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import VersionedTable, TableVersion
from corpusmill.storage.workspace import stage

# Batches per concurrent worker in each wave, used when batches_per_wave is not set.
_BATCHES_PER_WORKER = 500


@dataclass(frozen=True)
class LiveAnnotator:
    """Sends batches to ``model`` with ``calls_per_task`` concurrent requests per Spark task.

    Batches are processed in checkpointed groups (waves) whose size scales with the cluster. Each
    attempt runs one Spark job over the wave's batches that still lack a valid reply, and persists
    the replies on completion. Losing an executor repeats only the calls of its running tasks, and
    resuming an interrupted run repeats at most one wave's calls.
    """

    model: LanguageModel
    task: AnnotationTask = SENTIMENT
    calls_per_task: int = 4
    batches_per_wave: int | None = None
    retry_seconds: float = 1.0

    def annotate(self, df: DataFrame, log_folder: Location) -> DataFrame:
        """Add ``auto_label``, ``confidence`` and ``is_disputed``; log replies to ``log_folder``.

        Batches without a valid reply are written to ``failed_batches`` in that folder, and their
        rows get confidence 0. Raises RuntimeError if the first wave gets no valid reply at all.
        """
        n_workers = (
            df.sparkSession.sparkContext.defaultParallelism * self.calls_per_task
        )
        wave_size = self.batches_per_wave or n_workers * _BATCHES_PER_WORKER
        # Key replies by request hash so that a changed request never reuses a stale reply.
        request_key = digest(concat(to_json("row_ids"), "prompt")).alias("request")
        wave = ceil(col("batch_no") / wave_size).alias("wave")
        # Each Spark task holds a few contiguous batch ranges, so it writes to few wave partitions.
        prompts = batch_prompts(df, self.task)
        requests = stage(
            prompts.select(request_key, "batch_no", "row_ids", "prompt", wave), ["wave"]
        )

        versions = []
        for wave_no in range(1, max(math.ceil(requests.count() / wave_size), 1) + 1):
            log = VersionedTable(log_folder / f"wave-{wave_no:06d}")
            versions += self._finish_wave(requests.filter(col("wave") == wave_no), log)
            if (
                wave_no == 1
                and self._usable(log.read_versions(*versions), requests).isEmpty()
            ):
                break
        replies = self._usable(log.read_versions(*versions), requests)
        failed = requests.join(replies, "request", "left_anti").select(
            "batch_no", "row_ids"
        )
        report = VersionedTable(log_folder / "failed_batches").add_version(
            failed, "json"
        )
        if replies.isEmpty() and not requests.isEmpty():
            raise RuntimeError(
                f"The language model answered no batch; see {report.path}."
            )
        answers = explode_answers(replies.drop("request"), self.task)
        return apply_answers(df.filter(isnotnull("text")), answers, self.task)

    @staticmethod
    def _usable(replies: DataFrame, requests: DataFrame) -> DataFrame:
        return replies.dropna(subset="answers").join(requests, "request", "left_semi")

    def _finish_wave(
        self, requests: DataFrame, log: VersionedTable
    ) -> list[TableVersion]:
        """Send requests with no valid logged reply and return all log versions, one per attempt."""
        versions = log.versions()
        n_partitions = requests.sparkSession.sparkContext.defaultParallelism
        for attempt in range(self.task.max_attempts):
            if versions:
                completed = log.read_versions(*versions).dropna(subset="answers")
                requests = stage(requests.join(completed, "request", "left_anti"))
                if requests.isEmpty():
                    break
            if attempt:
                time.sleep(self.retry_seconds * 2 ** (attempt - 1))
            replies = self._ask(
                requests.repartition(n_partitions, "request"),
                attempt + 1,
                len(versions),
            )
            versions.append(log.add_version(replies))
        return versions

    def _ask(self, requests: DataFrame, attempt: int, reply_id: int) -> DataFrame:
        call_model = partial(try_call_model, self.model)
        n_threads = self.calls_per_task

        def send_prompts(prompts: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(n_threads) as pool:
                return pa.array(pool.map(call_model, prompts.to_pylist()), pa.string())

        model_udf = arrow_udf(send_prompts, "string").asNondeterministic()
        replies = requests.select(
            "request",
            "row_ids",
            lit(attempt).alias("attempt"),
            lit(reply_id).alias("reply_id"),
            model_udf("prompt").alias("reply"),
        )
        return with_answers(replies)
