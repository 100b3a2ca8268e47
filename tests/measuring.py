"""Collect Spark task metrics for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

MB = 1_000_000


@dataclass
class TaskMetrics:
    """Total shuffle writes and the highest peak execution memory of any task, in bytes."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Yield metrics populated on exit. The event log goes in ``folder``, which must not exist."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = TaskMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task := json.loads(line).get("Task Metrics"):
            metrics.shuffled_bytes += task["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.shuffled_rows += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.task_memory = max(
                metrics.task_memory, task["Peak Execution Memory"]
            )
