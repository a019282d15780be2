"""Measure the peak execution memory of write tasks using Spark's event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def writer_memory(spark: SparkSession, folder: Path) -> Iterator[dict[int, int]]:
    """Yield a dict, populated on exit, mapping records written per task to the highest peak execution memory in bytes."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    peak_memory = {}
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield peak_memory
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            records_written = metrics["Output Metrics"]["Records Written"]
            peak_memory[records_written] = max(
                peak_memory.get(records_written, 0), metrics["Peak Execution Memory"]
            )
