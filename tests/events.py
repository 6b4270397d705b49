"""Capture executed plans and task metrics from the Spark event log during a test."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """The final plan of each SQL execution, task metrics by stage, and output row counts."""

    plans: dict[int, dict] = field(default_factory=dict)
    stages: dict[int, list[dict]] = field(default_factory=lambda: defaultdict(list))
    counters: Counter = field(default_factory=Counter)

    def rows_out(self, operator: str) -> list[int]:
        """Return the output row count of each plan node whose name contains ``operator``."""
        return [
            self.counters[metric["accumulatorId"]]
            for plan in self.plans.values()
            for node in nodes(plan)
            for metric in node["metrics"]
            if operator in node["nodeName"]
            and metric["name"] == "number of output rows"
        ]

    def per_task(self, group: str, metric: str) -> list[int]:
        """Return the value of the given metric for each task."""
        return [task[group][metric] for tasks in self.stages.values() for task in tasks]

    @property
    def shuffled_bytes(self) -> int:
        """Total shuffle bytes written."""
        return sum(self.per_task("Shuffle Write Metrics", "Shuffle Bytes Written"))

    @property
    def shuffled_rows(self) -> int:
        """Total shuffle records written."""
        return sum(self.per_task("Shuffle Write Metrics", "Shuffle Records Written"))

    @property
    def operators(self) -> set[str]:
        """The distinct operator names across all plans."""
        return {
            node["nodeName"] for plan in self.plans.values() for node in nodes(plan)
        }


def nodes(plan: dict) -> Iterator[dict]:
    """Yield the nodes of a plan in pre-order."""
    yield plan
    for child in plan["children"]:
        yield from nodes(child)


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record Spark events within the ``with`` block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "block").open(encoding="utf-8") as log_file:
            for event in map(json.loads, log_file):
                if "sparkPlanInfo" in event:
                    metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
                elif "Task Metrics" in event:
                    metrics.stages[event["Stage ID"]].append(event["Task Metrics"])
                    for accumulator in event["Task Info"]["Accumulables"]:
                        if accumulator.get("Name") == "number of output rows":
                            metrics.counters[accumulator["ID"]] += int(
                                accumulator["Update"]
                            )
