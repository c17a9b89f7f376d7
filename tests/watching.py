"""Helpers for inspecting Spark read, shuffle and write metrics from executed query plans."""

from contextlib import contextmanager
from typing import NamedTuple

ROWS = "number of output rows"
FILES = "number of files read"
SHUFFLED = "shuffle records written"


class PlanNode(NamedTuple):
    description: str
    counts: dict[str, int]


@contextmanager
def executed_steps(spark, *words):
    """Capture plan nodes executed in the block whose description contains any of ``words``.

    Yields a list that is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((run.executionId() for run in iter_executions()), -1)
    plan_nodes = []
    yield plan_nodes
    for run in iter_executions():
        if run.executionId() <= baseline_id:
            break
        if any(word in run.physicalPlanDescription() for word in words):
            metric_values = status_store.executionMetrics(run.executionId())
            for node in _iter_scala_seq(
                status_store.planGraph(run.executionId()).allNodes()
            ):
                if any(word in node.desc() for word in words):
                    plan_nodes.append(
                        PlanNode(node.desc(), _get_node_metrics(node, metric_values))
                    )


def get_scan_metrics(plan_nodes, table, metric_name=ROWS):
    """Return the metric's value for each Parquet scan of ``table`` (a catalog name or path)."""
    scans = (
        node for node in plan_nodes if node.description.startswith("FileScan parquet")
    )
    return [node.counts[metric_name] for node in scans if table in node.description]


def _get_node_metrics(node, metric_values):
    values_by_id = dict(
        entry.split(" -> ", 1)
        for entry in metric_values.mkString("\0").split("\0")
        if entry
    )
    return {
        metric.name(): int(
            values_by_id.get(str(metric.accumulatorId()), "0").replace(",", "")
        )
        for metric in _iter_scala_seq(node.metrics())
        if metric.metricType() == "sum"
    }


def _iter_scala_seq(scala_seq):
    return (scala_seq.apply(i) for i in range(scala_seq.size()))
