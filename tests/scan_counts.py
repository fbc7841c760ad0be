"""Count how often each query scans each extract, using Spark's event log.

Event logging is configured per application, so the queries run in a separate process.
"""

from __future__ import annotations

import json
import re
import subprocess
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

from schoolmart.plans import get_named_queries
from schoolmart.session import build_session


def count_scans(
    query_names: Iterable[str], data_dir: str, log_dir: Path
) -> Counter[tuple[str, str]]:
    """Count scans per (query, extract), with auto-broadcast disabled to simulate large tables."""
    command = [sys.executable, "-m", __name__, data_dir, str(log_dir), *query_names]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=600)
    query_by_execution_id, final_plans = {}, {}
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if "sparkPlanInfo" in event:
            query_by_execution_id.setdefault(
                event["executionId"], event.get("description")
            )
            final_plans[event["executionId"]] = event["sparkPlanInfo"]
    return Counter(
        (query_by_execution_id[execution_id], extract)
        for execution_id, plan in final_plans.items()
        for extract in _iter_scanned_extracts(plan)
    )


def _iter_scanned_extracts(node: dict) -> Iterator[str]:
    yield from re.findall(r"/(\w+)\.parquet\]", node["metadata"].get("Location", ""))
    if node["nodeName"] != "ReusedExchange":
        for child in node["children"]:
            yield from _iter_scanned_extracts(child)


def _run_with_event_log(data_dir: str, log_dir: str, *query_names: str) -> None:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("scan-counts", "local[2]", spark_conf) as spark:
        for name in query_names:
            spark.sparkContext.setJobDescription(name)
            get_named_queries()[name](spark, data_dir).collect()


if __name__ == "__main__":
    _run_with_event_log(*sys.argv[1:])
