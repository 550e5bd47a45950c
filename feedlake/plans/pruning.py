"""How much of a day-partitioned table a time-range read touches, measured on the read itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.warehouse import time_range_scan


def _scans(plan) -> list:
    """The file scans of an executed plan, those inside finished query stages included."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _scans(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _scans(plan.plan())
    below = plan.children()
    found = [s for i in range(below.size()) for s in _scans(below.apply(i))]
    return [*found, plan] if kind == "FileSourceScanExec" else found


def partitions_read(executed: DataFrame) -> int:
    """Table partitions that the scans of an already collected DataFrame have read, by Spark's own scan metric."""
    metrics = [s.metrics().get("numPartitions") for s in _scans(executed._jdf.queryExecution().executedPlan())]
    return sum(m.get().value() for m in metrics if m.isDefined())


def pruning_report(spark: SparkSession, name: str, time_column: str, ranges: list[tuple[str, str]]) -> DataFrame:
    """Per range [start, end): its calendar days, the day partitions that reading it touched, and its rows."""
    rows = []
    for start, end in ranges:
        counted = time_range_scan(spark, name, time_column, start, end).agg(F.count(F.lit(1)))
        n = counted.collect()[0][0]
        rows.append((start, end, partitions_read(counted), n))
    start, end = (F.col(c).cast("timestamp_ntz") for c in ("range_start", "range_end"))
    days = F.date_diff(F.to_date(end - F.expr("INTERVAL 0.000001 SECOND")), F.to_date(start)) + 1
    report = spark.createDataFrame(rows, "range_start string, range_end string, partitions_read bigint, rows bigint")
    return report.select(start.alias("range_start"), end.alias("range_end"), days.cast("bigint").alias("days_in_range"), "partitions_read", "rows")
