"""Helpers for inspecting the shuffles in an executed query plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def create_session_without_auto_broadcast(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and AQE disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    return list(_iter_shuffle_stats(df._jdf.queryExecution().executedPlan()))


def _iter_shuffle_stats(node) -> Iterator[tuple[list[str], int]]:
    name = node.nodeName()
    if name == "Exchange":
        yield [
            column.name() for column in _scala_seq_to_list(node.output())
        ], node.metrics().apply("shuffleRecordsWritten").value()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    else:
        children = (
            [node.plan()]
            if name.endswith("QueryStage")
            else _scala_seq_to_list(node.children())
        )
    for child in children:
        yield from _iter_shuffle_stats(child)


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
