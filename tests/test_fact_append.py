"""Tests for matching incoming order lines to parent records and deduplicating them across batches."""

from unittest.mock import patch

from ordermill.streaming.lines import FactAppend
from tests.samples import (
    CLEAN_TABLES,
    create_source_df,
    create_source_dfs,
    line,
    collect_sorted_rows,
)
from tests.shuffles import collect_shuffle_stats, create_session_without_auto_broadcast


def test_filters_duplicate_and_pending_lines_without_shuffling_batch(spark, tmp_path):
    session = create_session_without_auto_broadcast(spark)
    shuffles = []
    job = FactAppend(session, str(tmp_path), create_source_dfs(session, CLEAN_TABLES))
    original_append = job._fact.append

    def append_spy(df, batch_id):
        shuffles.extend(collect_shuffle_stats(df))
        return original_append(df, batch_id)

    batches = [
        [line("o1"), line("o2", product=None)],
        [line("o1"), line("o1", 2), line("o2", 2, seller="gone")],
    ]
    with patch.object(job._fact, "append", append_spy):
        for batch_id, lines in enumerate(batches):
            job.apply_batch(create_source_df(session, "order_items", lines), batch_id)
    assert shuffles == []
    assert (
        collect_sorted_rows(job.all_lines(), "order_id", "destination")
        == [("o1", "fact")] * 2 + [("o2", "pending")] * 2
    )
