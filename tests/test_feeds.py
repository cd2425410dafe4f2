"""Tests for publishing a large change log as feeds."""

from keepline.cdc import source
from keepline.schemas import CHANGE_LOG, TICKETS
from keepline.sources.scratch import materialize
from keepline.sources.store import Store
from tests.support.compare import collect_rows
from tests.support.sessions import max_rows_per_task, with_fixed_partitions
from tests.support.tables import make_envelope, make_df, make_change_record


def test_publish_feeds_bounds_text_bytes_per_task(spark, tmp_path, monkeypatch):
    session = with_fixed_partitions(spark, 1, broadcasts=False)
    max_task_rows = []
    changes = [
        make_change_record(
            TICKETS, n, n, make_envelope("c", {"ticket_id": n, "category": "x" * 1000})
        )
        for n in range(200)
    ]

    def spy_materialize(df, cluster_by):
        materialized_df = materialize(df, cluster_by)
        max_task_rows.append(max_rows_per_task(materialized_df))
        return materialized_df

    monkeypatch.setattr(source, "TEXT_BYTES_PER_TASK", 100_000)
    monkeypatch.setattr(source, "materialize", spy_materialize)
    feeds_df = source.publish_feeds(
        make_df(session, CHANGE_LOG, changes * 2),
        Store(session, str(tmp_path)),
        [TICKETS],
    )
    assert sorted(row["log_offset"] for row in collect_rows(feeds_df)) == [*range(200)]
    assert max(max_task_rows) <= 100
