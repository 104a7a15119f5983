"""Test that erasure removes a user from all files and preserves all other users' rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from payvigil.erasure import erase_users
from payvigil.functions.clock import DAY
from payvigil.schemas import MESSAGE_SCHEMA
from payvigil.sources.parquet_table import Batch, ParquetTable
from payvigil.sources.stores import ProfileTable, ScoreTable
from tests.builders import (
    list_files,
    messages,
    payment,
    profile,
    profiles,
    score,
    scores,
    table,
    values,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def listed(spark):
    return table(spark, "user_id bigint", [(1,), (1,), (None,), (9,)])


def users_in_files(folder) -> set[int]:
    files = folder.rglob("*.parquet")
    return {
        user for file in files for user in pq.read_table(file)["user_id"].to_pylist()
    }


def test_erasure_removes_profile_from_all_versions_and_is_idempotent(
    spark, tmp_path, listed
):
    store = ProfileTable(spark, str(tmp_path))
    rows = [profile(1, 1, 5.0), profile(2, 1, 5.0)]
    store.replace(profiles(spark, rows[0]))
    store.replace(profiles(spark, *rows))
    store.merge(profiles(spark, *rows), Batch("stream", 0))
    assert erase_users(store.files, listed) == []
    assert values(store.read(), "user_id", "total_transactions") == [(2, 2)]
    assert users_in_files(tmp_path) == {2}
    files_before = list_files(tmp_path)
    erase_users(store.files, listed)
    assert list_files(tmp_path) == files_before


def test_rewrites_only_affected_partitions_and_reports_files_from_prior_runs(
    spark, tmp_path, listed
):
    ScoreTable(spark, str(tmp_path)).replace(
        scores(spark, score(1, 0), score(2, 0), score(2, DAY))
    )
    store = ScoreTable(spark, str(tmp_path))
    affected_dir, unaffected_dir = store.files.version().folders
    assert [str(path) for path in erase_users(store.files, listed)] == [
        f"{tmp_path}/{affected_dir}"
    ]
    assert unaffected_dir in store.files.version().folders
    assert values(store.read(), "user_id") == [(2,), (2,)]


def test_erases_messages_by_payload_user_without_data_loss_on_failure(
    spark, tmp_path, listed
):
    log = messages(
        spark, [payment(1, 0), payment(1, 0, None), payment(2, 0), b"\xff", None]
    )
    archive = ParquetTable(spark, str(tmp_path), MESSAGE_SCHEMA)
    archive.append(log)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "publish", lambda *_: 1 / 0)
        erase_users(archive, listed)
    assert_same_rows(archive.read(), log)
    erase_users(archive, listed)
    assert_same_rows(archive.read(), log.where("log_offset >= 2"))
