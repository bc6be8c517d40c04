"""Tests for file, versioned table and database sinks, and for scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, least, lit, nullif

from lapwise import storage
from lapwise.layouts.forms import Layout
from lapwise.session import JOB_ERRORS
from lapwise.sinks.database import (
    Database,
    LoadMismatch,
    MissingDatabaseUrlError,
    UnusableAddress,
    parse_jdbc_url,
    session_database,
)
from lapwise.sinks.folders import publish_csv, publish_rounds, read_published_rounds
from lapwise.sinks.versioned import (
    AppendOnlyTable,
    LandingIndex,
    SnapshotTable,
    UpsertTable,
)
from tests.support import (
    with_failing_column,
    make_df,
    records_read,
    collect_sorted,
    settings,
    utc,
)


def make_notes_df(spark, *rows):
    return make_df(spark, "season_id bigint, round_no int, note string", list(rows))


def test_small_season_writes_one_file_regardless_of_shuffle_partitions(spark, tmp_path):
    df = spark.range(1000).withColumn("season_id", lit(1))
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        publish_csv(df, Layout.of("ids", df), str(tmp_path))
    assert len(list(tmp_path.glob("ids/*/*.csv"))) == 1


def test_large_season_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(300_000).select(least("id", lit(20)).alias("season_id"), "id")
    publish_csv(df, Layout.of("ids", df), str(tmp_path))
    assert len(list(tmp_path.glob("ids/season_id=3/*.csv"))) == 1
    assert len(list(tmp_path.glob("ids/season_id=20/*.csv"))) > 4


def test_partial_or_empty_publish_preserves_other_rounds(spark, tmp_path):
    path = str(tmp_path)
    publish_rounds(
        make_notes_df(spark, (1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (1, 2, "b")),
        path,
        1,
    )
    publish_rounds(make_notes_df(spark, (1, 2, "c"), (1, 3, "c")), path, 2)
    publish_rounds(make_notes_df(spark), path, 3)
    assert collect_sorted(read_published_rounds(spark, path)) == [
        (1, 1, 2, 1),
        (1, 2, 1, 2),
        (1, 3, 1, 2),
    ]


@pytest.fixture
def versioned(spark, tmp_path):
    schema = "season_id bigint, round_no int, note string"
    return UpsertTable(
        spark, str(tmp_path), schema, ["season_id", "round_no"], merge_every=7
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, versioned):
    assert versioned.read().isEmpty()
    versioned.write(make_notes_df(spark, (1, None, "a"), (1, None, "b"), (1, 2, "a")))
    versioned.write(make_notes_df(spark, (1, None, "c"), (2, 1, "c")))
    versioned.write(make_notes_df(spark))
    assert collect_sorted(versioned.read()) == [
        (1, None, "c"),
        (1, 2, "a"),
        (2, 1, "c"),
    ]


def test_failed_upsert_preserves_last_committed_version(spark, versioned, tmp_path):
    versioned.write(make_notes_df(spark, (1, 1, "good")))
    with pytest.raises(JOB_ERRORS):
        versioned.write(
            with_failing_column(make_notes_df(spark, (1, 1, "lost")), "note")
        )
    # Simulate an interrupted write that left its data files but no _SUCCESS marker.
    uncommitted_writer = (
        make_notes_df(spark, (1, 1, "half")).withColumn("_version", lit(7)).write
    )
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(
        str(tmp_path / "folder=00000007-00000007-0" / "_block=0")
    )
    assert collect_sorted(versioned.read()) == [(1, 1, "good")]
    versioned.write(make_notes_df(spark, (1, 1, "better")))
    assert collect_sorted(versioned.read()) == [(1, 1, "better")]


def test_lookups_skip_unrelated_versions_and_compaction_preserves_rows(
    spark, versioned
):
    for week in range(6):
        versioned.write(make_notes_df(spark, (week % 3, 1, f"week {week}")))
    lookup_keys = [(1,), (9999 - 2**62,), (2**63 - 1,)]
    result = versioned.read(only=make_df(spark, "season_id bigint", lookup_keys))
    with records_read(spark) as get_read_count:
        assert result.collect() == [(1, 1, "week 4")]
    assert get_read_count() == 2
    assert versioned.obsolete_folders() == []

    versioned.write(make_notes_df(spark, (0, 1, "week 6")))
    assert collect_sorted(versioned.read(), "note") == [
        ("week 4",),
        ("week 5",),
        ("week 6",),
    ]
    assert len(versioned.obsolete_folders()) == 7


def test_lookup_in_large_session_reads_few_parquet_pages(spark, tmp_path):
    schema = "session_key bigint, driver_number bigint"
    table = AppendOnlyTable(
        spark, str(tmp_path), schema, ["session_key", "driver_number"]
    )
    driver_number = nullif(col("id") % 10_000, lit(0)).alias("driver_number")
    table.write(spark.range(200_000).select(lit(9).alias("session_key"), driver_number))
    result = table.read(only=make_df(spark, schema, [(9, 5050), (9, None)]))
    with records_read(spark) as get_read_count:
        assert len(result.collect()) == 40
    assert get_read_count() <= 8000


def test_multilevel_compaction_preserves_all_appended_rows(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", ["id"], merge_every=2)
    for _ in range(5):
        table.write(spark.range(2))
    assert collect_sorted(table.read()) == [(0,)] * 5 + [(1,)] * 5
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_landing_index_retains_first_landing_week_per_key(spark, tmp_path):
    schema = "id bigint, note string"
    week_index = LandingIndex(spark, str(tmp_path / "weeks"), "id")
    table = UpsertTable(
        spark, str(tmp_path / "notes"), schema, ["id"], merge_every=2, index=week_index
    )

    def upsert(*rows):
        table.write(make_df(spark, f"{schema}, landed_at timestamp", list(rows)))

    june, july = utc(2026, 6, 1), utc(2026, 7, 6)
    upsert((1, "first", june), (2, "undated", None), (3, "undated", None))
    upsert((1, "corrected", july), (2, "dated", july), (4, "first", utc(1969, 1, 1)))
    upsert((5, "first", utc(2026, 6, 7, 23)))
    expected = [
        (1, "corrected"),
        (2, "dated"),
        (3, "undated"),
        (4, "first"),
        (5, "first"),
    ]
    assert (
        collect_sorted(table.read(only=spark.range(9)))
        == collect_sorted(table.read())
        == expected
    )
    week_by_id = dict(collect_sorted(week_index.read()))
    assert week_by_id[1] == week_by_id[5] == week_by_id[2] - 5 and 3 not in week_by_id
    assert len(table.read(only=spark.range(2, 3)).inputFiles()) == 2


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), "note string")
    assert snapshot.read().isEmpty()
    for note in ("old", "good"):
        snapshot.write(make_notes_df(spark, (1, 1, note)))
    with pytest.raises(JOB_ERRORS):
        snapshot.write(
            with_failing_column(make_notes_df(spark, (1, 1, "lost")), "note")
        )
    assert collect_sorted(snapshot.read()) == [("good",)]


@pytest.mark.parametrize("url", [None, "", " "])
def test_database_requires_url(spark, url):
    with pytest.raises(MissingDatabaseUrlError):
        Database(spark, url)


def test_parses_postgresql_uri_into_jdbc_url_and_properties():
    # These are dummy credentials.
    uri = (
        "postgresql+psycopg2://ann.x:p%40ss:word@db.example:6543/racing?sslmode=require"
    )
    assert parse_jdbc_url(uri) == (
        "jdbc:postgresql://db.example:6543/racing",
        {"user": "ann.x", "password": "p@ss:word", "sslmode": "require"},
    )
    assert parse_jdbc_url("postgres://[::1]") == ("jdbc:postgresql://[::1]/", {})
    assert parse_jdbc_url("jdbc:derby:memory:x") == ("jdbc:derby:memory:x", {})


def test_rejects_invalid_url_or_jdbc_driver_without_leaking_url(spark, database):
    def connect(url, **properties):
        Database(spark, url, properties).require_connection()

    with pytest.raises(UnusableAddress) as exc_info:
        connect("jdbc:unheard-of:made-up-secret")
    assert "secret" not in str(exc_info.value)
    connect(database._url, driver="org.apache.derby.jdbc.EmbeddedDriver")
    with pytest.raises(UnusableAddress, match="NoSuchClass"):
        connect(database._url, driver="NoSuchClass")


def test_database_table_is_replaced_atomically(spark, database):
    database.replace(
        "my notes", make_notes_df(spark, (1, 1, "old")).drop("round_no"), 1
    )
    new_df = make_notes_df(spark, (1, 1, "new"), (2, None, None))
    assert database.replace("my notes", new_df, 2) == 2
    with pytest.raises(JOB_ERRORS):
        database.replace("my notes", with_failing_column(new_df, "note"), 2)
    with pytest.raises(LoadMismatch):
        database.replace("my notes", new_df.union(new_df), 2)
    assert collect_sorted(database.read("my notes")) == collect_sorted(new_df)


def test_load_retries_only_duplicated_and_missing_partitions(
    spark, database, monkeypatch
):
    original_send = database._send
    sent_parts = []
    part_col = col("lapwise_part")

    def flaky_send(table, df):
        sent_parts.append(
            [part_id for (part_id,) in collect_sorted(df.select(part_col).distinct())]
        )
        if len(sent_parts) != 2:
            return original_send(table, df)
        original_send(table, df.where(part_col != 5).union(df.where(part_col == 3)))
        return original_send(table, with_failing_column(df, "id"))

    monkeypatch.setattr(database, "_send", flaky_send)
    assert database.replace("ids", spark.range(800), 800) == 800
    assert sent_parts == [[], list(range(8)), [3, 5]]
    assert collect_sorted(database.read("ids")) == collect_sorted(spark.range(800))

    monkeypatch.setattr(
        database, "_send", lambda table, df: original_send(table, df.union(df))
    )
    with pytest.raises(LoadMismatch):
        database.replace("ids", spark.range(5), 5)
    assert database.read("ids").count() == 800


def test_scratch_tables_use_checkpoint_dir_and_clean_up_only_their_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    storage.materialize(spark.range(3), "lasting")
    paths_before = sorted(checkpoint_dir.iterdir())
    with storage.scratch_tables(spark, "trial") as materialize:
        assert str(checkpoint_dir) in materialize(spark.range(3)).inputFiles()[0]
    assert sorted(checkpoint_dir.iterdir()) == paths_before


def test_local_session_falls_back_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_path = storage.new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "trial"
    )
    assert scratch_path.startswith(f"{checkpoint_dirs[1]}/trial-")


def test_cluster_session_requires_checkpoint_dir_and_database_url():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.new_scratch_path(cluster_session, "trial")
    with pytest.raises(MissingDatabaseUrlError), session_database(cluster_session):
        pass
