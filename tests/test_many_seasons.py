"""Tests for publishing and reading CSV tables with many small season partitions."""

import pytest

from lapwise.layouts.forms import Layout
from lapwise.sinks import drafts
from lapwise.sinks.folders import publish_csv
from tests.support import make_df, save

CSV_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    ' a, "b" ',
    "back\\",
    '\\"',
    '""',
    "#1",
    "a\nb",
    "cr\r\nlf\r",
    "\ufeff車",
]


def make_notes_df(spark, *rows):
    return make_df(spark, "season_id bigint, note string, round_no int", list(rows))


def test_staged_csv_is_byte_identical_to_spark_writer_output(
    spark, tmp_path, monkeypatch
):
    df = make_notes_df(
        spark,
        *[
            (s, text, n)
            for s in (None, -1)
            for n, text in enumerate(CSV_EDGE_CASE_STRINGS)
        ],
    )

    def publish_and_read_bytes(name):
        publish_csv(
            df, Layout.of("notes", df), str(tmp_path / name), order=["round_no"]
        )
        return {
            path.parent.name: path.read_bytes()
            for path in tmp_path.glob(f"{name}/*/*/*.csv")
        }

    staged_output = publish_and_read_bytes("drafts")
    monkeypatch.setattr(drafts, "can_move", lambda _: False)
    assert len(staged_output) == 2 and staged_output == publish_and_read_bytes("spark")


@pytest.mark.parametrize("names", [["a"], ["a", "b"]])
def test_committing_staged_files_is_idempotent(tmp_path, names):
    save(tmp_path, {f"drafts/{name}": name for name in names})
    staged_paths = [f"file:{tmp_path}/drafts/{name}" for name in names]
    for _ in range(2):
        list(drafts.put_in_place(f"file:{tmp_path}/season", staged_paths, names))
    assert sorted(path.read_text() for path in tmp_path.glob("season/*")) == names
