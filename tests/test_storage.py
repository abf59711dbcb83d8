"""Tests for warehouse storage, scratch space, JSON export and publishing."""

import hashlib
import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from playlog.models.queries import attendee_setlists_export
from playlog.plans.publish import publish
from playlog.session import create_literal_df
from playlog.storage.export import export_json
from playlog.storage.files import Folder
from playlog.storage.publication import Publication
from playlog.storage.scratch import materialize, scratch_path, short_lived_scratch
from tests.support import at, make_setlist_row, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key INT, value STRING")


@pytest.fixture
def target(spark, tmp_path):
    return Publication(spark, str(tmp_path / "published"))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_text_file_io_matches_with_and_without_hadoop_client(spark, tmp_path, scheme):
    local_folder, hadoop_folder = (
        Folder(spark, f"{scheme}{tmp_path}/50% of é") for _ in range(2)
    )
    hadoop_folder._mounted = None
    for name, writer, reader in [
        ("one", local_folder, hadoop_folder),
        ("other", hadoop_folder, local_folder),
    ]:
        assert not reader.has(name) and writer.create_text(name, "é\r\n")
        assert (
            not reader.create_text(name, "later") and reader.read_text(name) == "é\r\n"
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_deletes_only_files_written_in_context(spark):
    existing_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert (
        not temp_file.exists()
        and existing_df.count() == materialize(existing_df).count() == 3
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_export_round_trips_rows_and_overwrites_previous_export(spark, target, pairs):
    rows = [(1, None), (2, 'é😀 "quoted" \\ /\n\x01'), (3, "twice"), (3, "twice")]
    export_json(pairs((0, "earlier export")), target, "out")
    export_json(pairs(*rows), target, "out")
    documents = [
        row[0] for row in collect_sorted_rows(spark.read.parquet(target.path("out")))
    ]
    assert [tuple(json.loads(document).values()) for document in documents] == rows
    assert documents[:2] == [
        '{"key":1,"value":null}',
        r'{"key":2,"value":"é😀 \"quoted\" \\ /\n\u0001"}',
    ]


def test_export_files_stay_near_size_limit_with_wide_rows(target, pairs, tmp_path):
    rows = [
        (n, hashlib.shake_128(str(n).encode()).hexdigest(20 if n < 1_000 else 300))
        for n in range(2_000)
    ]
    assert (
        export_json(pairs(*rows).coalesce(1), target, "out", file_bytes=100_000).count()
        == 2_000
    )
    sizes = [file.stat().st_size for file in tmp_path.rglob("part-*.parquet")]
    assert 70_000 < max(sizes) <= 110_000


def test_large_attendee_export_compresses_to_few_bytes_per_row(spark, archive):
    # The usernames are synthetic.
    names = [hashlib.shake_128(str(uid).encode()).hexdigest(6) for uid in range(4_000)]
    setlist = [
        make_setlist_row(song, 1, "2020-01-01", song, position=song, artist_name="A")
        for song in range(20)
    ]
    attendees = [
        {"uid": str(uid), "username": name, "showid": "1", "artist_name": "A"}
        for uid, name in enumerate(names)
    ]
    export_df = attendee_setlists_export(
        spark, archive(raw_setlists=setlist, user_attendance=attendees)
    )
    total_bytes = sum(
        Path(file.removeprefix("file://")).stat().st_size
        for file in export_df.inputFiles()
    )
    assert (
        export_df.count() == export_df.distinct().count() == 80_000
        and total_bytes < 6 * 80_000
    )
    arrow_table = pq.read_table(
        [file.removeprefix("file://") for file in export_df.inputFiles()]
    )
    assert sorted(zip(arrow_table["json_data"].to_pylist())) == collect_sorted_rows(
        export_df
    )


def test_publish_replaces_previous_tables_and_is_idempotent(
    spark, target, pairs, tmp_path
):
    target.replace({"obsolete": pairs((1, "a"))})
    tables = {
        "full": pairs((1, ""), (1, ""), (1, None), (None, " ")),
        "empty": create_literal_df(spark, [], "flag BOOLEAN"),
        "times": create_literal_df(spark, [[at()], [at(1e-7)]], "time TIMESTAMP"),
    }
    expected = [
        ("empty", "flag", 0, 0, 0),
        ("full", "key", 4, 1, 1),
        ("full", "value", 4, 1, 2),
    ]
    expected += [("times", "time", 2, 0, 2)]
    assert (
        collect_sorted_rows(publish(tables, target))
        == collect_sorted_rows(publish(tables, target))
        == expected
    )
    assert sorted(path.stem for path in tmp_path.glob("published/[a-z]*")) == [
        "empty",
        "full",
        "times",
    ]
    assert spark.read.parquet(f"{tmp_path}/published/full.parquet").count() == 4


def test_publication_preserves_tables_it_does_not_own(target, pairs):
    pairs((1, "theirs")).write.parquet(target.path("other"))
    publish({"mine": pairs((2, "b"))}, target)
    with pytest.raises(FileExistsError):
        target.replace({"other": pairs()})
    assert collect_sorted_rows(target.read("other")) == [(1, "theirs")]
