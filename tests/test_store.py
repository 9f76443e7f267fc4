"""Tests for store commits, upserts, compaction and CSV output, and for scratch tables."""

import csv
import itertools
import random
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from matwarden.sources import store as store_module
from matwarden.sources.files import Folder
from matwarden.sources.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from matwarden.sources.store import (
    BUCKET_BYTES_SETTING,
    Store,
    publish,
    publish_reports,
)
from tests.support import assert_same_rows, collect_rows, create_isolated_session

KEY_VALUE_SCHEMA = "key string, value int"


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng = random.Random(0)
    keys = [None, "", *"abcdef"]
    store = Store(spark, tmp_path)
    expected = {f"bulk {n}": [n] for n in range(3000)} | {"a": [0]}

    def to_rows(values_by_key):
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    with store.commit():
        store.replace(
            "t",
            spark.createDataFrame(to_rows(expected), KEY_VALUE_SCHEMA).coalesce(1),
            ["key"],
        )
    for step in range(1, 7):
        update = {key: [step] * rng.randrange(3) for key in rng.sample(keys, 4)}
        delete_keys_df = spark.createDataFrame(
            [(key,) for key in update], "key string"
        ).coalesce(1)
        updates_df = spark.createDataFrame(to_rows(update), KEY_VALUE_SCHEMA).coalesce(
            1
        )
        with store.commit():
            store.upsert("t", updates_df, ["key"], delete_keys_df)
        expected |= update
        assert_same_rows(
            collect_rows(Store(spark, tmp_path).read("t")), to_rows(expected)
        )
        assert len(store.locations()["t"]) <= 3


def test_compaction_preserves_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = Store(spark, tmp_path)
    for step in range(4):
        with store.commit():
            assert collect_rows(
                store.append("t", spark.range(step, step + 1, 1, 1))
            ) == [(step,)]
    assert sorted(collect_rows(store.read("t"))) == [(0,), (1,), (2,), (3,)]
    assert sorted(pq.read_table(tmp_path / "t")["id"].to_pylist()) == [0, 1, 2, 3]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_folder_contains_only_latest_run(spark, tmp_path, file_format):
    publish(spark.range(5), "t", tmp_path, file_format=file_format)
    publish(spark.range(7, 9), "t", tmp_path, file_format=file_format)
    published_df = spark.read.load(
        str(tmp_path / "t"), file_format, "id long", header=True
    )
    assert sorted(collect_rows(published_df)) == [(7,), (8,)]
    (superseded_path,) = Store(spark, tmp_path).superseded()
    assert spark.read.load(superseded_path, file_format, header=True).count() == 5


@pytest.mark.parametrize("moves", range(4))
def test_resume_completes_interrupted_publish(spark, tmp_path, monkeypatch, moves):
    publish_reports(spark, dict.fromkeys("ab", spark.range(1, 2)), tmp_path)
    original_move = Folder.move
    allowed_moves = iter([True] * moves)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "move",
            lambda *args: original_move(*args) if next(allowed_moves, 0) else 1 / 0,
        )
        publish_reports(spark, dict.fromkeys("ab", spark.range(2, 3)), tmp_path)
    assert [collect_rows(Store(spark, tmp_path).read(name)) for name in "ab"] == [
        [(2,)]
    ] * 2
    Store.resume(spark, tmp_path)
    assert [pq.read_table(tmp_path / name)["id"].to_pylist() for name in "ab"] == [
        [2]
    ] * 2


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "t").mkdir()
    with pytest.raises(FileExistsError, match="no job has published it"):
        publish(spark.range(1), "t", tmp_path)


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    session = create_isolated_session(spark, {BUCKET_BYTES_SETTING: "10000"})
    store = Store(session, tmp_path)
    with store.commit():
        for size in (40_000, 5000, 10):
            store.upsert(
                "t", session.range(size).selectExpr("id", f"{size} AS value"), ["id"]
            )
    (bucket_dir,) = {
        Path(urlsplit(file).path).parent
        for (file,) in collect_rows(
            session.read.parquet(store.locations()["t"][0]).filter("id = 77"),
            "_metadata.file_path",
        )
    }
    other_files = [
        file
        for file in bucket_dir.parent.glob("*/*.parquet")
        if file.parent != bucket_dir
    ]
    for file in other_files:
        file.write_bytes(b"spoiled for the test: reading this file would fail")
    assert len(other_files) >= 15
    assert collect_rows(store.read("t", session.range(77, 78))) == [(77, 5000)]


def test_failed_commit_is_rolled_back(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit(run=1):
        store.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.commit(run=2):
        store.replace("a", spark.range(5))
        store.replace("b", spark.range(5))
        raise ZeroDivisionError
    for reader in (store, Store(spark, tmp_path)):
        assert (collect_rows(reader.read("a")), "b" in reader, reader.progress) == (
            [(0,)],
            False,
            {"run": 1},
        )
    assert [Path(folder).parent.name for folder in store.superseded()] == ["a"]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    with first.commit():
        first.replace("t", spark.range(1))
    with pytest.raises(FileExistsError), second.commit():
        second.replace("t", spark.range(2))
    assert collect_rows(second.read("t")) == [(0,)]


def test_store_rejects_changed_settings_and_incompatible_writes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.pin(pause=30)
    with store.commit():
        store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="built with pause=30"):
        Store(spark, tmp_path).pin(pause=10)
    with pytest.raises(ValueError, match="different kind of job"):
        store.upsert("t", spark.range(1), ["id"])
    with pytest.raises(ValueError, match="different kind of job"):
        store.append("t", spark.range(1).toDF("other"))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    fragments = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "0",
        "null",
        "é𝟘",
        "\ufeff",
        "\0",
    ]
    texts = [None, "x" * 100_000, *map("".join, itertools.product(fragments, repeat=3))]
    amounts = itertools.cycle(
        [None, 0.1 + 0.2, 5e-324, sys.float_info.max, float("-inf"), 2e23]
    )
    rows = [(text, amount, text) for text, amount in zip(texts, amounts)]
    df = spark.createDataFrame(rows, "first string, amount double, last string")
    assert Counter(
        collect_rows(publish(df, "t", tmp_path, file_format="csv"))
    ) == Counter(rows)

    csv_reader_values = []
    for path in tmp_path.glob("t/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_reader_values += [record["last"] for record in csv.DictReader(file)]
    assert sorted(csv_reader_values) == sorted(text or "" for text in texts)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    def get_file_path(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlsplit(get_shared_folder(spark)).path)


def test_keeps_only_result_deletes_intermediate_tables(spark):
    intermediates = []

    @keeps_only_result
    def double_ids(df):
        intermediates.append(materialize(df))
        return intermediates[0].selectExpr("2 * id AS id")

    assert sorted(collect_rows(double_ids(spark.range(2)))) == [(0,), (2,)]
    assert not Path(urlsplit(intermediates[0].inputFiles()[0]).path).exists()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
