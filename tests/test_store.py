"""Tests for keyed tables, scratch directories and CSV feeds."""

from pathlib import Path

import pytest

from lotcast.plans.monitoring.queries import validate_forecasts
from lotcast.sources import files, store
from lotcast.sources.store import KeyedTable
from lotcast.sources.tables import read_feed_csv, read_table
from tests.builders import day, rows

SCHEMA = "d date, version int, x double"


@pytest.fixture
def table(spark, tmp_path):
    return lambda schema=SCHEMA, **options: KeyedTable(
        spark, str(tmp_path / "table"), schema, ["d"], "d", **options
    )


def read_last_write(keyed_table: KeyedTable):
    return keyed_table.spark.read.parquet(
        str(max(Path(keyed_table.root, "data").iterdir()))
    )


def test_missing_table_reads_as_empty(table):
    assert not table().exists()
    assert (table().read().columns, rows(table().read())) == (["d", "version", "x"], [])


def test_upserts_replace_whole_rows_and_write_only_changes(spark, table, frame):
    keyed_table = table()
    keyed_table.upsert(frame([(day(1), 1, 1.0), (day(2), 1, 2.0)], SCHEMA))
    keyed_table.upsert(frame([(day(2), 1, 5.0), (day(3), 1, 3.0)], SCHEMA))
    keyed_table.upsert(frame([(day(1), 1, 1.0), (day(2), 0, None)], SCHEMA))
    assert rows(keyed_table.read()) == [
        (day(1), 1, 1.0),
        (day(2), 0, None),
        (day(3), 1, 3.0),
    ]
    assert rows(read_last_write(keyed_table), "d", "version", "x") == [
        (day(2), 0, None)
    ]


def test_repeated_upsert_writes_nothing(table, frame, tmp_path):
    keyed_table = table()
    batch_df = frame([(day(1), 1, 1.0)], SCHEMA)
    keyed_table.upsert(batch_df)
    paths_before = set(tmp_path.rglob("*"))
    keyed_table.upsert(batch_df)
    assert (
        set(tmp_path.rglob("*")) == paths_before and keyed_table.edition().number == 1
    )


def test_upsert_reads_only_affected_partitions(table, frame, tmp_path):
    keyed_table = table()
    keyed_table.put(frame([(day(number), 1, 1.0) for number in (5, 45, 75)], SCHEMA))
    for path in tmp_path.glob("table/data/*/period=20240[13]/*.parquet"):
        path.write_text("damaged for the test")
    february_df = frame([(day(45), 2, 2.0)], SCHEMA)
    keyed_table.upsert(february_df)
    assert rows(keyed_table.read_around(february_df)) == [(day(45), 2, 2.0)]


def test_precedence_keeps_the_higher_version(table, frame):
    keyed_table = table(precedence=["version"])
    keyed_table.upsert(frame([(day(1), 5, 1.0), (day(2), 5, 2.0)], SCHEMA))
    keyed_table.upsert(frame([(day(1), 4, 9.0), (day(2), 6, 9.0)], SCHEMA))
    assert rows(keyed_table.read()) == [(day(1), 5, 1.0), (day(2), 6, 9.0)]


def test_insert_new_does_not_overwrite_existing_rows(table, frame):
    keyed_table = table()
    keyed_table.insert_new(frame([(day(1), 1, 1.0)], SCHEMA))
    keyed_table.insert_new(frame([(day(1), 2, 9.0), (day(2), 2, 2.0)], SCHEMA))
    assert rows(keyed_table.read()) == [(day(1), 1, 1.0), (day(2), 2, 2.0)]


def test_read_around_prunes_to_batch_partitions_and_date_range(table, frame):
    keyed_table = table()
    keyed_table.put(
        frame([(day(number), 1, 1.0) for number in (5, 25, 45, 75, 105)], SCHEMA)
    )
    batch_df = frame([(day(number), 2, 2.0) for number in (20, 50, 105)], SCHEMA)
    assert rows(keyed_table.read_around(batch_df), "d") == [
        (day(25),),
        (day(45),),
        (day(105),),
    ]
    assert rows(keyed_table.read_around(batch_df.limit(0))) == []


def test_interrupted_write_is_not_visible_to_readers(table, frame):
    keyed_table = table()
    keyed_table.put(frame([(day(1), 1, 1.0)], SCHEMA))
    with pytest.raises(InterruptedError), keyed_table.writing(
        frame([(day(1), 2, 9.0)], SCHEMA)
    ):
        raise InterruptedError
    keyed_table.put(frame([(day(2), 1, 2.0)], SCHEMA))
    assert rows(keyed_table.read()) == [(day(1), 1, 1.0), (day(2), 1, 2.0)]


def test_compaction_rewrites_only_partitions_over_change_limit(
    table, frame, monkeypatch
):
    monkeypatch.setattr(store, "MOST_CHANGES", 3)
    keyed_table = table()
    keyed_table.put(frame([(day(45), 0, 0.0)], SCHEMA))
    february_entries = keyed_table.edition().periods["202402"]
    for version in range(4):
        keyed_table.put(
            frame(
                [(day(1), version, 1.0), (day(2 + version % 3), version, 2.0)], SCHEMA
            )
        )
    snapshot = keyed_table.edition()
    assert (
        snapshot.number,
        len(snapshot.periods["202401"]),
        snapshot.periods["202402"],
    ) == (6, 1, february_entries)
    assert rows(keyed_table.read(), "d", "version") == [
        (day(1), 3),
        (day(2), 3),
        (day(3), 1),
        (day(4), 2),
        (day(45), 0),
    ]
    assert [Path(directory).name for directory in keyed_table.superseded()] == [
        "period=202401"
    ] * 4


def test_migration_adds_columns_once(table, frame):
    table("d date, x double").replace(frame([(day(1), 1.0)], "d date, x double"))
    keyed_table = table()
    keyed_table.migrate()
    keyed_table.migrate()
    assert keyed_table.edition().number == 2
    assert rows(read_last_write(keyed_table), "d", "version", "x") == [
        (day(1), None, 1.0)
    ]


def test_staged_rows_are_written_under_checkpoint_dir(spark, frame):
    (staged_file,) = files.staged(frame([(1,)], "x int"), "test").inputFiles()
    assert (
        Path(spark.conf.get("spark.checkpoint.dir"))
        in Path(staged_file.removeprefix("file:")).parents
    )


def test_read_table_supports_csv_and_allows_only_optional_tables_to_be_missing(
    spark, tmp_path, caplog
):
    header = (
        "line_id,market_id,flow_kind,partner,period_code,value_usd,qty_kg,net_wgt_kg\n"
    )
    (tmp_path / "trade_flows.csv").write_text(
        header + '1,2,export,"Oz, Rep. of",202401,n/a,,7\n'
    )
    flows = read_table(spark, str(tmp_path), "trade_flows")
    assert rows(flows) == [(1, 2, "export", "Oz, Rep. of", 202401, None, None, 7)]
    assert rows(read_table(spark, str(tmp_path), "festival_days", optional=True)) == []
    assert "no festival_days" in caplog.text
    with pytest.raises(FileNotFoundError, match="forecast_runs"):
        validate_forecasts(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "misspelt"), "festival_days", optional=True)


def test_csv_feed_columns_can_be_renamed_but_not_reordered(spark, tmp_path):
    path = tmp_path / "index.csv"
    path.write_text("SEAS,YR\nDJF,2020\n")
    assert (
        read_feed_csv(spark, str(path), "SEAS string, YR int", {"SEAS": "season"})
        .first()
        .season
        == "DJF"
    )
    with pytest.raises(Exception, match="CSV header does not conform|FAILED_READ_FILE"):
        read_feed_csv(spark, str(path), "YR int, SEAS string").collect()


def test_cluster_does_not_fall_back_to_local_scratch_dir(spark, monkeypatch, tmp_path):
    settings = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default=None: settings.get(name, default),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert files.create_scratch_dir(spark, "test").startswith(
        f"file:{tmp_path}/scratch"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.create_scratch_dir(spark, "test")
