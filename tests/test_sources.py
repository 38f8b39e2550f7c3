"""Tests for tables, text directories, CSV exports and shared storage. All records are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthlift.queries import audiences, propensity
from hearthlift.sources import csv_exports, storage
from hearthlift.sources.dataset import LINE_TABLES, Dataset
from hearthlift.sources.layouts import EXPOSURE_FEED, LIFT_REPLICATES, PRESCORED_FILE
from hearthlift.sources.tables import ExternalTable, read_table
from hearthlift.sources.text_files import read_records, write_delimited
from tests.support import assert_same_rows, make_df, tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a\nb",
    "a\r\nb",
    "\r",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "#x",
    "\\N",
    "null",
    "é" * 30_000,
]


@pytest.fixture
def feeds(tmp_path):
    files = {
        "tvonly/part-0": 'A|1|t|u\n"B" |||u|more\n',
        "tvonly/notes.txt": "N|1|t|u\n",
        "channel=webonly/part-0": "C|2|t|u\r\ncut|2\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path)


def test_read_records_preserves_raw_field_values(spark, feeds):
    assert sorted(tuples(read_records(spark.read, feeds, EXPOSURE_FEED))) == [
        ("tvonly", '"B" ', "", "", "u"),
        ("tvonly", "A", "1", "t", "u"),
        ("webonly", "C", "2", "t", "u"),
    ]


def test_read_records_filters_files_by_glob(spark, feeds):
    assert tuples(read_records(spark.read, feeds, EXPOSURE_FEED, "*.txt")) == [
        ("tvonly", "N", "1", "t", "u")
    ]


def test_strict_mode_rejects_short_line_when_only_id_is_selected(spark, feeds):
    with pytest.raises(Exception, match=r"too_few_fields\): cut\|2"):
        read_records(spark.read, feeds, EXPOSURE_FEED, strict=True).select(
            "household_id"
        ).collect()


def test_read_records_accepts_single_file(spark, tmp_path):
    (tmp_path / "scored.txt").write_text("A|1|2|2|0|0||1|1|1|0.25|0.75\n")
    df = read_records(
        spark.read, str(tmp_path / "scored.txt"), PRESCORED_FILE, "*", strict=True
    )
    assert tuples(df) == [("A", 1, 2, 2, 0, "0", "", "1", 1, 1, 0.25, 0.75)]


@pytest.mark.parametrize("table", LINE_TABLES)
def test_unpack_and_archive_round_trip_preserves_lines(spark, awkward, tmp_path, table):
    source = Dataset(spark, awkward)
    target = Dataset(spark, str(tmp_path))
    target.archive(table, source.unpack(table))
    assert_same_rows(
        *(tuples(ds.table(table).select("raw_line")) for ds in (target, source))
    )
    assert_same_rows(
        *(
            tuples(ds.records(table).drop("line_id", "delivered_ts"))
            for ds in (target, source)
        )
    )


def test_delimited_round_trip_preserves_float_precision(spark, tmp_path):
    schema = "run_id string, itr_idx string, exposed_response_rate double, nonexposed_response_rate double, lift double"
    rows = [("a", "1", 0.1 + 0.2, 1e-300, -1 / 3), ("b", "", 1.0, 0.0, 1e22)]
    write_delimited(
        make_df(spark, rows, schema), str(tmp_path / "runs"), LIFT_REPLICATES
    )
    assert (
        sorted(
            tuples(read_records(spark.read, str(tmp_path / "runs"), LIFT_REPLICATES))
        )
        == rows
    )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    df = make_df(
        spark,
        zip(EDGE_CASE_STRINGS, range(len(EDGE_CASE_STRINGS)), EDGE_CASE_STRINGS),
        "a string, n int, z string",
    )
    csv_exports.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        tuples(csv_exports.read_csv(spark, str(tmp_path / "csv"), df.schema)),
        tuples(df),
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_exports.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_csv_without_multiline_values_is_splittable(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "50000")
    texts = [
        text for text in EDGE_CASE_STRINGS if not set(text or "") & set("\r\n")
    ] * 5
    df = make_df(
        spark, zip(texts, range(len(texts)), texts), "a string, n int, z string"
    )
    csv_exports.write_csv(df.repartition(1), str(tmp_path / "csv"))
    loaded_df = csv_exports.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert len(loaded_df.inputFiles()) == 1 and loaded_df.rdd.getNumPartitions() > 5
    assert_same_rows(tuples(loaded_df), tuples(df))


@pytest.mark.parametrize("options", [{}, {"files": 3}])
def test_files_per_split_is_configurable_and_defaults_to_one(spark, tmp_path, options):
    df = make_df(spark, [(n, "big") for n in range(26)], "n int, split string")
    files_per_split = {"big": options.get("files", 1), "none": 1}
    csv_exports.write_splits(df, str(tmp_path), list(files_per_split), **options)
    for split, count in files_per_split.items():
        assert [
            file.read_text().split("\n")[0] for file in (tmp_path / split).glob("*.csv")
        ] == ["n"] * count
    assert_same_rows(
        tuples(
            csv_exports.read_splits(
                spark, str(tmp_path), list(files_per_split), "n int"
            )
        ),
        tuples(df),
    )


def test_write_splits_writes_nothing_if_any_split_exists(spark, tmp_path):
    (tmp_path / "b").mkdir()
    with pytest.raises(FileExistsError):
        csv_exports.write_splits(
            make_df(spark, [(1, "a")], "n int, split string"), str(tmp_path), ["a", "b"]
        )
    assert not (tmp_path / "a").exists()


def test_external_table_data_is_overwritten_and_survives_drop(spark, tmp_path):
    table = ExternalTable(
        storage.make_unique_name("numbers"), str(tmp_path / "numbers")
    )
    table.overwrite(spark.range(5))
    assert sorted(tuples(table.overwrite(spark.range(2)))) == [(0,), (1,)]
    spark.sql(f"DROP TABLE {table.name}")
    table.register(spark)
    assert (
        read_table(spark, table.name).count()
        == read_table(spark, table.path).count()
        == 2
    )


def test_register_rejects_table_name_bound_to_another_location(spark, tmp_path):
    first, second = (
        ExternalTable("shared_name", str(tmp_path / folder)) for folder in "ab"
    )
    for table in (first, second):
        table.overwrite(spark.range(1))
        table.register(spark)
    with pytest.raises(ValueError, match="holds other data"):
        first.register(spark)


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        ExternalTable("misplaced", str(tmp_path)).overwrite(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_read_table_error_lists_missing_columns(spark):
    spark.range(1).toDF("tvOnly").createOrReplaceTempView("one_flag")
    assert read_table(spark, "one_flag", ["tvonly"]).columns == ["tvonly"]
    with pytest.raises(
        ValueError, match="one_flag lacks the columns webonly, tvandweb"
    ):
        read_table(spark, "one_flag", ["tvonly", "webonly", "tvandweb"])


def test_materialize_writes_intermediates_to_shared_folder(spark):
    [file] = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get(storage.CHECKPOINT_SETTING)
    )


def test_cleanup_removes_only_intermediate_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_intermediates", [])
    paths = (None, str(tmp_path / "named"), storage.new_scratch_path(spark, "output"))
    files = [
        storage.materialize(spark.range(3), path).inputFiles()[0] for path in paths
    ]
    storage.remove_intermediates(spark)
    assert [storage.exists(spark, file) for file in files] == [False, True, True]


def test_only_query_outputs_remain_after_cleanup(spark, awkward, monkeypatch):
    monkeypatch.setattr(storage, "_intermediates", [])
    folder = f"{storage.get_shared_folder(spark)}/hearthlift"
    existing_entries = set(storage.list_folder(spark, folder))
    for query in (audiences.label_exposure, propensity.logistic_effects):
        query(spark, awkward).collect()
    storage.remove_intermediates(spark)
    new_entries = set(storage.list_folder(spark, folder)) - existing_entries
    assert sorted(name.rpartition("_")[0] for name in new_entries) == [
        "exposure",
        "exposure_csv",
    ]
    assert not list(Path(folder).parent.glob("*/rdd-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_text_file_round_trip_and_folder_listing(spark, tmp_path):
    storage.write_text_atomic(spark, f"{tmp_path}/b/_note", "é")
    (tmp_path / "a").mkdir()
    assert storage.read_text_file(spark, f"{tmp_path}/b/_note") == "é"
    listings = [
        storage.list_folder(spark, f"{tmp_path}/{name}")
        for name in ("", "a", "b", "absent")
    ]
    assert listings == [["a", "b"], [], ["_note"], []]
