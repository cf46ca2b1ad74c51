"""Tests for raw text file ingestion and job outputs. The corrupt lines are synthetic."""

import csv
import gzip

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, settings, write_raw_files
from wearcast.plans import diagnostics, exports, ingest
from wearcast.sources.lines import LINES_PER_FILE, PREDICTIONS, TRAIN, TRUTH, read_lines
from wearcast.sources.outputs import Outputs
from wearcast.sources.reading_files import load_readings
from wearcast.sources.storage import get_checkpoint_dir


@pytest.mark.parametrize(
    "job",
    [
        ingest.explore_training_files,
        ingest.check_dataset_files,
        ingest.load_truth_files,
        diagnostics.evaluate_prediction_files,
        diagnostics.pair_by_position,
    ],
)
def test_text_files_and_line_tables_give_the_same_result(
    spark, awkward_data, tmp_path, job
):
    assert_same_rows(
        job(spark, write_raw_files(awkward_data, tmp_path)), job(spark, awkward_data)
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "RUL_big one+.txt").write_text(
        "".join(f"{number} \r\n" for number in range(1, 3001))
    )
    (tmp_path / "RUL_packed.txt.gz").write_bytes(gzip.compress(b"1\n\n2\n3"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert read_lines(spark, str(tmp_path), TRUTH).rdd.getNumPartitions() > 10
        truth_pdf = ingest.load_truth_files(spark, str(tmp_path)).toPandas()
    assert truth_pdf.dataset.value_counts().to_dict() == {"big one+": 3000, "packed": 3}
    assert (truth_pdf.unit_id == truth_pdf.true_rul).all()


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (ingest.ingest_reading_files, ["kind", "line_id"]),
        (ingest.load_whitespace_readings, ["line_id"]),
        (ingest.load_prediction_files, ["line_id"]),
    ],
)
def test_loader_keys_are_unique_across_text_files(
    spark, awkward_data, tmp_path, job, key
):
    files_pdf, tables_pdf = (
        job(spark, data_dir)
        .toPandas()
        .sort_values(["dataset", *key], ignore_index=True)
        for data_dir in (write_raw_files(awkward_data, tmp_path), awkward_data)
    )
    assert files_pdf.dataset.nunique() > 1
    assert not files_pdf.duplicated(key).any()
    assert files_pdf.drop(columns="line_id").equals(tables_pdf.drop(columns="line_id"))


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_line_id_encodes_file_and_line_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    for file_index, name in enumerate("ab"):
        line_ids = range(
            file_index * LINES_PER_FILE + 1, file_index * LINES_PER_FILE + 500
        )
        (tmp_path / f"train_{name}.txt").write_text(
            "".join(f"{line_id}\n" for line_id in line_ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_lines(spark, str(tmp_path), TRAIN)
    assert [str(line.line_id) == line.line_text for line in lines_df.collect()] == [
        True
    ] * 998


def test_dataset_filter_skips_other_files(spark, tmp_path):
    (tmp_path / "train_a [1].txt").write_text("wanted\n")
    (tmp_path / "train_a 21).txt").write_text("similar\n")
    (tmp_path / "train_b.txt.gz").write_bytes(b"not compressed")
    assert [
        line.line_text
        for line in read_lines(spark, str(tmp_path), TRAIN, "a [1]").collect()
    ] == ["wanted"]


@pytest.mark.parametrize(
    "job",
    [
        ingest.explore_training_files,
        ingest.ingest_reading_files,
        ingest.load_whitespace_readings,
        ingest.load_truth_files,
        ingest.load_prediction_files,
        ingest.check_dataset_files,
    ],
)
def test_loaders_ignore_corrupt_files_outside_selected_dataset(spark, tmp_path, job):
    contents = {
        "train_{}.txt": "1 1 0.5\n",
        "test_{}.txt": "1 1 0.7\n",
        "RUL_{}.txt": "9\n",
    }
    for name_template, content in (
        contents | {"predictions_{}.csv": "unit,cycle,Predicted_RUL\n1,1,8\n"}
    ).items():
        (tmp_path / name_template.format("wanted")).write_text(content)
        (tmp_path / f"{name_template.format('broken')}.gz").write_bytes(
            b"not compressed"
        )
    assert {
        row.dataset for row in job(spark, str(tmp_path), dataset="wanted").collect()
    } == {"wanted"}


def test_load_readings_infers_channels_from_files(spark, tmp_path):
    (tmp_path / "train_x.txt").write_text("1 1 0.5  7  \n1 2 ERR  8  \n1 1 0.6  7  \n")
    readings = load_readings(spark, str(tmp_path), TRAIN, channels=None)
    assert readings.channels == ("c2", "c4")
    assert sorted(readings.current().select("cycle", "c2", "c4").collect()) == [
        (1, 0.6, 7.0),
        (2, None, 8.0),
    ]


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="prediction files"):
        ingest.load_prediction_files(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="service_readings"):
        exports.export_sorted_readings(spark, str(tmp_path))


def test_dataset_check_handles_missing_file_kinds(spark, tmp_path):
    (tmp_path / "train_x.txt").write_text("1 1 0.5\n")
    assert ingest.check_dataset_files(spark, str(tmp_path)).select(
        "dataset", "status"
    ).collect() == [("x", "no_test")]


def test_explore_training_files_writes_first_rows(spark, tmp_path):
    (tmp_path / "train_x.txt").write_text(
        "\n" + "".join(f"1 {cycle}\n" for cycle in range(9))
    )
    ingest.explore_training_files(spark, str(tmp_path), str(tmp_path / "out"))
    first_rows = pq.read_table(tmp_path / "out/first_rows").sort_by("row_no")
    assert first_rows["fields"].to_pylist() == [["1", str(cycle)] for cycle in range(5)]


def test_ingest_quarantines_rejected_lines_and_is_idempotent(spark, tmp_path):
    (tmp_path / "train_x.txt").write_text("1 1 5\nU1 2 6\n\n1 1 7\n")
    (tmp_path / "test_x.txt").write_text("1 1 8\n")
    for _ in range(2):
        result_df = ingest.ingest_reading_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    readings_dir = tmp_path / "out/readings"
    assert sorted(row.status for row in result_df.collect()) == [
        "accepted",
        "accepted",
        "bad_key",
        "blank",
        "superseded",
    ]
    assert pq.read_table(readings_dir / "status=accepted/kind=train")[
        "c2"
    ].to_pylist() == [7.0]
    assert pq.read_table(readings_dir / "status=accepted/kind=test")[
        "c2"
    ].to_pylist() == [8.0]
    assert pq.read_table(readings_dir / "status=bad_key")[
        "rejected_text"
    ].to_pylist() == ["U1 2 6"]


def test_evaluation_reports_rejected_files_and_lines(spark, awkward_data, tmp_path):
    diagnostics.evaluate_prediction_files(spark, awkward_data, str(tmp_path))
    reasons = {
        row["dataset"]: row["reason"]
        for row in pq.read_table(tmp_path / "rejected_files").to_pylist()
    }
    assert reasons == {"narrow": "under_two_columns", "unheaded": "no_column"}
    assert (
        "unit-4,1,0,8,9"
        in pq.read_table(tmp_path / "rejected_lines")["line_text"].to_pylist()
    )


def test_sorted_export_is_globally_ordered_across_part_files(
    spark, tiny_data, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        n_rows = exports.export_sorted_readings(spark, tiny_data, str(tmp_path)).count()
    part_files = sorted((tmp_path / "sorted_readings").glob("part-*"))
    assert len(part_files) > 1
    assert [
        n for file in part_files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, n_rows + 1))
    assert "c25" in pq.read_schema(part_files[0]).names
    assert pq.read_table(tmp_path / "first_rows")["row_no"].to_pylist() == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_exported_csv_is_readable_by_standard_csv_parser(spark, awkward_data, tmp_path):
    exported_rows = exports.export_predictions_csv(
        spark, awkward_data, str(tmp_path / "new/folder")
    ).collect()
    parsed_rows = []
    for path in (tmp_path / "new/folder/latest_predictions").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_rows += [
                (row["model_name"], row["fleet"], float(row["predicted_rul"]))
                for row in csv.DictReader(file)
            ]
    assert sorted(parsed_rows) == sorted(
        (row.model_name, row.fleet, row.predicted_rul) for row in exported_rows
    )


def test_dataset_names_round_trip_through_partition_paths(spark, tmp_path):
    names = ["plain", "a b+c/d=e%20"]
    df = spark.createDataFrame(
        [(name, 1) for name in names], "dataset string, unit_id int"
    )
    Outputs.of(spark, str(tmp_path), "test").csv(
        "predictions", df, partition_by=["dataset"]
    )
    assert {
        row.dataset for row in read_lines(spark, str(tmp_path), PREDICTIONS).collect()
    } == set(names)


def test_output_is_replaced_only_after_successful_write(spark, tmp_path):
    outputs = Outputs.of(spark, str(tmp_path), "test")

    def write_then_fail(staging_dir):
        spark.range(2).write.parquet(staging_dir.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        outputs.publish("numbers", write_then_fail)
    assert not (tmp_path / "numbers").exists()
    outputs.table("numbers", spark.range(1))
    with pytest.raises(InterruptedError):
        outputs.publish("numbers", write_then_fail)
    assert pq.read_table(tmp_path / "numbers").num_rows == 1
    assert outputs.table("numbers", spark.range(3)).count() == 3
    assert [
        pq.read_table(backup_dir).num_rows
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [1]


def test_outputs_default_to_configured_checkpoint_dir(spark, tmp_path):
    get_checkpoint_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert Outputs.of(spark, None, "job").folder.path.startswith(
                f"{tmp_path}/job-"
            )
