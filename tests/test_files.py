"""Tests for text file import and export, round trips and versioned output."""

import gzip
from collections import Counter
from math import log, log2, sqrt
from pathlib import Path

import pytest

from starcast.plans import export, files, loading
from starcast.sources.libsvm import verify_written_lines
from starcast.sources.line_files import (
    FILES,
    MalformedLineError,
    SplitFiles,
    read_lines,
)
from starcast.sources.versions import VersionStore
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.sessions import session_with_conf
from tests.support.tables import read_rows, read_text_files, write_rows, write_text


def test_review_files_round_trip(spark, awkward, output):
    files.write_review_files(spark, awkward, output)
    written_df = files.write_review_files(spark, awkward, output).select(
        "category", "split", "line"
    )
    lines_df = read_lines(spark, output, "review_lines")
    is_header = "split = 'test' AND line_no = 1"
    assert {row.line for row in lines_df.filter(is_header).collect()} == {"stars,text"}
    assert_rows_equal(
        lines_df.filter(f"NOT ({is_header})").select(written_df.columns),
        to_tuples(written_df),
    )


def test_line_numbers_are_contiguous_across_input_partitions(spark, tmp_path):
    lines = [f"{number % 5 + 1},line {number}" for number in range(1, 2001)]
    write_text(tmp_path / "train" / "bars & cafés" / "a.csv", lines)
    (tmp_path / "test").mkdir()
    (tmp_path / "test" / "b.csv.gz").write_bytes(
        gzip.compress(b"stars,text\r\n4,packed")
    )
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": 3000})
    actual_df = read_lines(session, str(tmp_path), "review_lines")
    assert_rows_equal(
        actual_df.select("line_id", "category", "split", "line_no", "line"),
        [(0, "all", "test", 1, "stars,text"), (1, "all", "test", 2, "4,packed")]
        + [
            (n + 1, "bars & cafés", "train", n, line)
            for n, line in enumerate(lines, start=1)
        ],
    )


@pytest.mark.parametrize(
    "source, places",
    [
        (
            "test/data",
            {
                "test/data/train/hotels/a.csv": ("hotels", "train"),
                "test/data/test/hotels/2024/q.csv": ("hotels", "test"),
                "test/data/pets/test/b.csv": ("pets", "test"),
                "test/data/year=2024/split=test/category=a%2Fb/c.csv": ("a/b", "test"),
            },
        ),
        ("x/test/hotels/q.csv", {"x/test/hotels/q.csv": ("hotels", "test")}),
        ("x/*/hotels", {"x/test/hotels/2024/q.csv": ("hotels", "test")}),
        (
            ("x/train", "x/holdout"),
            {
                "x/train/hotels/a.csv": ("hotels", "train"),
                "x/holdout/hotels/2024/b.csv": ("hotels", "test"),
            },
        ),
        (
            ("TrainingData", "TestData"),
            {
                f"{folder}/{category}/a.csv": (category, split)
                for folder, split in {
                    "TrainingData": "train",
                    "TestData": "test",
                }.items()
                for category in ("hotels", "services")
            },
        ),
    ],
)
def test_infers_category_and_split_from_directory_layout(
    spark, tmp_path, source, places
):
    for name in places:
        write_text(tmp_path / name, [name])
    if isinstance(source, tuple):
        resolved_source = SplitFiles(*(f"{tmp_path}/{subdir}" for subdir in source))
    else:
        resolved_source = f"{tmp_path}/{source}"
    lines_df = read_lines(spark, resolved_source, "review_lines").select(
        "line", "category", "split"
    )
    assert_rows_equal(
        lines_df, [(name, *partition) for name, partition in places.items()]
    )


@pytest.mark.parametrize(
    "names",
    [
        ["train/hotels/a.csv", "holdout/hotels/b.csv"],
        ["train/hotels/a.csv", "b.csv"],
        ["train/hotels/test/a.csv"],
        ["2024/train/hotels/a.csv"],
        ["hotels_train.csv", "hotels_test.csv"],
    ],
)
def test_rejects_ambiguous_directory_layout(spark, tmp_path, names):
    for name in names:
        write_text(tmp_path / name, ["5,fine"])
    with pytest.raises(
        Exception, match=f"{names[-1]} leaves its (split|category) in doubt"
    ):
        read_lines(spark, str(tmp_path), "review_lines")


def test_train_and_test_paths_require_common_category(spark, tmp_path):
    write_text(tmp_path / "learn" / "hotels" / "a.csv", ["5,fine"])
    source = SplitFiles(f"{tmp_path}/learn", write_text(tmp_path / "b.csv", ["5,fine"]))
    with pytest.raises(ValueError, match="no category folder in common"):
        read_lines(spark, source, "review_lines")


@pytest.mark.parametrize(
    "job, good, reason",
    [
        (files.read_review_lines, ["stars,text", "5,fine"], "no_comma"),
        (files.read_libsvm, ["# note", "5 1:1"], "malformed"),
        (loading.convert_legacy_vectors, ["", "5 3:1 0:2"], "malformed"),
    ],
)
def test_malformed_line_failure_preserves_existing_output(
    spark, tmp_path, output, job, good, reason
):
    job(spark, write_text(tmp_path / "a.txt", good), output, on_error="fail")
    paths_before = set(Path(output).rglob("*"))
    # The malformed lines are synthetic test data.
    malformed_path = write_text(tmp_path / "b.txt", [*good, "oops", "x,y"])
    with pytest.raises(MalformedLineError, match=f"b.txt, line 3: {reason}"):
        job(spark, malformed_path, output, on_error="fail")
    assert set(Path(output).rglob("*")) == paths_before


def test_strict_load_is_atomic_per_file_and_idempotent(spark, tmp_path, output):
    write_text(tmp_path / "in" / "a.csv", ["stars,text", "5,fine", "5,fine"])
    write_text(tmp_path / "in" / "b.csv", ["4,good", "", "x,y"])
    with pytest.raises(ValueError, match="kind must be"):
        loading.strict_load_files(spark, f"{tmp_path}/in", output)
    for _ in range(2):
        report_df = loading.strict_load_files(
            spark, f"{tmp_path}/in", output, kind="review_lines"
        )
    expected = [("loaded", 3, 0, None, None, 2), ("failed", 3, 2, 2, "blank", 0)]
    assert_rows_equal(report_df.drop("source", "file_name"), expected)
    loaded_df = VersionStore(spark, output).current().read("review_lines")
    assert_rows_equal(
        loaded_df.select("line_no", "stars", "text"), [(2, 5, "fine"), (3, 5, "fine")]
    )


def test_converted_vectors_are_valid_libsvm(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    lines = [
        " +1  10:5. 0:-.5 009:0 ",
        "4",
        "2 2147483646:2E-3",
        "3 1:1 01:2",
        "3 2147483647:1",
    ]
    write_text(tmp_path / "in" / "test" / "pets" / "a.txt", lines)
    loading.convert_legacy_vectors(spark, f"{tmp_path}/in", output)
    expected_lines = ["+1 1:-.5 10:0 11:5.", "4", "2 2147483647:2E-3"]
    written_df = read_lines(spark, output, "vector_lines").select(
        "category", "split", "line"
    )
    assert_rows_equal(written_df, [("pets", "test", line) for line in expected_lines])
    assert files.read_libsvm(spark, output, on_error="fail").count() == 5
    assert_rows_equal(
        VersionStore(spark, output).current().read("rejected").select("line_no"),
        [(4,), (5,)],
    )


def test_legacy_export_matches_hand_computed_weights(spark, tmp_path):
    # Only the last word of a line is stemmed, and only if no earlier comma truncates the text. This
    # yields "rooms room", "rooms", "room" and "other", in which "room" and "rooms" each occur twice.
    lines = ["stars,text", "5,Rooms rooms", "1,rooms, more rooms", "3,rooms", "2,other"]
    actual_df = export.tfidf_export_legacy(spark, write_text(tmp_path / "a.csv", lines))
    raw_weight = 1 + log(3 / (2 + 1))
    one_term_weight = log2(1 + raw_weight) / raw_weight
    two_term_weight = log2(1 + raw_weight) / (sqrt(2) * raw_weight)
    assert_rows_equal(
        actual_df.select("stars", "term", "feature", "weight"),
        [(5, "room", 1, two_term_weight), (5, "rooms", 2, two_term_weight)]
        + [(1, "rooms", 2, one_term_weight), (3, "room", 1, one_term_weight)],
    )


def test_rejected_lines_record_source_location_and_status(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    path = write_text(
        tmp_path / "in" / "a.csv", ["stars,text", "5,fine, really", "", "4", "x,y"]
    )
    files.read_review_lines(spark, path, output)
    version = VersionStore(spark, output).current()
    assert_rows_equal(
        version.read("reviews").select("stars", "text"), [(5, "fine, really")]
    )
    statuses = {1: "header", 3: "blank", 4: "no_comma", 5: "bad_rating"}
    assert_rows_equal(
        version.read("rejected").select("file_name", "line_no", "status"),
        [(f"file:{path}", line_no, status) for line_no, status in statuses.items()],
    )


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_libsvm_files_round_trip(spark, tables, source, output):
    folder = tables[source]
    points = {
        point["point_id"]: (
            point["label"],
            [
                (e["feature"], e["weight"])
                for e in point["features"] or []
                if e["weight"]
            ],
        )
        for point in read_rows(folder, "labelled_points")
        if point["label"] is not None
    }
    written_rows = files.write_libsvm(spark, folder, output).collect()
    assert sorted(row.point_id for row in written_rows) == sorted(points)
    for row in written_rows:
        label, *pairs = (field.split(":") for field in row.line.split(" "))
        assert (float(*label), [(int(f), float(w)) for f, w in pairs]) == points[
            row.point_id
        ]
        assert row.n_pairs == len(pairs)

    lines_df = read_lines(spark, output, "vector_lines")
    assert_rows_equal(
        lines_df.select("split", "line"),
        [(row.split, row.line) for row in written_rows],
    )
    expected = [(label, *pair) for label, pairs in points.values() for pair in pairs]
    parsed_df = files.read_libsvm(spark, output).filter("entry_no > 0")
    assert_rows_equal(
        parsed_df.select("label", "feature", "weight"), expected, tolerance=0
    )
    num_features = VersionStore(spark, output).current().read("width").first()[0]
    assert num_features == max(feature for _, feature, _ in expected)


def test_empty_table_exports_no_lines(spark, tmp_path):
    write_rows(tmp_path, "labelled_points", [])
    assert files.write_libsvm(spark, str(tmp_path)).count() == 0


def test_write_verification_detects_missing_feature_pair(spark, tmp_path):
    write_text(tmp_path / "split=train" / "part-0.txt", ["1 1:0.5"])
    expected_df = spark.range(1).selectExpr("'train' AS split", "2 AS n_pairs")
    with pytest.raises(OSError, match="does not read back"):
        verify_written_lines(expected_df, str(tmp_path))


def test_export_contains_all_valid_lines_and_loads_in_spark_ml(spark, awkward, output):
    actual_df = export.tfidf_export_shared_dictionary(spark, awkward, output)
    version = VersionStore(spark, output).current()
    valid_rows = [
        row
        for row in read_rows(awkward, "review_lines")
        if (row["line"] or "")[:2] in ("1,", "2,", "3,", "4,", "5,")
    ]
    lines = [
        line for part in read_text_files(version.path(FILES)).values() for line in part
    ]
    assert Counter(line[0] for line in lines) == Counter(
        row["line"][0] for row in valid_rows
    )
    assert "5" in lines

    num_features = dict(version.read("width").collect())["hotels"]
    folder = Path(version.path(FILES), "split=test", "category=hotels")
    vectors = (
        spark.read.format("libsvm")
        .load(str(folder), numFeatures=num_features)
        .collect()
    )
    assert_rows_equal(
        actual_df.filter("split = 'test' AND category = 'hotels'").select(
            "stars", "feature", "weight"
        ),
        [
            (int(label), int(index) + 1, float(weight))
            for label, vector in vectors
            for index, weight in zip(vector.indices, vector.values)
        ],
    )
