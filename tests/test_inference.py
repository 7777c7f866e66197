"""Test column type inference. The files are synthetic, and some lines are deliberately malformed."""

import json

from hextrail.jobs.ingest import load_with_inferred_types
from hextrail.operators.inference import infer_types
from hextrail.sources.csv_files import read_trips_csv
from hextrail.sources.files import VersionedOutput
from hextrail.sources.tables import SCHEMAS
from tests.support import assert_same_rows

VALUES_BY_TYPE = {
    "void": [[], ["", None]],
    "int": [["0", "+007", "-2147483648", "2147483647", ""], ["0" * 30 + "1"]],
    "bigint": [["1", "2147483648"], ["-9223372036854775808"]],
    "double": [["9223372036854775808"], ["1", "1.3E+10", "-.5", "2.", "1e999"]],
    "boolean": [["true", "FALSE", "True"]],
    "string": [
        ["1", "true"],
        [" 1"],
        ["1\n"],
        ["１"],
        ["NaN"],
        ["1d"],
        ["."],
        ["1e"],
        ["-"],
        ["yes"],
        ["falſe"],
    ],
}


def test_infers_narrowest_type_regardless_of_file_layout(spark):
    columns = {
        f"{dtype} {i}": values
        for dtype, cases in VALUES_BY_TYPE.items()
        for i, values in enumerate(cases)
    }
    records = [
        (f"{name}/{i}", [name], [value])
        for name, values in columns.items()
        for i, value in enumerate(values)
    ]
    records += [
        (f"{name}/all", [name], [value])
        for name, values in columns.items()
        for value in [None, *values]
    ]
    records_df = spark.createDataFrame(
        records, "file string, names array<string>, values array<string>"
    )
    rows = infer_types(
        records_df.select("file", "names").distinct(), records_df, "file"
    ).collect()
    assert {(row.column_name, row.merged_type) for row in rows} == {
        (name, name.split()[0]) for name in columns
    }
    assert all(
        row.file_type == row.merged_type for row in rows if row.file.endswith("all")
    )


def test_merges_schemas_by_column_name_regardless_of_file_order(spark, tmp_path):
    file_contents = [
        'TRIP_ID,POLYLINE,fare,Flag\n1,[],3,true\n2,"[[1,2]]",,False\n',
        "Fare,polyline,a.b,trip_id\n2.5,[],,5000000000\n",
    ]
    for folder, file_names in (("forth", "ab"), ("back", "ba")):
        (tmp_path / folder).mkdir()
        for name, text in zip(file_names, file_contents, strict=True):
            (tmp_path / folder / f"{name}.csv").write_text(text)
        trips_df = read_trips_csv(spark, str(tmp_path / folder), infer_schema=True)
        expected_dtypes = {
            "a.b": "string",
            "fare": "double",
            "flag": "boolean",
            "polyline": "string",
            "trip_id": "bigint",
        }
        assert trips_df.dtypes == list(expected_dtypes.items())
        expected = [
            (None, 3.0, True, "[]", 1),
            (None, None, False, "[[1,2]]", 2),
            (None, 2.5, None, "[]", 5 * 10**9),
        ]
        assert_same_rows(trips_df, expected)


def test_load_writes_typed_records_and_counts_skipped_lines(spark, tmp_path):
    uploads = {
        "a.csv": [
            "N,,n,Line_No",
            "1,x,y,7",
            "",
            "N,,n,Line_No",
            "1,2",
            '1,"x,y,7',
            '"2",,"",',
        ],
        "open.csv": ['"N', "1"],
        "a.csv.tmp": ["N", "x"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in uploads.items()
        for line_no, line in enumerate(lines, 1)
    ]
    types_df = load_with_inferred_types(
        spark.createDataFrame(rows, SCHEMAS["trip_csv_lines"]), str(tmp_path)
    )
    expected = [
        (0, "n", 2, "int", "string"),
        (1, "", 1, "string", "string"),
        (2, "n", 1, "string", "string"),
    ]
    assert_same_rows(
        types_df.drop("file_name"), [*expected, (3, "line_no", 1, "int", "int")]
    )
    records_df = spark.read.parquet(
        f"{VersionedOutput(spark, str(tmp_path)).current()}/records"
    )
    assert records_df.columns == ["file_name", "line_no", "_", "line_no_", "n"]
    assert_same_rows(
        records_df, [("a.csv", 2, "x", 7, "1"), ("a.csv", 7, None, None, "2")]
    )
    (report_path,) = tmp_path.glob("*/report.json")
    assert json.loads(report_path.read_text()) == {
        "n_files": 1,
        "n_records": 2,
        "n_other_lines": 8,
    }
