"""Tests for ingesting CSV exports into raw tables. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from basketflow.command_line import main
from basketflow.plans.ingestion import (
    infer_export_schemas,
    ingest_folder,
    quarantine_lines,
)
from basketflow.queries.ingestion import ingest_csv_folder
from basketflow.queries.inputs import Inputs
from basketflow.queries.streams import stream_csv_ingest
from basketflow.sources.archive import Archive
from basketflow.sources.csv_exports import list_exports
from tests import odd_tables
from tests.support import query_duckdb, assert_same_rows, collect_rows

FILES_SCHEMA = "path string, header string, line_end string"
LINES_SCHEMA = "line_id bigint, path string, line string"


@pytest.fixture
def exports(tmp_path) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    return folder


def test_handles_quoting_short_records_and_missing_values(exports, store):
    (exports / "Notas.csv").write_bytes(
        '\ufeffid,"te,xto",ok\r\n1,"a""b",TRUE\r\n\r\n 2 ,NA\r\n3,a\rb,false'.encode()
    )
    assert collect_rows(ingest_folder(str(exports), store)) == [
        ("Notas.csv", "notas", "loaded", 3, 3, 2, None)
    ]
    assert store.read("notas").dtypes == [
        ("id", "bigint"),
        ("te,xto", "string"),
        ("ok", "boolean"),
    ]
    assert_same_rows(
        store.read("notas"), [(1, 'a"b', True), (2, None, None), (3, "a\rb", False)]
    )


def test_malformed_files_are_reported_without_overwriting_tables(exports, store):
    names = ["empty", "good", "latin", "long"]
    for name in names:
        (exports / f"{name}.csv").write_text("a\nbefore\n")
    ingest_folder(str(exports), store)
    for name, content in zip(
        names, [b"", b"b,c\n1,2\n", b"a\nP\xe3o\n", b"a\n1\n2,\n"]
    ):
        (exports / f"{name}.csv").write_bytes(content)
    outcomes_df = ingest_folder(str(exports), store).selectExpr(
        "table_name", "outcome", "error IS NULL"
    )
    assert collect_rows(outcomes_df) == [
        (name, "loaded" if name == "good" else "skipped", name == "good")
        for name in names
    ]
    for name in names:
        assert collect_rows(store.read(name)) == (
            [(1, 2)] if name == "good" else [("before",)]
        )


def test_ingests_only_top_level_csv_files(exports, store):
    (exports / "old.csv").mkdir()
    for name in ["notes.txt", "COPY.CSV", "old.csv/inner.csv"]:
        (exports / name).write_text("a\n1\n")
    assert ingest_folder(str(exports), store).count() == 0
    with pytest.raises(FileNotFoundError):
        ingest_folder(str(exports / "nowhere"), store)


def test_handles_special_characters_in_names_and_duplicate_or_blank_headers(
    exports, store
):
    (exports / "a b*%[1].csv").write_text("\n \nx,X,,x,`y.z`\n1,2,3,4,5\n")
    assert collect_rows(ingest_folder(str(exports), store).select("outcome")) == [
        ("loaded",)
    ]
    assert store.read("a b*%[1]").columns == ["x", "X.1", "Unnamed: 2", "x.2", "`y.z`"]


def test_ingests_hidden_files_without_modifying_them(exports, store):
    files = {"_extra.csv": "x\n1\n", ".dotted.csv": "y\nz\n", "_bad.csv": "a\n1,2\n"}
    for name, content in files.items():
        (exports / name).write_text(content)
    outcomes_df = ingest_folder(str(exports), store).select("file_name", "outcome")
    assert_same_rows(
        outcomes_df,
        [("_extra.csv", "loaded"), (".dotted.csv", "loaded"), ("_bad.csv", "skipped")],
    )
    assert collect_rows(store.read("_extra")) == [(1,)] and collect_rows(
        store.read(".dotted")
    ) == [("z",)]
    expected_columns = [
        ("_extra.csv", 1, "x", "bigint", 0),
        (".dotted.csv", 1, "y", "string", 0),
    ]
    assert_same_rows(infer_export_schemas(store.spark, str(exports)), expected_columns)
    assert collect_rows(quarantine_lines(str(exports), store)) == [
        ("_bad.csv", 2, 1, 2, "1,2")
    ]
    assert {path.name: path.read_text() for path in exports.iterdir()} == files


def test_batch_and_streaming_ingest_same_files(spark, tmp_path):
    tables = {
        "arquivos": [("_extra.csv", "x", "\n")],
        "arquivo_linhas": [(1, "_extra.csv", "1")],
    }
    folder = odd_tables.write(tmp_path, tables)
    assert collect_rows(
        ingest_csv_folder(spark, folder).select("file_name", "row_count")
    ) == [("_extra.csv", 1)]
    assert collect_rows(
        stream_csv_ingest(spark, folder).select("file_name", "loaded_rows")
    ) == [("_extra.csv", 1)]


def test_multiline_mode_preserves_quoted_newlines_and_skips_malformed_files(
    exports, store
):
    (exports / "notes.csv").write_bytes(
        b'\nid,"two\nlines"\r\n1,"a\r\n\r\nid,b"\r\n2,10"\r\n3,"c\n""\n"'
    )
    assert collect_rows(ingest_folder(str(exports), store).select("row_count")) == [
        (7,)
    ]
    assert main(["ingest", str(exports), store.root, "--multiline"]) == 0
    expected = [(1, "a\r\n\r\nid,b"), (2, '10"'), (3, 'c\n"\n')]
    assert store.read("notes").columns == ["id", "two\nlines"]
    for content, error in [
        ('a\n"never\nclosed\n', "never closed"),
        ('a\n"one\ntwo",3\n', "more than"),
    ]:
        (exports / "notes.csv").write_text(content)
        assert error in ingest_folder(str(exports), store, multiline=True).first().error
    assert_same_rows(store.read("notes"), expected)


def test_multiline_records_can_span_input_splits(exports, store, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, buffer = random.Random(1), io.StringIO()
    records = [
        ["".join(rng.choices('ab,"\n\r', k=rng.randint(1, 8))) for _ in range(3)]
        for _ in range(500)
    ]
    records[200][1] = "x,y,z\n" * 800
    csv.writer(buffer).writerows([["x", "y", "z"], *records])
    (exports / "torn.csv").write_text(buffer.getvalue(), newline="")
    assert_same_rows(
        list_exports(store.spark, str(exports), multiline=True)[0].read(), records
    )


def test_reads_and_numbers_lines_across_input_splits(exports, store, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["a,b"] + ["a,b" if number % 3 else f"{number},x" for number in range(2000)]
    (exports / "good.csv").write_text("\n".join(lines))
    assert_same_rows(
        list_exports(store.spark, str(exports))[0].read(),
        [line.split(",") for line in lines[1:]],
    )
    lines[700], lines[701], lines[1999] = "", "1,2,3", "1,2,3"
    (exports / "bad.csv").write_text("\n".join(lines))
    quarantined_df = quarantine_lines(str(exports), store)
    assert_same_rows(
        quarantined_df, [("bad.csv", number, 2, 3, "1,2,3") for number in (702, 2000)]
    )


def test_archive_unpacks_to_exact_bytes(spark, odd_folder, exports):
    Inputs(spark, odd_folder).archive.unpack(str(exports))
    for (path, header, line_end), lines in odd_tables.FILES.items():
        expected = (
            ""
            if header is None
            else "".join(line + line_end for line in [header, *lines])
        )
        assert (exports / path).read_bytes() == expected.encode()


def test_large_file_unpacks_to_part_files_and_reads_as_one_export(
    frame, exports, store, many_partitions
):
    lines = [
        (number, "long.csv", "1,2,3" if number in (5, 990) else f"{number},x")
        for number in range(1000)
    ]
    Archive(
        frame(FILES_SCHEMA, [("long.csv", "a,b", "\n")]),
        frame(LINES_SCHEMA, lines[::-1]),
    ).unpack(str(exports))
    assert len(list_exports(store.spark, str(exports))[0].paths) > 1
    assert_same_rows(
        quarantine_lines(str(exports), store).select("line_number"), [(7,), (992,)]
    )


def test_archive_rejects_path_traversal(frame, exports):
    with pytest.raises(ValueError, match="not a path inside"):
        Archive(
            frame(FILES_SCHEMA, [("../outside.csv", "a", "\n")]),
            frame(LINES_SCHEMA, []),
        ).unpack(str(exports))


def test_ingestion_outcomes_match_reference_sql(spark, odd_folder, sample_tables):
    for folder in (odd_folder, str(sample_tables / "sf0.001")):
        reference_sql = """-- Uses: csv_files, stream_csv_ingest, csv_infer_schema
            SELECT file_name, f.table_name, if(width > 0, 'loaded', 'skipped'),
                   loaded_rows, width, null_cells, width IS NULL
            FROM csv_files f
            LEFT JOIN (
                SELECT file_name, loaded_rows, null_cells, count(*) AS width
                FROM stream_csv_ingest JOIN csv_infer_schema USING (file_name) GROUP BY ALL
            ) USING (file_name)"""
        outcomes_df = ingest_csv_folder(spark, folder)
        assert_same_rows(
            outcomes_df.withColumn("error", outcomes_df.error.isNotNull()),
            query_duckdb(folder, reference_sql),
        )
