"""Tests for writing, listing and reading staged CSV files. All malformed data is synthetic."""

from __future__ import annotations

import csv
import random
import tracemalloc
from pathlib import Path

import pytest

from mirsad.sources import csv_files
from mirsad.sources.csv_pieces import LINES_PER_PIECE, split_into_chunks
from mirsad.sources.files import Location
from mirsad.sources.staging import StagingArea
from tests.helpers import assert_rows, settings, stage_file, table, tuples


def read_all(staging: StagingArea, source: str = "manual"):
    return staging.read(source, staging.batches(source))


def test_arbitrary_text_round_trips_through_staging(spark, staging):
    rng = random.Random(1)
    tokens = [
        "a",
        '"',
        '""',
        "\\",
        ",",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "ع",
        "😀",
        "null",
    ]

    def random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    fields = ("data_source", "raw_review", "created_at")
    rows = [
        {
            "row_id": n,
            "file_name": "manual/a.csv",
            **{name: random_text() for name in fields},
        }
        for n in range(3_000)
    ]
    staging.write(
        "manual", table(spark, "staged_surveys", rows).drop("row_id").repartition(3)
    )
    assert_rows(
        read_all(staging).select(*fields),
        [tuple(row[name] for name in fields) for row in rows],
    )


def test_batches_are_standard_csv_with_every_field_quoted(spark, staging):
    row = {"file_name": "manual/a.csv", "raw_review": 'نص "x"\\\n', "rating": "5"}
    staging.write("manual", table(spark, "staged_surveys", [row]).drop("row_id"))
    source_dir = Path(staging.root.path, "manual")
    assert [entry.name for entry in source_dir.iterdir()] == ["a.csv"]
    (part_file,) = source_dir.glob("a.csv/part-*")
    header = (
        '"data_source","place_name","author_name","rating","raw_review","created_at"\n'
    )
    assert (
        part_file.read_bytes().decode() == header + '"","","","5","نص ""x""\\\n",""\n'
    )


def test_write_to_existing_batch_appends_only_missing_row_occurrences(spark, staging):
    stage_file(staging, "manual/delivered.csv", [{"raw_review": "a"}])
    names = ("manual/own.csv", "manual/delivered.csv")
    for texts in ("ab", "aac", "aac"):
        rows = [
            {"file_name": name, "raw_review": text} for name in names for text in texts
        ]
        staging.write("manual", table(spark, "staged_surveys", rows))
    expected = [(name, text) for name in names for text in "aabc"]
    assert_rows(read_all(staging).select("file_name", "raw_review"), expected)


def test_long_file_names_are_staged_idempotently_and_round_trip(spark, staging):
    names = [
        f"manual/{'استبيان رضا ' * 40}{suffix}_20250630_070000.csv" for suffix in "اب"
    ]
    for _ in range(2):
        staging.write(
            "manual",
            table(
                spark,
                "staged_surveys",
                [{"file_name": name, "rating": "1"} for name in names],
            ),
        )
    assert_rows(
        staging.read("manual", staging.latest_batches("manual")).select("file_name"),
        zip(names),
    )


def test_each_part_file_is_parsed_with_its_own_full_header(staging):
    stage_file(
        staging, "manual/a.csv/1.csv", [{"author_name": "Ali", "raw_review": "good"}]
    )
    stage_file(
        staging,
        "manual/a.csv/2.csv",
        [{"x" * 200_000: "", "raw_review": "bad", "author_name": "Huda"}],
    )
    assert_rows(
        read_all(staging).select("author_name", "raw_review"),
        [("Ali", "good"), ("Huda", "bad")],
    )


def test_corrupt_records_are_isolated_and_reported(staging):
    valid_lines = [f"{i},text {i}\n".encode() for i in range(100)]
    corrupt_lines = [b'1,"never closed\n', b"2,stray, comma\n", b"3\n", b"4,caf\xe9\n"]
    stage_file(staging, "manual/other.csv", [{"colour": "red"}])
    lines = [b"rating,raw_review\n", *corrupt_lines, *valid_lines, b'5,"a,b"']
    Path(staging.root.path, "manual/a.csv").write_bytes(b"".join(lines))

    df = staging.read("manual", staging.batches("manual"), with_damaged=True)
    texts = [(f"text {i}",) for i in range(100)]
    assert_rows(df.filter("damage IS NULL").select("raw_review"), [*texts, ("a,b",)])
    expected = [
        ("manual/a.csv", "bad_quoting", '1,"never closed\n'),
        ("manual/a.csv", "wrong_field_count", "2,stray, comma\n"),
        ("manual/a.csv", "wrong_field_count", "3\n"),
        ("manual/a.csv", "not_utf8", "4,caf\ufffd\n"),
        ("manual/other.csv", "unknown_header", "red\r\n"),
    ]
    assert_rows(df.select("file_name", "damage", "damaged_text").dropna(), expected)
    with pytest.raises(Exception, match="damaged staged record: manual/"):
        read_all(staging).collect()


def test_external_files_are_parsed_with_their_own_headers(spark, tmp_path):
    staging = StagingArea(Location(spark, str(tmp_path / "odd [root] 100%+")))
    stage_file(
        staging, "manual/a b+[1].csv", [{"rating": "1", "raw_review": "two\r\nlines"}]
    )
    stage_file(
        staging,
        "manual/b.csv",
        [{"raw_review": "swapped", "": "x", "Rating": "2", "RATING": "9"}],
        "utf-8-sig",
    )
    stage_file(
        staging,
        "manual/c.csv",
        [{"raw_review": "alone"}],
        "utf-8-sig",
        quoting=csv.QUOTE_ALL,
    )
    Path(staging.root.path, "manual/empty.csv").touch()
    expected = [
        ("manual/a b+[1].csv", "1", "two\r\nlines"),
        ("manual/b.csv", "2", "swapped"),
        ("manual/c.csv", None, "alone"),
    ]
    assert_rows(read_all(staging).select("file_name", "rating", "raw_review"), expected)


def test_chunked_read_matches_whole_file_read_including_corrupt_records(
    spark, staging, cutting_staging
):
    rng = random.Random(2)
    source_dir = Path(staging.root.path, "manual")
    valid_records = [
        b"1,plain\n",
        b'2,"a,""b"""\r\n',
        b'3,"one\n\ntwo,2\n3,""\nfour"\n',
        b'"",""\n',
        b'4,"a\rb"\n',
    ]
    fragments = [
        b'"',
        b'""',
        b",",
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b"x",
        b"\xe9",
        b"\0",
        b"\xef\xbb\xbf",
    ]
    headers = [
        b"rating,raw_review\n",
        b'\xef\xbb\xbf"raw_review","a\n\n\nb"\r\n',
        b"\n" * 9 + b"rating,\xe9\n",
        b'"',
    ]
    source_dir.mkdir(parents=True)
    for i in range(48):
        parts = rng.choices(
            valid_records * (i % 3) + fragments * (i % 5 > 0) + [b"\n"], k=i * 12
        )
        (source_dir / f"a [{i}].csv").write_bytes(
            b"".join([headers[i % 4], *parts, b"\n"])
        )

    whole_file_rows = tuples(
        staging.read("manual", staging.batches("manual"), with_damaged=True)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(
            cutting_staging.read(
                "manual", staging.batches("manual"), with_damaged=True
            ),
            whole_file_rows,
        )


@pytest.mark.parametrize(
    "record", ["1,no quotes\n", '"1","quoted"\r\n', '1,"three\nshort\nlines"\n']
)
def test_large_file_is_split_into_bounded_chunks(spark, tmp_path, record):
    text = "rating,raw_review\n" + record * 3 * LINES_PER_PIECE
    (tmp_path / "large.csv").write_bytes(text.encode())
    chunks = split_into_chunks(spark.read.text(str(tmp_path), lineSep="\n")).collect()
    assert (
        sum(len(chunk.content) for chunk in chunks) == len(text)
        and sum(chunk.is_first for chunk in chunks) == 1
    )
    assert max(chunk.content.count(b"\n") for chunk in chunks) <= LINES_PER_PIECE + 2


def test_python_worker_peak_memory_is_below_half_the_file_size(
    spark, staging, monkeypatch
):
    stage_file(
        staging, "manual/a.csv", [{"rating": "1", "unread": "x" * 1_000}] * 40_000
    )
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    max_bytes = (staging.root / "manual/a.csv").size() // 2

    def traced_map_in_arrow(df, parse, schema):
        def check_batch_size(batch):
            assert batch.nbytes < max_bytes
            return batch

        def parse_with_memory_check(batches):
            tracemalloc.start()
            try:
                yield from parse(map(check_batch_size, batches))
                assert tracemalloc.get_traced_memory()[1] < max_bytes
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, parse_with_memory_check, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    assert tuples(read_all(staging).groupBy("rating").count()) == [("1", 40_000)]


def test_reads_only_batches_with_latest_timestamp(staging):
    names = [
        "z_20250101_235959.csv",
        "a_20250102_000000.csv",
        "b_20250102_000000.csv",
        "z_20250103.csv",
        "draft.csv",
    ]
    for name in names:
        stage_file(staging, f"manual/{name}", [{"raw_review": name}])
    latest_df = staging.read("manual", staging.latest_batches("manual"))
    assert sorted(Path(uri).name for uri in latest_df.inputFiles()) == names[1:3]
    assert_rows(latest_df.select("raw_review"), [(name,) for name in names[1:3]])


@pytest.mark.parametrize("slice_bytes", [1, 2, 7])
def test_preserves_multibyte_chars_and_line_endings_across_slice_boundaries(
    staging, monkeypatch, slice_bytes
):
    monkeypatch.setattr(csv_files, "_SLICE_BYTES", slice_bytes)
    text_by_file = {f"manual/{i}.csv": "x" * i + 'ع😀\r\n"' for i in range(8)}
    for name, text in text_by_file.items():
        stage_file(staging, name, [{"raw_review": text}] * 2, "utf-8-sig")
    assert_rows(
        read_all(staging).select("file_name", "raw_review"), [*text_by_file.items()] * 2
    )


def test_missing_directory_returns_no_rows(staging):
    assert tuples(staging.read("gmaps", staging.latest_batches("gmaps"))) == []
