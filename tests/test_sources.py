"""Readers: tab-separated feeds, optional feeds, type inference and landed lines."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cinelake import schemas as S
from cinelake.sources.feeds import infer_types, scan_optional, scan_tsv
from cinelake.sources.landed import file_headers, malformed_lines, parse_lines


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def test_scan_tsv_keeps_quotes_and_pads_short_rows(spark, tmp_path):
    path = _write(tmp_path, "ratings.tsv", ["tconst\taverageRating\tnumVotes",
                                            '"tt1\t7.5\t10', '"Whole"\t1', "tt3\t1\t2\t3"])
    rows = scan_tsv(spark, path, S.RATINGS_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [('"tt1', "7.5", "10"), ('"Whole"', "1", None), ("tt3", "1", "2")]


def test_scan_tsv_rejects_a_reordered_header(spark, tmp_path):
    path = _write(tmp_path, "ratings.tsv", ["averageRating\ttconst\tnumVotes", "7.5\ttt1\t10"])
    with pytest.raises(Exception):
        scan_tsv(spark, path, S.RATINGS_SCHEMA).collect()


def test_scan_tsv_infers_types_without_a_schema(spark, tmp_path):
    path = _write(tmp_path, "ratings.tsv", ["tconst\taverageRating\tnumVotes", "tt1\t7.5\t10", "tt2\t8.0\t3"])
    assert dict(scan_tsv(spark, path).dtypes) == {"tconst": "string", "averageRating": "double",
                                                  "numVotes": "int"}


def test_scan_optional_gives_an_empty_table_for_a_missing_file(spark, tmp_path):
    df = scan_optional(spark, str(tmp_path / "absent.tsv"), S.EPISODE_SCHEMA)
    assert df.columns == S.EPISODE_COLUMNS and df.count() == 0


def test_missing_required_file_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_tsv(spark, str(tmp_path / "absent.tsv"), S.BASICS_SCHEMA).collect()


def test_infer_types_picks_the_narrowest_type(spark):
    df = spark.createDataFrame([("1", "1.5", "x", "true"), ("2", None, "3", "false")],
                               "a string, b string, c string, d string")
    assert dict(infer_types(df).dtypes) == {"a": "int", "b": "double", "c": "string", "d": "boolean"}


def _lines(spark, rows):
    return spark.createDataFrame([(i, landing, feed, n, line) for i, (landing, feed, n, line) in enumerate(rows)],
                                 S.FEED_LINES_SCHEMA)


def test_landed_lines_are_parsed_by_header(spark):
    header = "\t".join(S.RATINGS_COLUMNS)
    lines = _lines(spark, [
        ("L1", S.RATINGS_FILE, 1, header + "\r"),
        ("L1", S.RATINGS_FILE, 2, "tt1\t7.5\t10\r"),
        ("L1", S.RATINGS_FILE, 3, "\r"),
        ("L1", S.RATINGS_FILE, 4, "tt2\t\t"),
        ("L1", S.RATINGS_FILE, 5, "tt3\t1\t2\t3"),
        ("L2", S.RATINGS_FILE, 1, "numVotes\ttconst\taverageRating"),
        ("L2", S.RATINGS_FILE, 2, "tt9\t1\t1"),
        ("L2", "other.tsv", 1, "x"),
    ])
    parsed = {r.line_no: (r.tconst, list(r.fields), r.n_fields) for r in parse_lines(lines).collect()}
    assert parsed == {2: ("tt1", ["tt1", "7.5", "10"], 3), 4: ("tt2", ["tt2", None, None], 3),
                      5: ("tt3", ["tt3", "1", "2"], 4)}
    headers = {(r.landing, r.feed): (r.header_ok, r.crlf) for r in file_headers(lines).collect()}
    assert headers == {("L1", S.RATINGS_FILE): (True, False), ("L2", S.RATINGS_FILE): (False, False),
                       ("L2", "other.tsv"): (False, False)}
    problems = {r.line_no: r.problem for r in malformed_lines(lines).collect()}
    assert problems == {3: "blank", 5: "long"}
