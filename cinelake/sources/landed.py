"""Landed feed files held as raw lines: headers, parsing and line checks.

A file is a (landing, feed) pair of ``feed_lines``; line 1 is its header.
A trailing carriage return is removed from every line before anything is
compared. Per-file facts (header, line endings) are computed by grouping on
the file and joined back to the lines, so no file is ever handled whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas as S


def stripped_line(column: str = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(column), r"\r\z", "")


def expected_header(feed: Column | str) -> Column:
    """Tab-separated header line of a known feed file; NULL for other names."""
    f = F.col(feed) if isinstance(feed, str) else feed
    out = None
    for name, cols in S.FEED_COLUMNS.items():
        cond, val = f == F.lit(name), F.lit("\t".join(cols))
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def feed_width(feed: Column | str) -> Column:
    """Number of header columns of a known feed file."""
    f = F.col(feed) if isinstance(feed, str) else feed
    out = None
    for name, cols in S.FEED_COLUMNS.items():
        cond, val = f == F.lit(name), F.lit(len(cols))
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def file_facts(lines: DataFrame) -> DataFrame:
    """Per landed file: the found and expected header, header_ok, whether every
    line ends in a carriage return, and the number of non-empty data lines.

    The counts are one hash aggregation over all lines; the header comes from
    the line-1 rows alone (a filter the Parquet scan applies), so no string is
    aggregated over every line.
    """
    text = stripped_line()
    counts = (lines.groupBy("landing", "feed")
              .agg(F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
                   F.count_if((F.col("line_no") != 1) & (text != "")).alias("data_rows")))
    headers = (lines.where(F.col("line_no") == 1)
               .groupBy("landing", "feed").agg(F.max(text).alias("found")))
    return (counts.join(headers, ["landing", "feed"], "left")
            .withColumn("expected", expected_header("feed"))
            .withColumn("header_ok", F.coalesce(F.col("found") == F.col("expected"), F.lit(False)))
            .select("landing", "feed", "found", "crlf", "data_rows", "expected", "header_ok"))


def file_headers(lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Per landed file: found header, expected header, header_ok and crlf endings."""
    facts = file_facts(lines) if facts is None else facts
    return facts.select("landing", "feed", "found", "expected", "header_ok", "crlf")


def rejected_files(lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Quarantine list: files of known feeds whose header differs from the expected one."""
    return (file_headers(lines, facts).where(F.col("expected").isNotNull() & ~F.col("header_ok"))
            .select("landing", "feed", "found", "expected",
                    F.lit("header differs from the feed's columns").alias("reason")))


def repairable_files(lines: DataFrame) -> DataFrame:
    """(landing, feed, places) of rejected files whose header only has its columns in another order.

    ``places`` has, for every expected column, its place in the file.
    """
    found, expected = F.split("found", "\t", -1), F.split("expected", "\t", -1)
    return (rejected_files(lines).where(F.array_sort(found) == F.array_sort(expected))
            .select("landing", "feed", F.transform(expected, lambda c: F.array_position(found, c).cast("int") - 1).alias("places")))


def reorder_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` where those of ``files`` (see ``repairable_files``) have the expected column order.

    ``files`` has a row per file at most, so it is small beside the lines.
    """
    text = stripped_line()
    fields = F.split(text, "\t", -1)
    ordered = F.array_join(F.transform("places", lambda at: F.coalesce(F.get(fields, at), F.lit(""))), "\t")
    return (lines.join(files, ["landing", "feed"], "left")
            .withColumn("line", F.when(F.col("places").isNull() | (text == ""), F.col("line")).otherwise(ordered))
            .select(*lines.columns))


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lines after line 1 of the given files (default: every accepted file), CR removed.

    ``files`` is a small (landing, feed) table; the lines are semi-joined to it.
    """
    if files is None:
        files = file_facts(lines).where(F.col("header_ok")).select("landing", "feed")
    return (lines.where(F.col("line_no") > 1)
            .join(files, ["landing", "feed"], "left_semi")
            .select("landing", "feed", "line_no", stripped_line().alias("text")))


def parse_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines of accepted files split at every tab into the header's width.

    Quotes are ordinary characters and nothing is trimmed; an empty field is
    NULL. ``n_fields`` is the count before cutting or padding.
    """
    body = data_lines(lines, files).where(F.col("text") != "")
    parts = F.split(F.col("text"), "\t", -1)
    max_width = max(len(c) for c in S.FEED_COLUMNS.values())
    padded = F.slice(F.array(*[F.nullif(F.get(parts, i), F.lit("")) for i in range(max_width)]),
                     1, feed_width("feed"))
    return body.select("landing", "feed", "line_no", padded.alias("fields"),
                       F.size(parts).alias("n_fields")).select(
        "landing", "feed", "line_no", F.col("fields")[0].alias("tconst"), "fields", "n_fields")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of accepted files that are blank, short, long or open with a quote."""
    body = data_lines(lines)
    n = F.size(F.split(F.col("text"), "\t", -1))
    width = feed_width("feed")
    problem = (F.when(F.col("text") == "", F.lit("blank"))
               .when(n < width, F.lit("short"))
               .when(n > width, F.lit("long"))
               .when(F.col("text").startswith('"'), F.lit("quote")))
    return (body.select("landing", "feed", "line_no", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def feed_columns(parsed: DataFrame, feed: str) -> DataFrame:
    """Parsed lines of one feed with its fields as named raw string columns."""
    cols = S.FEED_COLUMNS[feed]
    return (parsed.where(F.col("feed") == feed)
            .select("landing", "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(cols)]))


# Reference SQL (DuckDB) for the line checks above, over ``feed_lines``.
_FILES = """WITH l AS (SELECT landing, feed, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM feed_lines),
  f AS (SELECT landing, feed, max(text) FILTER (WHERE line_no = 1) AS found, bool_and(ends_with(line, chr(13))) AS crlf,
               CASE feed WHEN 'title.basics.tsv' THEN 'tconst' || chr(9) || 'titleType' || chr(9) || 'primaryTitle' || chr(9)
                              || 'originalTitle' || chr(9) || 'isAdult' || chr(9) || 'startYear' || chr(9) || 'endYear'
                              || chr(9) || 'runtimeMinutes' || chr(9) || 'genres'
                             WHEN 'title.ratings.tsv' THEN 'tconst' || chr(9) || 'averageRating' || chr(9) || 'numVotes'
                             WHEN 'title.episode.tsv' THEN 'tconst' || chr(9) || 'parentTconst' || chr(9)
                              || 'seasonNumber' || chr(9) || 'episodeNumber' END AS expected,
               CASE feed WHEN 'title.basics.tsv' THEN 9 WHEN 'title.ratings.tsv' THEN 3
                         WHEN 'title.episode.tsv' THEN 4 END AS width
        FROM l GROUP BY landing, feed),
  d AS (SELECT l.landing, l.feed, l.line_no, l.text, f.width,
               len(string_split(l.text, chr(9))) AS n
        FROM l JOIN f USING (landing, feed) WHERE f.found = f.expected AND l.line_no > 1) """

LANDING_HEADER_CHECK_SQL = _FILES + """
SELECT landing, feed, found, expected, coalesce(found = expected, false) AS header_ok, crlf FROM f"""

MALFORMED_LINES_SQL = _FILES + """
SELECT landing, feed, line_no, CASE WHEN text = '' THEN 'blank' WHEN n < width THEN 'short'
                                    WHEN n > width THEN 'long' WHEN starts_with(text, '"') THEN 'quote' END AS problem
FROM d WHERE text = '' OR n <> width OR starts_with(text, '"')"""

PARSE_LANDED_FEEDS_SQL = _FILES + """
SELECT landing, feed, line_no, nullif(string_split(text, chr(9))[1], '') AS tconst,
       list_transform(range(1, width + 1), lambda i: nullif(string_split(text, chr(9))[i], '')) AS fields,
       n::INTEGER AS n_fields
FROM d WHERE text <> ''"""
