"""Delivered survey CSV files, one row per text line, parsed into typed readings.

Each file is parsed by its own header: names are matched case-insensitively to
tract_id, the 13 survey features and PRICE, in any order; other columns are ignored and
absent ones give null. Every step is a column expression over the line table (quote-
aware field splitting with a regular expression, cell cleaning, validated casts), so
parsing runs inside the scan's generated code with no Python per row. The only shuffle
joins each line to its file's header, which has one row per file.

Bad lines are never dropped silently: a line with an unclosed quote or a field count
different from its header goes to quarantine as ``field_count``, a line with a cell that
is not a number (or not whole in an integer column) as ``bad_value``, and every line of a
file that came without its header line as ``no_header``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractml.functions.joins import size_checked_broadcast, spread
from tractml.operators.profile import missing_counts
from tractml.operators.profile import preview as profile_preview
from tractml.schemas import INTEGER_FEATURES, LABEL, RAW_FEATURES
from tractml.session import Workspace
from tractml.sources.tables import read_table

# Columns a survey file may carry, in output order, with their types.
SURVEY_COLUMNS = ["tract_id", *RAW_FEATURES, LABEL]
EXPECTED_HEADER = [*RAW_FEATURES, LABEL]
_TYPES = {"tract_id": T.LongType(), **{c: T.IntegerType() for c in INTEGER_FEATURES}}

INGEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in SURVEY_COLUMNS]
)
QUARANTINE_SCHEMA = "file_name string, line_no int, reason string, line string"

# One field: optionally space-padded double-quoted text (quotes doubled inside) that
# ends at a comma or the end of the line, else anything up to the next comma. Each match
# starts at a comma (one is prepended to the line), so no match is empty and empty
# fields are never skipped.
FIELD_PATTERN = r',(\s*"(?:[^"]|"")*"\s*(?=,|$)|[^,]*)'
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
WHOLE_PATTERN = r"^[+-]?\d+$"
NULL_TOKENS = ("", "na", "null")

# Header tables larger than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Fields of a cleaned line, quotes kept (see :data:`FIELD_PATTERN`)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unclosed_quote(line: Column) -> Column:
    """True when the line holds an odd number of double quotes."""
    n_quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (n_quotes % 2) == 1


def _unquote(t: Column) -> Column:
    """Drop surrounding double quotes (undoubling inner ones) and trim again."""
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    body = F.regexp_replace(F.regexp_replace(t, '^"', ""), '"$', "")
    return F.trim(F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(t))


# Kinds of a cleaned cell.
MISSING, NOT_A_NUMBER_TOKEN, NUMBER, BAD = 0, 1, 2, 3


def cell_kind(c: Column) -> Column:
    """Kind of a cleaned cell (trimmed, unquoted): MISSING for a column the file lacks
    or an empty, NA or null cell (any case); NOT_A_NUMBER_TOKEN for NaN (any case);
    NUMBER for a number with a decimal point and optional exponent; else BAD."""
    low = F.lower(c)
    return (F.when(c.isNull() | low.isin(*NULL_TOKENS), MISSING)
            .when(low == "nan", NOT_A_NUMBER_TOKEN)
            .when(c.rlike(NUMBER_PATTERN), NUMBER)
            .otherwise(BAD))


def parse_stages(cols: dict[str, T.DataType]) -> list[dict[str, Column]]:
    """Projections that turn ``_cell_<c>`` columns into typed ``<c>`` values and a
    ``_bad`` flag. Each cell is classified once, then cast; doing it in stages keeps
    every generated projection small and evaluates each test once per cell.

    A double column takes numbers and NaN; an integer column takes whole numbers only
    (1.0 is 1) within its range, and NaN becomes null.
    """
    kinds = {f"_kind_{c}": cell_kind(F.col(f"_cell_{c}")) for c in cols}
    decimals = {
        f"_dec_{c}": F.when(F.col(f"_kind_{c}") == NUMBER,
                            F.col(f"_cell_{c}").try_cast("decimal(38,10)"))
        for c, t in cols.items() if isinstance(t, (T.IntegerType, T.LongType))
    }
    values, bads = {}, []
    for c, t in cols.items():
        k = F.col(f"_kind_{c}")
        if isinstance(t, (T.IntegerType, T.LongType)):
            d = F.col(f"_dec_{c}")
            target = "int" if isinstance(t, T.IntegerType) else "bigint"
            whole = F.when(d == F.floor(d), F.floor(d).try_cast(target))
            values[c] = whole.cast(t)
            bads.append((k == BAD) | ((k == NUMBER) & whole.isNull()))
        else:
            values[c] = (F.when(k == NUMBER, F.col(f"_cell_{c}").try_cast("double"))
                         .when(k == NOT_A_NUMBER_TOKEN, F.lit(float("nan"))))
            bads.append(k == BAD)
    any_bad = bads[0]
    for bad in bads[1:]:
        any_bad = any_bad | bad
    return [kinds, decimals, {**values, "_bad": any_bad}]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, names`` (header names, trimmed, as written),
    plus ``has_bom`` and ``crlf`` of the header line."""
    head = lines.filter(F.col("line_no") == 1)
    cleaned = clean_line(F.col("line"))
    return head.select(
        "file_name",
        F.transform(F.split(cleaned, ",", -1), lambda x: F.trim(x)).alias("names"),
        F.col("line").startswith("\ufeff").alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its parsed columns and a ``reason``:
    ``ok``, ``no_header``, ``field_count`` or ``bad_value``. Columns: file_name, line_no, line (raw),
    reason, then the typed survey columns."""
    headers = file_headers(lines).select(
        "file_name",
        F.size("names").alias("n_header"),
        *[F.array_position(F.transform("names", lambda x: F.lower(x)), c.lower())
          .cast("int").alias(f"_pos_{c}") for c in SURVEY_COLUMNS],
    )
    data = spread(lines.filter(F.col("line_no") > 1))
    data = data.withColumn("_clean", clean_line(F.col("line"))).filter(F.col("_clean") != "")
    joined = data.join(size_checked_broadcast(headers, MAX_BROADCAST_FILES), "file_name", "left")
    # Small projections instead of one large one: clean every field once, pick each
    # survey column's cell by header position, then classify and cast the cells.
    joined = joined.withColumn(
        "_cells", F.transform(split_fields(F.col("_clean")), lambda f: _unquote(F.trim(f))))
    field_count_bad = unclosed_quote(F.col("_clean")) | (F.size("_cells") != F.col("n_header"))
    picked = joined.select(
        "file_name", "line_no", "line", F.col("n_header").isNull().alias("_no_header"),
        field_count_bad.alias("_field_count_bad"),
        *[F.when(F.col(f"_pos_{c}") > 0,
                 F.try_element_at("_cells", F.greatest(F.col(f"_pos_{c}"), F.lit(1))))
          .alias(f"_cell_{c}") for c in SURVEY_COLUMNS],
    )
    kinds, decimals, values = parse_stages({c: _TYPES.get(c, T.DoubleType())
                                            for c in SURVEY_COLUMNS})
    keep = ["file_name", "line_no", "line", "_no_header", "_field_count_bad"]
    cells = [f"_cell_{c}" for c in SURVEY_COLUMNS]
    staged = picked.select(*keep, *cells, *[v.alias(k) for k, v in kinds.items()])
    staged = staged.select(*keep, *cells, *kinds, *[v.alias(k) for k, v in decimals.items()])
    staged = staged.select(*keep, *[v.alias(k) for k, v in values.items()])
    reason = (F.when(F.col("_no_header"), "no_header")
              .when(F.col("_field_count_bad"), "field_count")
              .when(F.col("_bad"), "bad_value").otherwise("ok"))
    return staged.select("file_name", "line_no", "line", reason.alias("reason"), *SURVEY_COLUMNS)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the good lines of :func:`parsed_lines` output."""
    return parsed.filter(F.col("reason") == "ok").select("file_name", "line_no", *SURVEY_COLUMNS)


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows (reason and raw line) of :func:`parsed_lines` output."""
    return parsed.filter(F.col("reason") != "ok").select("file_name", "line_no", "reason", "line")


def ingest(lines: DataFrame) -> DataFrame:
    """Typed rows of every good data line: ``file_name, line_no``, then the survey
    columns."""
    return good_rows(parsed_lines(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that were not ingested, with the reason and raw text."""
    return bad_rows(parsed_lines(lines))


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: column count, expected columns missing, unexpected columns, byte-order
    mark, CRLF endings, and whether the header is exactly the standard one."""
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    allowed_lower = F.array(*[F.lit(c.lower()) for c in [*EXPECTED_HEADER, "tract_id"]])
    h = file_headers(lines)
    lower_names = F.transform("names", lambda x: F.lower(x))
    missing = F.filter(expected, lambda e: ~F.array_contains(lower_names, F.lower(e)))
    extra = F.filter("names", lambda n: ~F.array_contains(allowed_lower, F.lower(n)))
    return h.select(
        "file_name",
        F.size("names").cast("int").alias("n_columns"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        "has_bom",
        "crlf",
        (F.col("names") == expected).alias("is_standard"),
    )


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per (file, header position): the type a header-plus-inference CSV read gives.

    Over the cells of lines whose field count matches the header (trimmed, quotes
    removed, empty cells ignored): ``int`` if all are whole numbers without a decimal
    point within 32 bits, ``bigint`` if such numbers need 64 bits, ``double`` if all
    are numbers or NaN, else ``string``; a column with no cells is ``string``.
    """
    heads = file_headers(lines).select(
        "file_name", F.posexplode("names").alias("position", "column_name"))
    n_header = file_headers(lines).select("file_name", F.size("names").alias("n_header"))
    data = spread(lines.filter(F.col("line_no") > 1))
    data = data.withColumn("_clean", clean_line(F.col("line"))).filter(F.col("_clean") != "").join(
        size_checked_broadcast(n_header, MAX_BROADCAST_FILES), "file_name")
    data = data.withColumn("_fields", split_fields(F.col("_clean")))
    good = data.filter(~unclosed_quote(F.col("_clean")) & (F.size("_fields") == F.col("n_header")))
    cells = good.select("file_name", F.posexplode("_fields").alias("position", "cell")) \
        .withColumn("cell", _unquote(F.trim("cell"))).filter(F.col("cell") != "")
    c = F.col("cell")
    whole = c.rlike(WHOLE_PATTERN)
    stats = cells.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(whole & c.try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(whole & c.try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(c.rlike(NUMBER_PATTERN) | (c == "NaN")).alias("all_double"),
    )
    kind = (F.when(F.col("n").isNull() | (F.col("n") == 0), "string")
            .when(F.col("all_int"), "int")
            .when(F.col("all_bigint"), "bigint")
            .when(F.col("all_double"), "double")
            .otherwise("string"))
    return heads.join(stats, ["file_name", "position"], "left").select(
        "file_name", F.col("position").cast("int"), "column_name", kind.alias("inferred_type"))


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` ingested rows by file and line: a repeatable preview."""
    return profile_preview(rows, ["file_name", "line_no"], n)


def file_quality(lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, empty lines, ingested lines and quarantined lines
    by reason, to rank feeds by quality. Two per-file aggregates (partial-aggregated, so
    a huge file is one partial row per task) joined on file name."""
    is_data = F.col("line_no") > 1
    sizes = lines.groupBy("file_name").agg(
        F.min(F.when(is_data, F.col("received_at"))).alias("received_at"),
        F.count_if(is_data).alias("n_data_lines"),
        F.count_if(is_data & (clean_line(F.col("line")) == "")).alias("n_empty"))
    counted = {"n_ingested": "ok", "n_no_header": "no_header", "n_field_count": "field_count",
               "n_bad_value": "bad_value"}
    reasons = parsed_lines(lines).groupBy("file_name").agg(
        *[F.count_if(F.col("reason") == reason).alias(c) for c, reason in counted.items()])
    return sizes.join(reasons, "file_name", "left").select(
        "file_name", "received_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_data_lines", "n_empty", *counted)])


def ingest_profile(rows: DataFrame) -> DataFrame:
    """Missing values per survey column of ingested rows, 15 rows."""
    return missing_counts(rows.select(*SURVEY_COLUMNS))


# ---- jobs over a tables folder ---------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_lines")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data lines, parsed once and written to the workspace by ``reason``.

    The part with reason ``ok`` is the table of typed rows, the others are the
    quarantine. Only quarantined lines keep their raw text.
    """
    ws = Workspace(spark, tables_dir, ["survey_lines"])
    parsed = parsed_lines(_lines(spark, tables_dir))
    if not ws.exists("survey_rows"):
        parsed.withColumn("line", F.when(F.col("reason") != "ok", F.col("line"))).write.mode(
            "overwrite").partitionBy("reason").parquet(ws.path("survey_rows"))
    return spark.read.schema(parsed.schema).parquet(ws.path("survey_rows"))


def ingest_survey_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every delivered survey file, parsed by its own header and written
    as a table."""
    return good_rows(_parsed(spark, tables_dir))


def quarantine_survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the survey files that could not be parsed, with the reason; written
    by the same parse as the typed rows."""
    return bad_rows(_parsed(spark, tables_dir))


def preview_survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five typed survey rows by file and line; prints the schema."""
    rows = ingest_survey_csv(spark, tables_dir)
    rows.printSchema()
    return preview(rows)


def validate_survey_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviations of each survey file's header from the standard survey columns."""
    return header_report(_lines(spark, tables_dir))


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of each survey file as a header-plus-inference CSV read gives."""
    return inferred_types(_lines(spark, tables_dir))


def survey_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per delivered survey file: ingested, quarantined by reason, empty."""
    return file_quality(_lines(spark, tables_dir))


def load_and_profile_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value profile of the ingested survey rows (quarantined lines excluded).
    Prints the schema and the first five rows."""
    preview_survey_rows(spark, tables_dir).show()
    return ingest_profile(ingest_survey_csv(spark, tables_dir))
