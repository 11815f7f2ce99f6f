"""Read CSV files whose schemas differ from file to file.

Spark's CSV reader maps fields by position and applies one header to all files. Source files reorder,
add and omit columns, and every line must be accounted for, so files are read as numbered lines and
each record is mapped to columns using its own file's header.

Fields are comma-delimited. A double-quoted field may contain commas, doubled quotes and line breaks,
which are normalized to line feeds. Backslash is not an escape character. An empty field, quoted or
not, is null.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from steadydose.functions.parsing import DECIMAL_PATTERN, parse_boolean, parse_integer
from steadydose.operators.joins import lookup_join, skew_join
from steadydose.operators.ordering import with_row_numbers, with_nearest_non_null
from steadydose.sources.scratch import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
# Matches zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern as ``file_name``, ``line_no`` and ``line_text``.

    A path ending in ``.parquet`` is read as a table that already has this schema.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(
            "file_name string, line_no bigint, line_text string"
        ).parquet(path)

    folder, _, name = path.rpartition("/")
    is_glob = any(wildcard in name for wildcard in "*?[{")
    text_df = (
        spark.read.text(folder, pathGlobFilter=name)
        if is_glob
        else spark.read.text(path)
    )
    if not text_df.inputFiles():
        # Fail on missing input so that a table is not overwritten with an empty result.
        raise FileNotFoundError(f"There are no files at {path}")

    # Large files are split into blocks. A line number is the position within the block plus the
    # line counts of the file's preceding blocks.
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.withColumn("shift", last_line_no - col("last_serial"))
    return lookup_join(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Empty fields are returned as empty strings, not nulls."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping the first line number.

    Only a line with an odd number of quotes can open or close a multiline record. A quote that is
    inside an unquoted field or is never closed does not open one. Avoids shuffling an entire file
    into a single task.
    """
    line_text = col("line_text")
    order_by = ["line_no"]
    odd_quotes_df = lines_df.filter(_has_odd_quotes()).select(
        "file_name",
        "line_no",
        line_text.rlike(_UNCLOSED_QUOTE_PATTERN).alias("can_open"),
    )
    odd_quotes_df = with_row_numbers(odd_quotes_df, ["file_name"], order_by)
    odd_quotes_df = with_nearest_non_null(
        odd_quotes_df, "file_name", order_by, col("line_no"), "next_odd", after=True
    )
    # After a line that cannot open a record, candidate lines alternate between opening and closing.
    row_no = col("group_row_no")
    odd_quotes_df = with_nearest_non_null(
        odd_quotes_df,
        "file_name",
        order_by,
        when(~col("can_open"), row_no),
        "closed_at",
    )
    is_odd_offset = (row_no - zeroifnull("closed_at")) % 2 == 1
    opens_record = (col("can_open") & is_odd_offset & isnotnull("next_odd")).alias(
        "opens"
    )
    flagged_df = lines_df.join(
        odd_quotes_df.select("file_name", "line_no", opens_record),
        ["file_name", "line_no"],
        "left",
    )

    boundary = when(isnotnull("opens"), struct("opens", "line_no"))
    flagged_df = with_nearest_non_null(
        flagged_df, "file_name", order_by, boundary, "before"
    )
    start_line_no = when(col("before.opens"), col("before.line_no"))
    flagged_df = flagged_df.withColumn(
        "start", start_line_no.when(col("opens"), col("line_no"))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_groups = flagged_df.dropna(subset="start").groupBy("file_name", "start")
    single_line_df = flagged_df.filter(isnull("start")).select(
        "file_name", "line_no", "line_text"
    )
    return single_line_df.union(multiline_groups.agg(array_join(sorted_lines, "\n")))


class CsvFiles:
    """A set of CSV files represented as numbered lines. Each file's first line is its header."""

    def __init__(self, lines_df: DataFrame):
        self.lines = lines_df

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with the header's line number (``header_no``) and column ``names``.

        The result is materialized so that its actual size determines whether it is broadcast.
        """
        # Headers are almost always on line 1, so this filter lets the scan skip most of the data.
        candidates_df = self.lines.filter(col("line_no") <= self._overview.last_header)
        header_text = regexp_replace(
            min_by("line_text", "line_no"), rf"\A{BYTE_ORDER_MARK}", ""
        )
        headers_df = candidates_df.groupBy("file_name").agg(
            F.min("line_no").alias("header_no"),
            split_fields(header_text).alias("names"),
        )
        return materialize(headers_df)

    @cached_property
    def records(self) -> DataFrame:
        """The input lines, with each multiline record merged into one row."""
        return (
            materialize(merge_multiline_records(self.lines))
            if self._overview.runs_on
            else self.lines
        )

    @cached_property
    def _overview(self) -> Row:
        non_empty_line_no = when(col("line_text") != "", col("line_no"))
        file_stats_df = self.lines.groupBy("file_name").agg(
            F.min("line_no").alias("start"),
            F.min(non_empty_line_no).alias("first_filled"),
            count(non_empty_line_no).alias("filled"),
            bool_or(_has_odd_quotes()).alias("odd"),
        )
        non_empty_header_count = count_if(col("start") == col("first_filled"))
        return file_stats_df.agg(
            count("*").alias("files"),
            (zeroifnull(F.sum("filled")) - non_empty_header_count).alias("data_lines"),
            F.max("start").alias("last_header"),
            F.max("odd").alias("runs_on"),
        ).first()

    def counts(self) -> tuple[int, int]:
        """Return the file count and the non-empty record count, excluding headers."""
        stats = self._overview
        return stats.files, (
            self.data_lines().count() if stats.runs_on else stats.data_lines
        )

    def data_lines(self, *header_cols: Column) -> DataFrame:
        """Return the non-empty data records with their ``fields`` and their header's ``width``."""
        # Split before the join so that Spark does not re-evaluate it in every downstream filter.
        split_df = self.records.withColumn("fields", split_fields(col("line_text")))
        return self._below_headers(split_df, *header_cols)

    def bound(
        self, column_names: Sequence[str], header_names: Column | str = "names"
    ) -> DataFrame:
        """Return the data records with a ``raw`` array of the string values for ``column_names``."""
        positions = [
            array_position(header_names, name).cast("int") - 1 for name in column_names
        ]
        raw_values = [_field_at(col("places")[i]) for i in range(len(column_names))]
        return self.data_lines(array(*positions).alias("places")).withColumn(
            "raw", array(*raw_values)
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Cast records to ``schema``. Unknown columns are dropped; missing or invalid values are null."""
        valid_df = self.bound(schema.names).filter(~has_extra_fields())
        return valid_df.select(
            *(cast_field(i, f.dataType).alias(f.name) for i, f in enumerate(schema))
        )

    def rejected_lines(self) -> DataFrame:
        """Return records with more fields than their header, which cannot be mapped to columns."""
        line = col("line_text")
        # Prefilter by comma count, which is much cheaper than splitting and rules out most lines.
        candidates_df = self._below_headers(self.records).filter(
            _count_occurrences(",") >= col("width")
        )
        rejected_df = candidates_df.withColumn("fields", split_fields(line)).filter(
            has_extra_fields()
        )
        return rejected_df.select("file_name", "line_no", "line_text")

    def problems(self, schema: StructType) -> DataFrame:
        """Return one row per rejected or null-padded record, and per value that fails to cast."""

        def problem_when(
            condition: Column, column_name: str, problem_type: str, raw_value: Column
        ) -> Column:
            details = struct(
                lit(column_name).alias("column_name"),
                lit(problem_type).alias("problem"),
                raw_value.alias("raw_value"),
            )
            return when(condition, details)

        def check_cast(position: int) -> Column:
            raw_value = col("raw")[position]
            field = schema[position]
            cast_failed = (
                raw_value.isNotNull()
                & cast_field(position, field.dataType).isNull()
                & ~has_extra_fields()
            )
            return problem_when(cast_failed, field.name, "bad_value", raw_value)

        checks = array(
            problem_when(has_extra_fields(), "", "too_many_fields", col("line_text")),
            problem_when(
                size("fields") < col("width"), "", "too_few_fields", col("line_text")
            ),
            *(
                check_cast(i)
                for i, field in enumerate(schema)
                if field.dataType != StringType()
            ),
        )
        records_df = self.bound(schema.names)
        return records_df.select("file_name", "line_no", inline(array_compact(checks)))

    def values(self) -> DataFrame:
        """Return one row per record and header ``position``, with the trimmed ``value`` or null."""
        valid_df = self.data_lines().filter(~has_extra_fields())
        position = explode(sequence(lit(0), col("width") - 1)).alias("position")
        return valid_df.select("file_name", "fields", position).select(
            "file_name", "position", trim(_field_at(col("position"))).alias("value")
        )

    def inferred_columns(self) -> DataFrame:
        """Return the inferred type, null count and leading-zero count per file and column."""
        value = col("value")
        integer_value = when(value.rlike(r"\A[+-]?\d+\z"), value.try_cast("bigint"))
        inferred_type = (
            when(count(value) == 0, "string")
            .when(count(integer_value) == count(value), "bigint")
            .when(bool_and(value.rlike(DECIMAL_PATTERN)), "double")
            .when(bool_and(lower(value).isin("true", "false")), "boolean")
        )
        profiles_df = (
            self.values()
            .groupBy("file_name", "position")
            .agg(
                inferred_type.alias("implied"),
                count_if(value.isNull()).alias("null_fields"),
                count_if(value.rlike(r"\A0\d+\z")).alias("leading_zero_fields"),
            )
        )
        columns_df = self.headers.select(
            "file_name", posexplode("names").alias("position", "name")
        )
        return columns_df.join(profiles_df, ["file_name", "position"], "left").select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            nullif(col("name"), lit("")).alias("column_name"),
            coalesce("implied", lit("string")).alias("inferred_type"),
            zeroifnull("null_fields").alias("null_fields"),
            zeroifnull("leading_zero_fields").alias("leading_zero_fields"),
        )

    def _below_headers(self, lines_df: DataFrame, *header_cols: Column) -> DataFrame:
        headers_df = self.headers.select(
            "file_name", "header_no", size("names").alias("width"), *header_cols
        )
        joined_df = skew_join(
            lines_df.filter(col("line_text") != ""), headers_df, "file_name", "inner"
        )
        return joined_df.filter(col("line_no") > col("header_no"))


def _field_at(position: Column) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    return nullif(get("fields", position), lit(""))


def has_extra_fields() -> Column:
    """Return whether a record has more fields than its header."""
    return size("fields") > col("width")


def cast_field(position: int, data_type: DataType) -> Column:
    """Cast ``raw[position]`` to ``data_type``, returning null if the value is invalid."""
    raw_value = col("raw")[position]
    if isinstance(data_type, IntegralType):
        return parse_integer(raw_value, data_type)
    if isinstance(data_type, BooleanType):
        return parse_boolean(raw_value)
    return raw_value.try_cast(data_type)


def _count_occurrences(character: str) -> Column:
    return octet_length("line_text") - octet_length(
        replace("line_text", lit(character))
    )


def _has_odd_quotes() -> Column:
    return _count_occurrences('"') % 2 == 1
