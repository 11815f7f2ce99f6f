"""DuckDB SQL equivalents of the loading jobs."""

from pyspark.sql.types import StructField, StructType

from steadydose.plans.common_sql import count_if
from steadydose.plans.scoring_sql import patient_matrix_sql
from steadydose.schemas import (
    EVENT_SCHEMA,
    EVENTS,
    INCOME_BAND_SCHEMA,
    INCOME_BANDS,
    MATRIX_SCORES,
    PATIENT_COLUMNS,
    PATIENT_SCHEMA,
    PATIENTS,
)

_SOURCES = (
    ("patient_csv", PATIENTS, PATIENT_SCHEMA),
    ("activity_csv", EVENTS, EVENT_SCHEMA),
    ("income_csv", INCOME_BANDS, INCOME_BAND_SCHEMA),
)


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''))"""


def _headers_sql(source: str) -> str:
    header_line = r"regexp_replace(arg_min(line_text, line_no), '^\x{FEFF}', '')"
    return f"""(
    SELECT file_name, min(line_no) AS header_no, {_fields(header_line)} AS names
    FROM {source} GROUP BY file_name)"""


def _data_lines_sql(source: str) -> str:
    return f"""(
    SELECT *, {_fields("line_text")} AS fields, len(fields) > len(names) AS is_rejected
    FROM {source} JOIN {_headers_sql(source)} USING (file_name)
    WHERE line_no > header_no AND line_text <> '')"""


def _raw_field_sql(field: StructField) -> str:
    return f"fields[list_position(names, '{field.name}')]"


def _cast_field_sql(field: StructField) -> str:
    trimmed = f"trim({_raw_field_sql(field)}, ' ')"
    type_name = field.dataType.simpleString()
    if type_name == "string":
        return _raw_field_sql(field)
    if type_name == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('true', '1') THEN true
                        WHEN lower({trimmed}) IN ('false', '0') THEN false END"""
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+(\.0+)?')
                     THEN try_cast(split_part({trimmed}, '.', 1) AS {type_name}) END"""


def _ingest_sql(source: str, schema: StructType) -> str:
    columns = ",\n       ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in schema
    )
    return f"SELECT {columns}\nFROM {_data_lines_sql(source)} WHERE NOT is_rejected"


INGEST_PATIENTS = _ingest_sql("patient_csv", PATIENT_SCHEMA)
INGEST_ACTIVITY = _ingest_sql("activity_csv", EVENT_SCHEMA)
INGEST_INCOME_BANDS = _ingest_sql("income_csv", INCOME_BAND_SCHEMA)

CSV_TO_PATIENT_MATRIX = patient_matrix_sql(
    f"({INGEST_PATIENTS})", f"({INGEST_ACTIVITY})"
)

LOAD_ALL_SOURCES = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name,
       (SELECT count(DISTINCT file_name) FROM {source}) AS files,
       (SELECT count(*) FROM {_data_lines_sql(source)}) AS data_lines,
       (SELECT {count_if("is_rejected")} FROM {_data_lines_sql(source)}) AS rejected_lines,
       count(*) AS loaded_rows,
       {" + ".join(count_if(f"{name} IS NULL") for name in schema.names)} AS null_cells
FROM ({_ingest_sql(source, schema)})""" for source, table, schema in _SOURCES)


def _problems_sql(source: str, schema: StructType) -> str:
    malformed_lines_sql = f"""
SELECT '{source}' AS source, file_name, line_no, '' AS column_name,
       if(is_rejected, 'too_many_fields', 'too_few_fields') AS problem, line_text AS raw_value
FROM lines WHERE len(fields) <> len(names)"""
    invalid_values_sql = "".join(
        f"""
UNION ALL
SELECT '{source}', file_name, line_no, '{field.name}', 'bad_value', {_raw_field_sql(field)}
FROM lines WHERE NOT is_rejected AND {_raw_field_sql(field)} IS NOT NULL AND {_cast_field_sql(field)} IS NULL"""
        for field in schema
    )
    return f"(WITH lines AS MATERIALIZED {_data_lines_sql(source)} {malformed_lines_sql} {invalid_values_sql})"


CSV_PROBLEM_REPORT = "\nUNION ALL ".join(
    f"SELECT * FROM {_problems_sql(source, schema)}" for source, _, schema in _SOURCES
)

INFER_CSV_SCHEMA = "\nUNION ALL".join(rf"""
SELECT '{source}' AS source, file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+'))
             AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(value) AS null_fields,
       count(*) FILTER (WHERE regexp_full_match(value, '0\d+')) AS leading_zero_fields
FROM (
    SELECT file_name, column_no, column_name, line_no, trim(fields[column_no], ' ') AS value
    FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
          FROM {_headers_sql(source)})
    LEFT JOIN (SELECT * FROM {_data_lines_sql(source)} WHERE NOT is_rejected) USING (file_name))
GROUP BY file_name, column_no, column_name""" for source, _, _ in _SOURCES)


def _format_csv_field_sql(name: str) -> str:
    text = f"coalesce({name}::VARCHAR, '')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({text}, '[,"\r\n]'), {quoted}, {text})"""


EXPORT_MATRIX_CSV = f"""
SELECT concat_ws(',', {", ".join(map(_format_csv_field_sql, (*PATIENT_COLUMNS, *MATRIX_SCORES)))}) AS line_text
FROM prior_matrix"""
