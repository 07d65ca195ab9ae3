"""Parse CSV files with different column layouts using each file's header."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, explode, lit, min_by, struct, to_json
from pyspark.sql.types import StructType

from plumbline.functions import csv_fields, sql
from plumbline.functions.columns import with_expressions
from plumbline.operators.lookup import join_lookup
from plumbline.session import checkpoint
from plumbline.sources import csv_files

MAX_EXTRA_COLUMNS = 1000

_IS_BLANK = "trim(_record) = ''"


def parse_by_header(
    lines_df: DataFrame,
    schema: StructType,
    file_key_cols: Sequence[str] = ("file_name",),
    max_extra_columns: int = MAX_EXTRA_COLUMNS,
) -> tuple[DataFrame, list[str]]:
    """Parse lines like `csv_files.parse_lines`, but resolve columns by header name.

    The first non-blank line of each file is its header, and repeats of that line are skipped.
    Duplicate column names resolve to the first occurrence, and missing columns are null. An
    entire file is rejected if its header has malformed quotes or no column from ``schema``.

    Extra columns not in ``schema`` are inferred as numeric if all their values in accepted lines
    are numeric, and as strings otherwise. Name collisions are detected case-insensitively and
    resolved by appending underscores.

    Returns the parsed DataFrame and the names of the extra columns.
    """
    file_key = to_json(struct(*file_key_cols))
    records_df = csv_files.with_fields(lines_df.withColumn("_file", file_key))
    headers_df = _parse_headers(records_df, schema.names)
    extra_cols = _collect_extra_column_names(
        headers_df, schema.names, max_extra_columns
    )
    index_cols = {
        name: f"_place_{i}" for i, name in enumerate([*schema.names, *extra_cols])
    }
    layouts_df = headers_df.selectExpr(
        "_file",
        "_is_usable",
        "array_size(_fields) AS _width",
        "xxhash64(_fields) AS _header",
        *(
            f"int(array_position(names, {sql.literal(name)})) - 1 AS {alias}"
            for name, alias in index_cols.items()
        ),
    )
    field_exprs = {
        name: f"get(_fields, {index_col})" for name, index_col in index_cols.items()
    }
    extra_aliases = _resolve_name_collisions(
        extra_cols, [*records_df.columns, *layouts_df.columns, *schema.names]
    )
    joined_df = join_lookup(records_df, layouts_df, "_file")
    parsed_df = csv_files.judge_fields(
        with_expressions(
            joined_df,
            {
                alias: field_exprs[name]
                for name, alias in zip(extra_cols, extra_aliases)
            },
        ),
        schema,
        [field_exprs[name] for name in schema.names],
        width="_width",
        flaws={
            "bad quotes in header": "_width IS NULL",
            "no known column": "NOT _is_usable",
        },
        is_skipped=f"{_IS_BLANK} OR _is_usable AND xxhash64(_fields) = _header",
    )
    return (
        _with_inferred_types(parsed_df.drop(*layouts_df.columns), extra_aliases),
        extra_aliases,
    )


def _parse_headers(records_df: DataFrame, schema_cols: Sequence[str]) -> DataFrame:
    """Return each file's header ``_fields``, unescaped ``names`` and ``_is_usable`` flag."""
    non_blank_df = records_df.where(f"NOT {_IS_BLANK}")
    first_lines_df = non_blank_df.groupBy("_file").agg(F.min("line_no").alias("_first"))
    return checkpoint(
        join_lookup(non_blank_df, first_lines_df, "_file")
        .where("line_no = _first")
        .groupBy("_file")
        .agg(min_by("_fields", "line_id").alias("_fields"))
        .withColumn(
            "names", F.expr("""transform(_fields, name -> replace(name, '""', '"'))""")
        )
        .withColumn(
            "_is_usable",
            F.expr(f"arrays_overlap(names, {sql.array_literal(schema_cols)}) IS TRUE"),
        )
    )


def _collect_extra_column_names(
    headers_df: DataFrame, schema_cols: Sequence[str], limit: int
) -> list[str]:
    names_df = headers_df.where("_is_usable").select(
        explode(array_except("names", lit(schema_cols)))
    )
    extra_cols = sorted(
        name for (name,) in names_df.distinct().limit(limit + 1).collect()
    )
    if len(extra_cols) > limit:
        raise ValueError(f"the headers name more than {limit} further columns")
    return extra_cols


def _resolve_name_collisions(
    names: Sequence[str], reserved: Collection[str]
) -> list[str]:
    used_names = {"", "outcome", "reason", *map(str.lower, reserved)}
    resolved_names = []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        resolved_names.append(name)
    return resolved_names


def _with_inferred_types(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return parsed_df
    numeric_exprs = {
        c: csv_fields.number_value(sql.quote_identifier(c)) for c in columns
    }
    check_exprs = (
        f"bool_or({csv_fields.is_bad_number(expr)})" for expr in numeric_exprs.values()
    )
    has_text = parsed_df.where("outcome = 'kept'").selectExpr(*check_exprs).first()
    text_exprs = {
        c: csv_fields.text_value(sql.quote_identifier(c))
        for c, is_text in zip(columns, has_text)
        if is_text
    }
    return with_expressions(parsed_df, numeric_exprs | text_exprs)
