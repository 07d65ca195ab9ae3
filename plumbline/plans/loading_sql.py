"""DuckDB reference queries for the loading jobs."""

from collections.abc import Sequence

from plumbline.housing import LABELLED_CSV_SCHEMA, NUMERIC_COLUMNS
from plumbline.plans.inputs_sql import (
    BLOCKS_CTE,
    build_cleaning_query,
    render_per_column,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _fields(table: str) -> str:
    """Build CTEs ending in ``fields``, which parses lines into ``texts`` and ``numbers`` arrays."""
    return f"""trimmed AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\\x{{FEFF}}', ''), '\\r$', '') AS body
    FROM {table}
),
fields AS (
    SELECT *,
        regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1) AS raw,
        regexp_full_match(body, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS unquoted,
        [if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN unquoted]
            AS texts,
        [if(regexp_full_match(f, '{_DECIMAL_PATTERN}'), try_cast(f AS DOUBLE), NULL) FOR f IN texts]
            AS parsed,
        [if(isfinite(x), x, NULL) FOR x IN parsed] AS numbers
    FROM trimmed
)"""


def build_csv_record_ctes(table: str, columns: Sequence[str]) -> str:
    """Build CTEs ending in ``records``, which parses CSV lines into ``columns``.

    The last column is a string and the rest are numeric.
    """
    numeric_exprs = ", ".join(
        f"numbers[{i}] AS {name}" for i, name in enumerate(columns[:-1], start=1)
    )
    return f"""{_fields(table)},
records AS (
    SELECT *, {numeric_exprs}, texts[{len(columns)}] AS {columns[-1]},
        regexp_full_match(body, '(?s) *|(longitude|"longitude")(,.*)?') AS skipped,
        well_quoted AND len(raw) <= {len(columns)} AS well_formed,
        NOT skipped AND well_formed
            AND list_count(texts[:{len(columns) - 1}]) = list_count(numbers[:{len(columns) - 1}])
            AS sound
    FROM fields
)"""


LABELLED_RECORDS_CTES = build_csv_record_ctes(
    "block_csv_lines", LABELLED_CSV_SCHEMA.names
)

LOAD_CSV = f"""WITH {LABELLED_RECORDS_CTES}
SELECT line_id, {", ".join(LABELLED_CSV_SCHEMA.names)}
FROM records WHERE sound AND median_house_value <= 500000"""

_ALL_CSV_LINES_SUBQUERY = """(SELECT 'labelled' AS source, * FROM block_csv_lines
    UNION ALL SELECT 'new', * FROM new_csv_lines)"""
_HEADER_LOOKUP_TEMPLATE = "[list_position(header, '{0}')]"

LOAD_CSV_BY_HEADER = f"""WITH {_fields(_ALL_CSV_LINES_SUBQUERY)},
named AS (
    SELECT *, first(if(well_quoted, unquoted, NULL))
        OVER (PARTITION BY source, file_name ORDER BY line_no, line_id) AS header
    FROM fields WHERE NOT regexp_full_match(body, ' *')
)
SELECT source, line_id, file_name, {render_per_column(f"numbers{_HEADER_LOOKUP_TEMPLATE} AS {{0}}", NUMERIC_COLUMNS)},
    texts{_HEADER_LOOKUP_TEMPLATE.format("ocean_proximity")} AS ocean_proximity
FROM named
WHERE well_quoted AND unquoted != header AND len(raw) <= len(header)
    AND list_has_any(header, {LABELLED_CSV_SCHEMA.names})
    AND list_count([{render_per_column(f"texts{_HEADER_LOOKUP_TEMPLATE}", NUMERIC_COLUMNS)}])
        = list_count([{render_per_column(f"numbers{_HEADER_LOOKUP_TEMPLATE}", NUMERIC_COLUMNS)}])"""

CSV_FILE_AUDIT = f"""WITH {LABELLED_RECORDS_CTES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (skipped) AS n_skipped,
    count(*) FILTER (NOT skipped AND NOT sound) AS n_rejected,
    count(*) FILTER (sound AND median_house_value IS NULL) AS n_unlabelled,
    count(*) FILTER (sound AND median_house_value > 500000) AS n_capped,
    count(*) FILTER (sound AND median_house_value <= 500000) AS n_kept
FROM records GROUP BY file_name"""

CSV_INFER_TYPES = f"""WITH {LABELLED_RECORDS_CTES}
SELECT file_name, {LABELLED_CSV_SCHEMA.names}[place] AS column_name,
    count(*) - count(texts[place]) AS n_missing,
    count(numbers[place]) AS n_numbers,
    count(texts[place]) - n_numbers AS n_text,
    if(n_text = 0, 'numeric', 'categorical') AS kind
FROM records, range(1, 11) AS places(place)
WHERE NOT skipped AND well_formed GROUP BY file_name, place"""

CAP_FILTER = f"WITH {BLOCKS_CTE} SELECT * FROM blocks"

MERGE_BLOCK_UPDATES = f"""WITH latest AS (
    FROM ({build_cleaning_query("block_updates")}) QUALIFY row_number() OVER (
        PARTITION BY block_id ORDER BY surveyed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS update_id, 'unchanged' AS origin
FROM ({build_cleaning_query("housing_blocks")}) ANTI JOIN latest USING (block_id)
UNION ALL BY NAME
SELECT * EXCLUDE (surveyed_at, received_at),
    if(block_id IN (SELECT block_id FROM housing_blocks), 'updated', 'inserted') AS origin
FROM latest"""
