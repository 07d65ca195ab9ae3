"""DuckDB reference query for the final output of the streaming ingestion job."""

from plumbline.housing import LABELLED_CSV_SCHEMA
from plumbline.plans.loading_sql import LABELLED_RECORDS_CTES

STREAM_LOAD_CSV = f"""WITH {LABELLED_RECORDS_CTES}
SELECT line_id, file_name, {", ".join(LABELLED_CSV_SCHEMA.names)}
FROM records WHERE sound AND median_house_value <= 500000"""
