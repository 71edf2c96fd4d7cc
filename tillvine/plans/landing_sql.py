"""SQL equivalents of the queries in :mod:`tillvine.plans.landing`."""

from tillvine.plans.shared_sql import (
    RETAIL_LIST,
    SALES_CTES,
    VERSIONS_CTE,
    parse_decimal,
    fill_null_customers,
    parse_invoice_time,
    select_sales,
)
from tillvine.sources.datasets import MEASUREMENTS, RETAIL_COLUMNS


def _csv_ctes(folder: str, separator: str = ",") -> str:
    """Build the ``parsed``, ``headers`` and ``records`` CTEs, splitting lines into ``fields``."""
    field_pattern = f'("(?:[^"]|"")*"|[^{separator}]*){separator}'
    return f"""
        parsed AS (
            SELECT *, [
                CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || '{separator}', '{field_pattern}', 1)] AS fields
            FROM landing_lines
            WHERE file_path LIKE '{folder}/%.csv' AND NOT regexp_full_match(line_text, ' *')),
        headers AS (SELECT * FROM parsed WHERE line_no = 1),
        records AS (SELECT * FROM parsed WHERE line_no > 1)"""


def _alias_fields(names: list[str]) -> str:
    return ", ".join(
        f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(names, 1)
    )


_DELIVERED_CTES = f"""
    {_csv_ctes("retail")},
    delivered_lines AS (SELECT file_path, {_alias_fields(list(RETAIL_COLUMNS))} FROM records),
    delivered AS ({fill_null_customers(f"({select_sales('delivered_lines')})")})"""

_WINE_CELLS_CTES = f"""
    {_csv_ctes("wine", ";")},
    named AS (
        SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS source_name
        FROM headers),
    cells AS (
        SELECT named.*, line_no, fields[position] AS cell,
               line_no IS NOT NULL AND coalesce(cell, '') IN ('', 'NA', 'NaN') AS missing,
               line_no IS NOT NULL AND NOT missing AND {parse_decimal("cell")} IS NULL AS invalid
        FROM named LEFT JOIN records USING (file_path))"""

FILE_LISTING = """
    WITH files AS (
        SELECT string_split(file_path, '/') AS names, sum(strlen(line_text) + 1) AS size
        FROM landing_lines GROUP BY file_path)
    SELECT array_to_string(names[1:level], '/') AS entry_path, names[level] AS entry_name,
           level < len(names) AS is_folder, count(*) AS file_count, sum(size)::bigint AS size_bytes
    FROM (SELECT *, generate_subscripts(names, 1) AS level FROM files) GROUP BY ALL"""

IMAGE_LISTS = f"""
    WITH {_csv_ctes("fashion")} SELECT file_path, {_alias_fields(["filename", "link"])} FROM records"""

RETAIL_WITHOUT_HEADER = f"""
    WITH {_csv_ctes("retail")} SELECT {_alias_fields([f"_c{index}" for index in range(8)])} FROM parsed"""

DELIVERED_LINES = f"WITH {_DELIVERED_CTES} SELECT * FROM delivered_lines"

REJECTED_LINES = f"""
    WITH {_csv_ctes("retail")}
    SELECT file_path, r.line_no, r.line_text,
           CASE WHEN r.line_text = h.line_text THEN 'repeated_header'
                WHEN len(r.fields) <> 8 THEN 'field_count'
                WHEN {parse_decimal("r.fields[4]")} IS NULL THEN 'bad_quantity'
                WHEN {parse_decimal("r.fields[6]")} IS NULL THEN 'bad_price'
                WHEN {parse_invoice_time("r.fields[5]")} IS NULL THEN 'bad_date' END AS reason
    FROM records r JOIN headers h USING (file_path) WHERE reason IS NOT NULL"""

DELIVERED_SALES = (
    f"WITH {_DELIVERED_CTES} SELECT {RETAIL_LIST}, total, sale_date FROM delivered"
)

LOADED_FILES = f"""
    WITH {_DELIVERED_CTES}
    SELECT file_path, coalesce(records, 0) AS record_count, coalesce(loaded, 0) AS loaded_count,
           total_sum
    FROM headers
    LEFT JOIN (SELECT file_path, count(*) AS records FROM records GROUP BY ALL) USING (file_path)
    LEFT JOIN (SELECT file_path, count(*) AS loaded, sum(total) AS total_sum
               FROM delivered GROUP BY ALL) USING (file_path)"""

BACKFILLED_MONTHS = f"""
    WITH {SALES_CTES}, {_DELIVERED_CTES},
    late AS (SELECT date_trunc('month', sale_date)::date AS sale_month, total FROM delivered)
    SELECT sale_month, count(*) AS line_count, sum(total) AS total_sum, bool_or(is_late) AS rebuilt
    FROM (SELECT *, true AS is_late FROM late WHERE sale_month = (SELECT max(sale_month) FROM late)
          UNION ALL
          SELECT date_trunc('month', sale_date)::date, total, false FROM sales)
    GROUP BY sale_month"""

MERGED_CUSTOMER_TOTALS = f"""
    WITH {SALES_CTES}, {_DELIVERED_CTES}
    SELECT customer_id, count(*) AS line_count, sum(total) AS total_sum,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT customer_id, total, false AS is_new FROM clean
          UNION ALL
          SELECT customer_id, total, true FROM delivered)
    GROUP BY customer_id"""

_NUMERIC_COLUMNS_BY_NAME = ", ".join(
    f"""{parse_decimal(f"fields[list_position(names, '{name}')]")} AS {name}"""
    for name in (*MEASUREMENTS, "quality")
)

INGESTED_WINES = f"""
    WITH {_csv_ctes("wine", ";")},
    layouts AS (
        SELECT file_path, [lower(replace(f, ' ', '_')) FOR f IN fields] AS names FROM headers),
    numbers AS (
        SELECT {_NUMERIC_COLUMNS_BY_NAME}, (file_path LIKE 'wine/red/%')::int AS is_red
        FROM records JOIN layouts USING (file_path)
        WHERE file_path LIKE 'wine/red/%' OR file_path LIKE 'wine/white/%')
    SELECT *, coalesce(quality >= 7, false)::int AS label
    FROM (SELECT * REPLACE (
              CASE WHEN quality = floor(quality) THEN try_cast(quality AS int) END AS quality)
          FROM numbers)"""

INFERRED_TYPES = f"""
    WITH {_WINE_CELLS_CTES}
    SELECT file_path, position::int AS position, source_name,
           replace(source_name, ' ', '_') AS column_name,
           CASE WHEN count(line_no) = 0 OR bool_or(invalid) THEN 'string'
                WHEN bool_and(regexp_full_match(coalesce(cell, ''), ' *[+-]?[0-9]+ *'))
                    THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           count(*) FILTER (missing) AS missing_count
    FROM cells GROUP BY file_path, position, source_name"""

SIGNATURE_CHECK = f"""
    WITH {_WINE_CELLS_CTES}, {VERSIONS_CTE},
    inputs AS (
        SELECT input_names FROM saved_models JOIN staged USING (run_id) WHERE stage = 'production'),
    wanted AS (
        SELECT file_path, unnest((SELECT input_names FROM inputs)) AS input_name, record_count
        FROM (SELECT file_path, count(*) - 1 AS record_count FROM parsed GROUP BY file_path)),
    offered AS (
        SELECT file_path, lower(replace(source_name, ' ', '_')) AS input_name,
               count(*) FILTER (missing) AS gaps, count(*) FILTER (invalid) AS faults
        FROM cells GROUP BY ALL)
    SELECT file_path, input_name, gaps IS NOT NULL AS present, record_count,
           coalesce(gaps, record_count) AS missing_count, coalesce(faults, 0) AS invalid_count,
           present AND invalid_count = 0 AS passed
    FROM wanted LEFT JOIN offered USING (file_path, input_name) WHERE input_name <> 'is_red'"""
