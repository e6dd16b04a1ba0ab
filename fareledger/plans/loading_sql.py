"""DuckDB equivalents of the ``loading`` queries. CSV lines are split with a regular expression."""

from fareledger.plans.lifecycle_sql import AGE_BAND_EXPR, PURCHASE_FACT_OF_SALES
from fareledger.plans.reports_sql import REPORT_COLUMNS

# Expected header line for each export.
HEADERS = """
VALUES
    ('sales',
     'VendaId,ClienteId,Localizador,DataCompra,MesAnoCompra,TipoCompra,Destino,StatusVenda'),
    ('customers', 'ClienteId,DataCadastro,MesAnoCadastro,Idade')
"""

SPLIT_LINES = f"""
SELECT *,
       trim(line_text, ' ') <> '' AND line_text <> header AS is_data,
       NOT regexp_full_match(line_text || ',', '(("[^"]*"|[^,"]*),)*') AS has_stray_quote,
       [nullif(trim(field, '"'), '')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM (
    SELECT 'sales' AS dataset, * FROM ticket_csv_lines
    UNION ALL
    SELECT 'customers', * FROM buyer_csv_lines
)
JOIN ({HEADERS}) headers(dataset, header) USING (dataset)
"""


def _parse_integer_sql(expr: str, type_name: str = "BIGINT") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {type_name}), NULL)"


def _parse_date_sql(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({matches_format} AND {expr} >= '0001', try_cast({expr} AS DATE), NULL)"


INGESTED_SALES_BY_FILE = f"""
SELECT file_name,
       {_parse_integer_sql("fields[1]")} AS sale_id, {_parse_integer_sql("fields[2]")} AS customer_id,
       fields[3] AS booking_ref, {_parse_date_sql("fields[4]")} AS purchase_date,
       fields[5] AS purchase_month, fields[6] AS purchase_type, fields[7] AS destination,
       fields[8] AS sale_status
FROM ({SPLIT_LINES})
WHERE dataset = 'sales' AND is_data
"""

INGESTED_SALES = f"SELECT * EXCLUDE file_name FROM ({INGESTED_SALES_BY_FILE})"

INGESTED_CUSTOMERS = f"""
SELECT {_parse_integer_sql("fields[1]")} AS customer_id, {_parse_date_sql("fields[2]")} AS signup_date,
       fields[3] AS signup_month, {_parse_integer_sql("fields[4]", "INT")} AS age
FROM ({SPLIT_LINES})
WHERE dataset = 'customers' AND is_data
"""

REPORT_FROM_CSV = f"""
WITH sales AS MATERIALIZED (
    SELECT * REPLACE (coalesce(destination, 'Não Informado') AS destination) FROM ({INGESTED_SALES})
)
SELECT {REPORT_COLUMNS}
FROM ({PURCHASE_FACT_OF_SALES})
LEFT JOIN (SELECT customer_id, {AGE_BAND_EXPR} AS age_band FROM ({INGESTED_CUSTOMERS}))
USING (customer_id)
WHERE year(purchase_date) >= 2024
"""

LANDING_MANIFEST = f"""
SELECT dataset, file_name, (sum(strlen(line_text)) + count(*))::BIGINT AS file_size,
       count(*) AS line_count, count(*) FILTER (is_data) AS row_count,
       first(line_text ORDER BY line_no) = header AS has_header
FROM ({SPLIT_LINES})
GROUP BY dataset, file_name, header
"""

INFERRED_COLUMN_TYPES = f"""
SELECT dataset, file_name, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count({_parse_integer_sql("text", "INT")}) THEN 'int'
           WHEN count({_parse_integer_sql("text")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double'
           WHEN count({_parse_date_sql("text")}) THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS value_count
FROM (
    SELECT dataset, file_name, unnest(string_split(header, ',')) AS column_name,
           unnest(if(is_data AND NOT has_stray_quote, fields, [])) AS text
    FROM ({SPLIT_LINES})
)
WHERE column_name IS NOT NULL
GROUP BY dataset, file_name, column_name
"""

FAULTY_LINES = f"""
SELECT dataset, file_name, line_no, line_text,
       CASE WHEN has_stray_quote THEN 'stray_quote'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN id IS NOT NULL AND {_parse_integer_sql("id")} IS NULL
              OR buyer IS NOT NULL AND {_parse_integer_sql("buyer")} IS NULL
              OR age IS NOT NULL AND {_parse_integer_sql("age", "INT")} IS NULL THEN 'bad_number'
            WHEN day IS NOT NULL AND {_parse_date_sql("day")} IS NULL THEN 'bad_date'
       END AS fault
FROM (
    SELECT *, dataset = 'sales' AS is_sale, if(is_sale, 8, 4) AS width, fields[1] AS id,
           if(is_sale, fields[2], NULL) AS buyer, if(is_sale, NULL, fields[4]) AS age,
           if(is_sale, fields[4], fields[2]) AS day
    FROM ({SPLIT_LINES})
)
WHERE is_data AND fault IS NOT NULL
"""
