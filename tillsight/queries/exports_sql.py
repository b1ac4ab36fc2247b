"""DuckDB reference SQL for the export queries."""

from tillsight.functions.csv_text import HEADER, MISSING_TOKENS
from tillsight.queries.inputs_sql import HAS_CUSTOMER, SOURCE_COLUMNS, clean_lines_sql

RECORDS = f"""
files AS (
    SELECT file_id, file_name, received_at, try(decode(payload)) AS utf8,
           coalesce(
               regexp_replace(utf8, '^\\x{{FEFF}}', ''),
               array_to_string([
                   chr(('0x' || byte)::INT)
                   FOR byte IN regexp_extract_all(regexp_replace(hex(payload), '^EFBBBF', ''), '..')
               ], '')
           ) AS text
    FROM export_files
),
file_records AS (
    SELECT file_id, list_filter([
        regexp_replace(line, '\\r?\\n$', '')
        FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\\n])*\\n?')
    ], lambda line: line != '') AS records
    FROM files
),
split AS (
    SELECT file_id, place - 1 AS record_no, record, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM file_records
    )
),
statuses AS (
    SELECT files.file_id, file_name, received_at,
           if(utf8 IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
           CASE WHEN fields IS NULL THEN 'empty'
                WHEN fields = {list(HEADER)} THEN 'ok' ELSE 'bad_header' END AS status
    FROM files LEFT JOIN split ON files.file_id = split.file_id AND record_no = 0
),
records AS (
    SELECT *, CASE
        WHEN len(f) > 8 THEN 'extra_fields'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]{{1,18}}') THEN 'bad_quantity'
        WHEN NOT regexp_full_match(f[6], '-?[0-9]{{1,14}}(\\.[0-9]{{1,4}})?') THEN 'bad_price'
        ELSE 'accepted'
    END AS outcome
    FROM (
        SELECT *, [if(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS f
        FROM split JOIN statuses USING (file_id) WHERE status = 'ok' AND record_no > 0
    )
),
raw_lines AS (
    SELECT file_id, record_no, file_name, received_at, f[1] AS invoice_no, f[2] AS stock_code,
           f[3] AS description, try_cast(f[4] AS BIGINT) AS quantity, f[5] AS invoice_date,
           try_cast(f[6] AS DECIMAL(18, 4)) AS unit_price, f[7] AS customer_id, f[8] AS country
    FROM records WHERE outcome = 'accepted'
)"""

EXPORT_LINES = f"""{RECORDS},
latest AS (
    SELECT file_name, file_id, count(*) OVER (PARTITION BY file_name) AS n_deliveries
    FROM export_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(invoice_date, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(invoice_date, '\\d\\d?/\\d\\d?/\\d{{4}} \\d\\d?:\\d\\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    END AS invoice_ts
    FROM raw_lines SEMI JOIN latest USING (file_id)
),
purchases AS ({clean_lines_sql("dated")}),
lines AS (FROM purchases WHERE invoice_date IS NULL OR invoice_ts IS NOT NULL)"""

READ_CSV_EXPORTS = (
    f"WITH {RECORDS} SELECT * EXCLUDE (file_name, received_at) FROM raw_lines"
)

CLEAN_CSV_EXPORTS = f"""
WITH {EXPORT_LINES}
SELECT file_id, record_no, {SOURCE_COLUMNS}, line_total FROM lines"""

QUARANTINED_RECORDS = f"""
WITH {EXPORT_LINES},
faults AS (
    SELECT file_id, record_no, outcome AS reason FROM records WHERE outcome != 'accepted'
    UNION ALL
    SELECT file_id, 0, if(status = 'empty', 'empty_file', status) FROM statuses WHERE status != 'ok'
    UNION ALL
    SELECT file_id, record_no, 'bad_customer'
    FROM dated WHERE customer_id IS NOT NULL AND NOT {HAS_CUSTOMER}
    UNION ALL
    SELECT file_id, record_no, 'bad_date' FROM purchases ANTI JOIN lines USING (file_id, record_no)
)
SELECT file_id, file_name, record_no, reason, record
FROM faults JOIN latest USING (file_id) LEFT JOIN split USING (file_id, record_no)"""

CSV_FILE_REPORT = f"""
WITH {RECORDS}
SELECT file_id, s.file_name, s.encoding, s.status, count(outcome) AS n_records,
       count(*) FILTER (outcome = 'extra_fields') AS n_extra_fields,
       count(*) FILTER (outcome IN ('bad_quantity', 'bad_price')) AS n_bad_numbers,
       count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM statuses s LEFT JOIN records USING (file_id) GROUP BY ALL"""

UPSERT_CSV_EXPORTS = f"""
WITH {EXPORT_LINES}
SELECT latest.file_name, file_id, n_deliveries, count(line_total) AS n_lines,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM latest LEFT JOIN lines USING (file_id) GROUP BY ALL"""
