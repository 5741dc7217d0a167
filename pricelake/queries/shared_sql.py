"""DuckDB SQL fragments shared across queries. Most are common table expressions (CTEs)."""


def parse_price_sql(column: str) -> str:
    """Return SQL that parses a string column as an integer price, truncating any fraction."""
    return rf"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?\d+(\.\d*)? *')
            THEN try_cast(split_part(trim({column}), '.', 1) AS BIGINT)
        WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trunc(try_cast({column} AS DOUBLE)) AS BIGINT)
    END"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, ignoring any time zone offset."""
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({column}, ' *\d{{4}}-\d\d?-\d\d?({time_pattern}(Z|[+-]\d\d:\d\d)?)? *')
            THEN try_cast(regexp_extract({column}, '[\d-]+({time_pattern})?') AS TIMESTAMP)
    END"""


def _parse_ticks_sql(source_sql: str) -> str:
    numeric_price_sql = (
        r"""nullif(regexp_extract(doc, '"price"\s*:\s*(-?\d[\d.eE+-]*)', 1), '')"""
    )
    return rf"""
    SELECT * REPLACE ({parse_price_sql("price")} AS price, {parse_timestamp_sql("produced_at")} AS produced_at)
    FROM (
        SELECT *, doc IS NOT NULL AS well_formed, doc ->> 'symbol' AS symbol,
            coalesce({numeric_price_sql}, doc ->> 'price') AS price, doc ->> 'produced_at' AS produced_at
        FROM (
            SELECT *, if(json_valid(line) AND regexp_matches(line, '^\s*\{{'), line, NULL) AS doc
            FROM ({source_sql})
        )
    )"""


def _parse_notifications_sql(source_sql: str) -> str:
    return rf"""
    SELECT *, if(
        regexp_full_match(encoded_key, '([^%]|%[0-9A-Fa-f]{{2}})*'),
        try(url_decode(replace(encoded_key, '+', ' '))), NULL) AS object_key
    FROM (
        SELECT *, record ->> '$.s3.bucket.name' AS bucket_name,
            record ->> '$.s3.object.key' AS encoded_key
        FROM (
            SELECT *, unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
            FROM (
                SELECT *, if(json_type(doc, '$.Records') = 'ARRAY',
                    json_extract(doc, '$.Records[*]'), [NULL]) AS records
                FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM ({source_sql}))
                WHERE (doc ->> 'Event') IS DISTINCT FROM 's3:TestEvent'
            )
        )
    )"""


RUN_TIME_SQL = "TIMESTAMP '2025-04-01 00:00:00'"

STATUS = "if(ingested > 0 AND ingested = records_appended, 'success', 'success with warning')"

CLOSES = """closes AS (
    SELECT company, close_date, max(close_price) AS close_price
    FROM price_by_date WHERE company IS NOT NULL AND close_price > 0 GROUP BY ALL
), moves AS (
    SELECT *, lag(close_date) OVER series AS previous_date,
        lag(close_price) OVER series AS previous_price
    FROM closes WINDOW series AS (PARTITION BY company ORDER BY close_date)
), returns AS (
    SELECT *, close_price / previous_price - 1 AS daily_return,
        ln(close_price / previous_price) AS log_return
    FROM moves WHERE previous_price IS NOT NULL
)"""

CORRECTLY_PARTITIONED = (
    "well_filed AS (FROM stream_prices_history WHERE p_year = year(produced_at))"
)

IS_LATEST = (
    "row_number() OVER (PARTITION BY symbol ORDER BY produced_at DESC, price DESC) = 1"
)

LAST_OF_DAY = """last_of_day AS (
    SELECT symbol, produced_at::DATE AS price_day, last(price ORDER BY produced_at, price) AS price
    FROM stream_prices_history WHERE symbol IS NOT NULL GROUP BY ALL
)"""

RAW_TICKS = f"""typed AS (
    SELECT * REPLACE ({parse_price_sql("price")} AS price, {parse_timestamp_sql("produced_at")} AS produced_at)
    FROM raw_ticks
), ticks AS (FROM typed WHERE price IS NOT NULL AND produced_at IS NOT NULL)"""

VALID_BATCHES = """flawless AS (
    FROM typed WHERE batch_id NOT IN (
        SELECT batch_id FROM typed WHERE price IS NULL OR produced_at IS NULL)
)"""

_FILE_LINES = r"""
    FROM (SELECT * EXCLUDE (file_text), unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line
        FROM tick_files)
    WHERE regexp_matches(line, '\S')"""

FILE_TICKS = f"""typed AS ({_parse_ticks_sql(_FILE_LINES)}
), ticks AS (FROM typed WHERE price IS NOT NULL AND produced_at IS NOT NULL)"""

RECORD_TICKS = f"""typed AS (
    {_parse_ticks_sql("SELECT *, try(decode(payload)) AS line FROM stream_records")}
), ticks AS (FROM typed WHERE price IS NOT NULL AND produced_at IS NOT NULL)"""

RAW_CLOSES = f"""typed AS (
    SELECT * REPLACE ({parse_price_sql("close_price")} AS close_price),
        ({parse_timestamp_sql("price_date")})::DATE AS close_date
    FROM raw_daily_prices
), incoming AS (FROM typed WHERE close_price IS NOT NULL AND close_date IS NOT NULL)"""

FILE_CLOSES = rf"""grids AS (
    SELECT * EXCLUDE (file_text), [
        [nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN regexp_extract_all(file_text, '[^\r\n]+')] AS grid
    FROM daily_files
), texts AS (
    SELECT *, fields[list_position(header, 'company')] AS company,
        fields[list_position(header, 'date')] AS price_date,
        fields[list_position(header, 'close_price')] AS price
    FROM (SELECT * EXCLUDE (grid), grid[1] AS header, unnest(grid[2:]) AS fields FROM grids)
), typed AS (
    SELECT *, {parse_price_sql("price")} AS close_price, ({parse_timestamp_sql("price_date")})::DATE AS close_date
    FROM texts
), incoming AS (FROM typed WHERE close_price IS NOT NULL AND close_date IS NOT NULL)"""

# Correlated subquery: the outer query must alias the incoming table as i.
IS_NOT_STORED = """NOT EXISTS (
    FROM price_by_date s
    WHERE s.company IS NOT DISTINCT FROM i.company AND s.close_date = i.close_date)"""

NOTIFIED = f"announced AS ({_parse_notifications_sql('FROM file_notifications')})"

QUEUE_BODIES = """
    SELECT envelope_id, generate_subscripts(messages, 1)::INT AS message_no,
        unnest([message.body FOR message IN messages]) AS body
    FROM queue_envelopes"""

QUEUED = f"announced AS ({_parse_notifications_sql(QUEUE_BODIES)})"
