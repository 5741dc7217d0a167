"""Queries that load, validate and correct daily closing prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics.revisions import price_revisions
from pricelake.operators.cleaning import clean_closes, rescue_closes
from pricelake.operators.keys import compare_with_stored
from pricelake.plans import announced_loads, corrections, daily_load
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import Sandbox
from pricelake.schemas import DAILY_KEY
from pricelake.sources.objects import make_table_store
from pricelake.streaming.loads import stream_daily_files

CLOSES_GAINED_FROM_FILES_SQL = f"""
WITH {sql.FILE_CLOSES}
SELECT company, close_date, close_price, year(close_date)::INT AS p_year
FROM incoming i WHERE {sql.IS_NOT_STORED}
QUALIFY rank() OVER (PARTITION BY company, close_date ORDER BY modified_at, file_id) = 1
"""


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into the daily table, restarting once, and return the appended rows."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, views=True)
    daily_table = sandbox.with_daily(data.daily)
    start_version = daily_table.version()
    order = daily_load.BY_FILE_NAME
    sandbox.replay_files(
        data.table("daily_files"),
        "csv",
        lambda input_dir: stream_daily_files(
            input_dir, daily_table, sandbox.schedule, order=order
        ),
    )
    return daily_table.added_since(start_version)


DAILY_TABLE_AFTER_LOAD_SQL = (
    f"FROM price_by_date UNION ALL FROM ({CLOSES_GAINED_FROM_FILES_SQL})"
)


def load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged CSV files, appending only new keys, and return the daily table's SQL view."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, views=True)
    daily_table = sandbox.with_daily(data.daily)
    staging_dir = sandbox.stage(data.table("daily_files"), "csv")
    daily_load.load_daily_files([staging_dir], daily_table, daily_load.BY_FILE_NAME)
    return spark.table(daily_table.view)


NOTIFICATION_STATUSES_SQL = f"""
WITH {sql.FILE_CLOSES}, {sql.NOTIFIED},
named AS (
    SELECT notification_id, received_at, file_id, min(record_no) AS record_no
    FROM announced LEFT JOIN daily_files USING (bucket_name, object_key) GROUP BY ALL
), failed AS (SELECT notification_id FROM named WHERE file_id IS NULL),
granted AS (FROM named ANTI JOIN failed USING (notification_id)),
appended AS (
    SELECT notification_id FROM granted JOIN incoming i USING (file_id) WHERE {sql.IS_NOT_STORED}
    QUALIFY 1 = rank() OVER (
        PARTITION BY company, close_date ORDER BY received_at, notification_id, record_no, file_id)
), counts AS (
    SELECT notification_id,
        (SELECT count(*) FROM granted g JOIN typed USING (file_id)
            WHERE g.notification_id = n.notification_id) AS ingested,
        (SELECT count(*) FROM appended a
            WHERE a.notification_id = n.notification_id) AS records_appended
    FROM file_notifications n
)
SELECT *, CASE WHEN notification_id IN (FROM failed) THEN 'failed'
    WHEN notification_id NOT IN (SELECT notification_id FROM named) THEN 'no_messages'
    ELSE {sql.STATUS} END AS status
FROM counts
"""


def load_daily_from_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files referenced by each notification and return its load status."""
    data = Dataset(spark, data_dir)
    return announced_loads.load_daily_from_notifications(
        data.table("file_notifications"),
        make_table_store(data.table("daily_files")),
        Sandbox(spark).with_daily(data.daily),
    )


DAILY_BATCH_COUNTS_SQL = f"""
WITH {sql.RAW_CLOSES},
appended AS (
    SELECT batch_id, line_no, true AS is_new FROM incoming i WHERE {sql.IS_NOT_STORED}
    QUALIFY rank() OVER (PARTITION BY company, close_date ORDER BY received_at, batch_id) = 1
), counts AS (
    SELECT batch_id, count(*) AS ingested, count(*) FILTER (close_price IS NULL) AS bad_price,
        count(close_price) FILTER (close_date IS NULL) AS bad_time,
        count(close_price) FILTER (close_date IS NOT NULL AND is_new IS NULL) AS already_present,
        count(is_new) AS records_appended
    FROM typed LEFT JOIN appended USING (batch_id, line_no) GROUP BY ALL
)
SELECT *, {sql.STATUS} AS status FROM counts
"""


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested, rejected, existing and new rows in each raw batch."""
    data = Dataset(spark, data_dir)
    return daily_load.preview_batches(data.table("raw_daily_prices"), data.daily)


STRICT_DAILY_VERDICTS_SQL = rf"""
WITH {sql.RAW_CLOSES},
batches AS (
    SELECT batch_id, count(*) AS ingested, min(line_no) FILTER (
        close_date IS NULL OR NOT regexp_full_match(r.price_date, '[\d-]+')
        OR r.close_price IS NOT NULL AND t.close_price IS NULL) AS first_bad_line
    FROM typed t JOIN raw_daily_prices r USING (batch_id, line_no) GROUP BY ALL
), appended AS (
    SELECT batch_id, line_no FROM typed i JOIN batches USING (batch_id)
    WHERE first_bad_line IS NULL AND {sql.IS_NOT_STORED}
    QUALIFY rank() OVER (PARTITION BY company, close_date ORDER BY received_at, batch_id) = 1
)
SELECT batch_id, ingested, first_bad_line, count(line_no) AS records_appended,
    if(first_bad_line IS NULL, 'loaded', 'failed') AS status
FROM batches LEFT JOIN appended USING (batch_id) GROUP BY ALL
"""


def load_daily_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw batches, rejecting any with an unparseable value, and return each batch's status."""
    data = Dataset(spark, data_dir)
    daily_table = Sandbox(spark).with_daily(data.daily)
    return daily_load.load_daily_strict(data.table("raw_daily_prices"), daily_table)


CLOSES_WITHOUT_EQUAL_KEY_SQL = f"""
WITH {sql.RAW_CLOSES}
SELECT company, close_date, close_price, year(close_date)::INT AS p_year
FROM incoming ANTI JOIN price_by_date USING (company, close_date)
"""


def load_daily_unmatched_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw closes as one batch without null-safe key matching and return the new rows."""
    data = Dataset(spark, data_dir)
    daily_table = Sandbox(spark).with_daily(data.daily)
    start_version = daily_table.version()
    daily_load.load_daily(
        data.table("raw_daily_prices"), daily_table, nulls_match=False
    )
    return daily_table.added_since(start_version)


INCOMING_BESIDE_STORED_SQL = f"""
WITH {sql.RAW_CLOSES}
SELECT batch_id, line_no, i.company, i.close_date, i.close_price AS new_price,
    s.close_price AS stored_price,
    CASE WHEN s.close_date IS NULL THEN 'new' WHEN i.close_price = s.close_price THEN 'same'
        ELSE 'different' END AS outcome
FROM incoming i LEFT JOIN price_by_date s
    ON s.company IS NOT DISTINCT FROM i.company AND s.close_date = i.close_date
"""


def compare_daily_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid raw close with the stored prices for the same key."""
    data = Dataset(spark, data_dir)
    comparison_df = compare_with_stored(
        clean_closes(data.raw("raw_daily_prices")), data.daily
    )
    return comparison_df.select(
        "batch_id", "line_no", *DAILY_KEY, "new_price", "stored_price", "outcome"
    )


RESCUED_CLOSES_SQL = rf"""
WITH {sql.RAW_CLOSES},
rescued AS (
    SELECT *, close_date IS NULL AS needed_format, coalesce(close_date, if(
        regexp_full_match(price_date, ' *(\d\d/\d\d/\d{{4}}|\d\d-\d\d-\d{{4}}|\d{{8}}) *'),
        try_strptime(trim(price_date), ['%m/%d/%Y', '%d-%m-%Y', '%Y%m%d'])::DATE, NULL)) AS day
    FROM typed
)
SELECT batch_id, line_no, company, day AS close_date, close_price, year(day)::INT AS p_year,
    CASE WHEN close_price IS NULL THEN 'bad_price' WHEN day IS NULL THEN 'bad_time'
        WHEN needed_format THEN 'rescued' ELSE 'clean' END AS outcome
FROM rescued
"""


def clean_daily_with_formats(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = ("MM/dd/yyyy", "dd-MM-yyyy", "yyyyMMdd"),
) -> DataFrame:
    """Parse every raw close, using ``formats`` as fallback date formats."""
    parsed_df = rescue_closes(
        Dataset(spark, data_dir).table("raw_daily_prices"), formats
    )
    return parsed_df.select(
        "batch_id", "line_no", *DAILY_KEY, "close_price", "p_year", "outcome"
    )


MERGED_DAILY_TABLE_SQL = f"""
WITH {sql.RAW_CLOSES},
winners AS (
    SELECT company, close_date, last(close_price ORDER BY received_at, batch_id, line_no) AS price
    FROM incoming GROUP BY ALL
), kept AS (SELECT company, close_date, max(close_price) AS price FROM price_by_date GROUP BY ALL)
SELECT coalesce(w.company, k.company) AS company,
    coalesce(w.close_date, k.close_date) AS close_date, coalesce(w.price, k.price) AS close_price,
    year(coalesce(w.close_date, k.close_date))::INT AS p_year,
    CASE WHEN k.close_date IS NULL THEN 'inserted'
        WHEN w.price IS NULL OR w.price = k.price THEN 'kept' ELSE 'updated' END AS outcome
FROM winners w FULL JOIN kept k
    ON w.company IS NOT DISTINCT FROM k.company AND w.close_date = k.close_date
"""


def upsert_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw closes into the daily table and return the updated table."""
    data = Dataset(spark, data_dir)
    daily_table = Sandbox(spark).with_daily(data.daily)
    corrections.upsert_daily(data.table("raw_daily_prices"), daily_table)
    return daily_table.read()


PRICE_VERSIONS_SQL = f"""
WITH {sql.RAW_CLOSES},
starts AS (
    FROM incoming QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER (
        PARTITION BY company, close_date ORDER BY received_at, batch_id, line_no)
)
SELECT company, close_date, (row_number() OVER versions)::INT AS version_no, close_price,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY company, close_date ORDER BY received_at, batch_id, line_no)
"""


def daily_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each close with its validity interval (SCD Type 2)."""
    return price_revisions(
        clean_closes(Dataset(spark, data_dir).table("raw_daily_prices"))
    )


CLOSES_FROM_TICKS_SQL = f"""
WITH {sql.LAST_OF_DAY}
SELECT symbol AS company, price_day AS close_date, price AS close_price,
    year(price_day)::INT AS p_year
FROM last_of_day t ANTI JOIN price_by_date s ON s.company = t.symbol AND s.close_date = t.price_day
"""


def backfill_daily_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing closes from each day's last tick and return the inserted rows."""
    data = Dataset(spark, data_dir)
    return corrections.backfill_daily(
        data.history, Sandbox(spark).with_daily(data.daily)
    )
