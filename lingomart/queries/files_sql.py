"""DuckDB SQL for the queries in ``files``."""

from lingomart.queries.shared_sql import (
    DAILY_BATCHES,
    FIRST_STAGED_DAY,
    KEYED_LISTINGS,
    TIE_BREAK,
    batch,
)

_PARSED_ID = "CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *') THEN try_cast(user_id AS BIGINT) END"
_NORMALIZED_LOGIN_TEXT = "trim(regexp_replace(last_login, ' +', ' ', 'g'), ' ')"
_PARSED_DATE = rf"""CASE
    WHEN regexp_full_match({_NORMALIZED_LOGIN_TEXT}, '\d{{4}}-\d\d-\d\d|[A-Za-z]+ \d\d?, \d{{4}}')
    THEN try_strptime({_NORMALIZED_LOGIN_TEXT}, ['%Y-%m-%d', '%B %d, %Y', '%b %d, %Y'])::DATE
END"""
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"

CSV_EXPORT = (
    "SELECT file_stamp, nullif(COLUMNS(* EXCLUDE file_stamp), '') FROM scraped_records"
)

CSV_GZIP_EXPORT = """
SELECT file_stamp, nullif(COLUMNS(* EXCLUDE file_stamp), '')
FROM (
    SELECT * REPLACE (strftime(last_login, '%B %d, %Y') AS last_login, user_id::VARCHAR AS user_id)
    FROM staged_listings
)
"""

STAGING_REFRESH = f"SELECT user_id, last_login FROM {batch(FIRST_STAGED_DAY)}"

TYPED_CASTS = f"""
WITH typed AS (SELECT *, {_PARSED_ID} AS id_value, {_PARSED_DATE} AS date_value FROM scraped_records),
checked AS (
    SELECT *, user_id <> '' AND id_value IS NULL AS bad_id,
        last_login <> '' AND date_value IS NULL AS bad_date
    FROM typed
)
SELECT file_stamp, user_id AS user_id_text, last_login AS last_login_text,
    id_value AS user_id, date_value AS last_login,
    CASE WHEN bad_id AND bad_date THEN 'bad_both' WHEN bad_id THEN 'bad_id'
        WHEN bad_date THEN 'bad_date' END AS reason
FROM checked
"""

CLEAN_WHITESPACE = rf"""
SELECT * REPLACE (
    regexp_replace(city, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS city,
    regexp_replace(country, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS country,
    regexp_replace(name, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS name,
    trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' ') AS description
)
FROM scraped_records
"""

LOGIN_DATE_TEXT = f"""
SELECT user_id, last_login, {_PARSED_DATE} AS login_date, strftime(login_date, '%B %d, %Y') AS login_text
FROM scraped_records
"""

BUSINESS_DAY_FILTER = f"SELECT * FROM {DAILY_BATCHES}"

LOGIN_SLICE = f"""
SELECT user_id, last_login FROM staged_listings WHERE last_login = {FIRST_STAGED_DAY}
"""

DEDUPE_OBSERVATIONS = f"""
SELECT * EXCLUDE file_stamp, count(*) OVER login AS n_rows,
    min(file_stamp) OVER login AS first_stamp
FROM {KEYED_LISTINGS}
WINDOW login AS (PARTITION BY user_id, last_login)
QUALIFY row_number() OVER (login ORDER BY {TIE_BREAK}) = 1
"""

RECENT_LOGINS_PAGED = f"""
WITH latest AS (
    FROM {KEYED_LISTINGS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY last_login DESC, file_stamp DESC, country
    ) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY last_login DESC, user_id) - 1 AS n
    FROM latest
)
SELECT user_id, country, last_login, (n // 250 + 1)::INT AS page_no, (n % 250 + 1)::INT AS row_pos
FROM numbered
"""
