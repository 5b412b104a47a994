"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from lingomart.queries.matching_sql import ARE_CANDIDATES
from lingomart.queries.shared_sql import (
    DAILY_BATCHES,
    KEYED_LISTINGS,
    LOGINS,
    TIE_BREAK,
    TRACKED,
    TRACKED_COALESCED,
    first_per_day,
    languages,
    members,
)

_ON_TIME_LISTINGS = f"(FROM {KEYED_LISTINGS} WHERE last_login BETWEEN file_stamp - 2 AND file_stamp + 1)"

DISTINCT_LOGINS = (
    f"SELECT DISTINCT user_id, last_login AS login_date FROM {_ON_TIME_LISTINGS}"
)

COUNTRY_VOLUME = f"""
SELECT last_login AS login_date, coalesce(country, '') AS country, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_members
FROM {_ON_TIME_LISTINGS} GROUP BY ALL
"""

ACTIVITY_SPELLS = f"""
WITH gaps AS (
    SELECT *, login_date - lag(login_date) OVER (PARTITION BY user_id ORDER BY login_date) AS gap
    FROM ({DISTINCT_LOGINS})
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY user_id ORDER BY login_date) AS spell_no
    FROM gaps
)
SELECT user_id, min(login_date) AS spell_start, max(login_date) AS spell_end, count(*) AS n_days
FROM numbered GROUP BY user_id, spell_no
"""

LATEST_PROFILES = f"""
SELECT * FROM {KEYED_LISTINGS} WHERE last_login <= file_stamp + 1
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY last_login DESC, file_stamp DESC, {TIE_BREAK}
) = 1
"""

PROFILE_CHANGES = f"""
WITH profiles AS (SELECT user_id, last_login, {TRACKED_COALESCED} FROM {first_per_day(DAILY_BATCHES)})
SELECT user_id, last_login AS changed_date,
    if(row_number() OVER days = 1, 'new', 'changed') AS change_type, {TRACKED},
    lag(practicing_language) OVER days AS previous_practicing
FROM profiles
WINDOW days AS (PARTITION BY user_id ORDER BY last_login)
QUALIFY [{TRACKED}] IS DISTINCT FROM lag([{TRACKED}]) OVER days
"""

NEWCOMER_MATCHES = f"""
WITH newcomers AS (
    SELECT user_id, file_stamp, {languages("native_language")} AS natives,
        {languages("practicing_language")} AS practises
    FROM staged_listings ANTI JOIN dim_members USING (user_id) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY file_stamp, native_language, practicing_language
    ) = 1
), latest AS (SELECT user_id, max(login_date) AS login_date FROM {LOGINS} GROUP BY user_id)
SELECT a.user_id, a.file_stamp AS first_stamp, (row_number() OVER (
        PARTITION BY a.user_id ORDER BY login_date DESC NULLS LAST, b.user_id
    ))::INT AS partner_rank, b.user_id AS partner_id
FROM newcomers a JOIN {members()} b ON {ARE_CANDIDATES} LEFT JOIN latest l ON l.user_id = b.user_id
QUALIFY partner_rank <= 3
"""
