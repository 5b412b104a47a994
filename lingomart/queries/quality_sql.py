"""DuckDB SQL for the queries in ``quality``."""

from lingomart.queries.shared_sql import (
    DAILY_BATCHES,
    KEYED_LISTINGS,
    LAST_LOADED_DAY,
    batch,
    days,
    valid_on,
)
from lingomart.schemas import LISTING_FIELDS

BATCH_COUNT = f"SELECT count(*) AS batch_rows FROM {batch(LAST_LOADED_DAY)}"

BASELINE_BOUNDS = f"""
SELECT count(*) AS baseline, (0.9 * baseline)::DECIMAL(20, 1) AS lower_bound,
    (1.1 * baseline)::DECIMAL(20, 1) AS upper_bound
FROM fct_logins WHERE login_date = {LAST_LOADED_DAY} - 1
"""

VOLUME_GATE = f"""
SELECT {LAST_LOADED_DAY} AS business_date, *,
    CASE WHEN baseline = 0 THEN 'no_baseline'
        WHEN batch_rows BETWEEN lower_bound AND upper_bound THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT ({BATCH_COUNT}) AS batch_rows, * FROM ({BASELINE_BOUNDS}))
"""

VOLUME_GATE_HISTORY = f"""
WITH calendar AS (SELECT {days("min(login_date)", "max(login_date)")} AS day FROM fct_logins),
counts AS (
    SELECT day AS login_date, unnest([3, 10, 20]) AS band_pct,
        (SELECT count(*) FROM fct_logins f WHERE f.login_date = day) AS n_facts,
        (SELECT count(*) FROM fct_logins f WHERE f.login_date = day - 1) AS baseline
    FROM calendar
)
SELECT *, CASE WHEN baseline = 0 THEN 'no_baseline'
    WHEN 100 * abs(n_facts - baseline) <= band_pct * baseline THEN 'pass' ELSE 'fail' END AS status
FROM counts
"""

COUNTRY_VOLUME_CHECK = f"""
WITH listed AS (
    SELECT file_stamp, coalesce(country, '') AS country, user_id
    FROM {DAILY_BATCHES} WHERE user_id IS NOT NULL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT file_stamp) FROM staged_listings)) AS file_stamp, country
    FROM (SELECT DISTINCT country FROM listed)
), counts AS (
    SELECT file_stamp, country, count(DISTINCT user_id) AS n_members
    FROM grid LEFT JOIN listed USING (file_stamp, country) GROUP BY ALL
)
SELECT c.file_stamp, c.country, c.n_members, avg(p.n_members) AS baseline,
    CASE WHEN coalesce(baseline, 0) = 0 THEN 'no_baseline'
        WHEN 10 * c.n_members * count(*) < 9 * sum(p.n_members) THEN 'low'
        WHEN 10 * c.n_members * count(*) > 11 * sum(p.n_members) THEN 'high'
        ELSE 'pass' END AS status
FROM counts c
LEFT JOIN counts p ON p.country = c.country AND c.file_stamp - p.file_stamp BETWEEN 1 AND 7
GROUP BY c.file_stamp, c.country, c.n_members
"""

KEY_VIOLATIONS = """
WITH keyed(check_name, key_id, key_date, has_null) AS (
    SELECT 'dim_key', id, NULL::DATE, id IS NULL FROM dim_members
    UNION ALL SELECT 'fact_key', id, login_date, id IS NULL OR login_date IS NULL FROM fct_logins
    UNION ALL SELECT 'one_current', user_id, NULL, user_id IS NULL FROM dim_members WHERE is_current
    UNION ALL
    SELECT 'version_start', user_id, effective_date, user_id IS NULL OR effective_date IS NULL
    FROM dim_members
    UNION ALL SELECT 'staged_member', user_id, file_stamp, user_id IS NULL FROM staged_listings
)
SELECT check_name, key_id, key_date, if(has_null, 'null', 'repeated') AS reason, count(*) AS n_rows
FROM keyed GROUP BY check_name, key_id, key_date, has_null HAVING has_null OR n_rows > 1
"""

SCD2_INTERVAL_AUDIT = """
WITH sound AS (FROM dim_members WHERE effective_date <= expiration_date),
cuts AS (SELECT DISTINCT user_id, unnest([effective_date, expiration_date + 1]) AS day FROM sound),
stretches AS (
    SELECT user_id, lead(day) OVER (PARTITION BY user_id ORDER BY day) - day AS n_days, (
        SELECT count(*) FROM sound v
        WHERE v.user_id = c.user_id AND day BETWEEN effective_date AND expiration_date
    ) AS n_covering
    FROM cuts c
), coverage AS (
    SELECT user_id, sum(n_days) FILTER (n_covering > 1) AS overlap,
        sum(n_days) FILTER (n_covering = 0) AS gap
    FROM stretches GROUP BY user_id
), counts AS (
    SELECT user_id, count(*) AS n_versions, count(*) FILTER (is_current) AS n_current,
        count(*) FILTER ((effective_date <= expiration_date) IS NOT TRUE) AS n_broken
    FROM dim_members WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT counts.*, coalesce(overlap, 0)::BIGINT AS overlap_days, coalesce(gap, 0)::BIGINT AS gap_days
FROM counts LEFT JOIN coverage USING (user_id)
WHERE n_current <> 1 OR n_broken + overlap_days + gap_days > 0
"""

FACT_INTEGRITY_AUDIT = f"""
SELECT f.id, login_date, user_id,
    CASE WHEN v.id IS NULL THEN 'orphan' WHEN user_id IS NULL THEN 'no_member'
        WHEN ({valid_on("login_date")}) IS NOT TRUE THEN 'outside_version'
        WHEN f.id < max(f.id) OVER (PARTITION BY user_id, login_date) THEN 'double_count'
    END AS problem
FROM fct_logins f LEFT JOIN dim_members v ON v.id = f.id
QUALIFY problem IS NOT NULL
"""

LOAD_RECONCILIATION = f"""
WITH staged AS (SELECT user_id, count(*) AS n FROM {batch(LAST_LOADED_DAY)} GROUP BY user_id),
loaded AS (
    SELECT user_id, count(*) AS n FROM fct_logins JOIN dim_members USING (id)
    WHERE login_date = {LAST_LOADED_DAY} GROUP BY user_id
)
SELECT user_id, coalesce(staged.n, 0) AS staged_rows, coalesce(loaded.n, 0) AS fact_rows,
    CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN fact_rows = 1 THEN 'matched'
        WHEN fact_rows > 1 THEN 'double_loaded'
        WHEN user_id IN (SELECT user_id FROM dim_members) THEN 'not_loaded'
        ELSE 'unknown_member' END AS status
FROM staged FULL JOIN loaded USING (user_id) WHERE user_id IS NOT NULL
"""

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT file_stamp, '{name}' AS field_name, {name}::VARCHAR AS text FROM staged_listings"
    for name in LISTING_FIELDS
)

STAGING_COLUMN_PROFILE = f"""
SELECT file_stamp, field_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
    count(*) FILTER (text = '') AS n_empty, count(DISTINCT text) AS n_distinct,
    max(length(text))::INT AS max_length, avg(length(text)) AS mean_length
FROM ({_FIELD_VALUES}) GROUP BY ALL
"""

MISSED_LOGINS = f"""
WITH logins AS (
    SELECT last_login, CASE WHEN bool_or(file_stamp = last_login + 1) THEN 'loaded'
        WHEN min(file_stamp) <= last_login THEN 'early' ELSE 'late' END AS fate
    FROM {KEYED_LISTINGS} GROUP BY user_id, last_login
)
SELECT last_login AS login_date, count(*) AS n_seen, count(*) FILTER (fate = 'loaded') AS n_loaded,
    count(*) FILTER (fate = 'early') AS n_early, count(*) FILTER (fate = 'late') AS n_late,
    (n_early + n_late) / n_seen AS missed_share
FROM logins GROUP BY last_login
"""
