"""DuckDB SQL for the queries in ``reports``, with exact equivalents of the approximate ones."""

from lingomart.queries.reports import MONTH_LATER
from lingomart.queries.shared_sql import (
    DEDUPED_VERSIONS,
    FIRST_LOADED_DAY,
    LAST_LOADED_DAY,
    LOGINS,
    PAST_DAY,
    TRACKED,
    TRACKED_COALESCED,
    days,
    languages,
    members,
    valid_on,
)
from lingomart.schemas import CARRIED_FIELDS, TRACKED_FIELDS

_WEEK = "date_trunc('week', login_date)::DATE"
_LOGIN_DAYS = (
    f"(SELECT {days('min(login_date)', 'max(login_date)')} AS day FROM {LOGINS})"
)

LOGIN_HISTORY = f"""
SELECT f.id, login_date, v.user_id, v.name, v.country, v.native_language, v.practicing_language,
    m.practicing_language AS practicing_now
FROM fct_logins f JOIN dim_members v ON v.id = f.id LEFT JOIN {members()} m ON m.user_id = v.user_id
"""

DAILY_LOGINS_BY_LANGUAGE = f"""
WITH roles AS (
    SELECT id, user_id, unnest({languages("practicing_language")}) AS lang, true AS learns
    FROM dim_members
    UNION ALL SELECT id, user_id, unnest({languages("native_language")}), false FROM dim_members
)
SELECT login_date, lang, count(DISTINCT user_id) FILTER (learns) AS n_learners,
    count(DISTINCT user_id) FILTER (NOT learns) AS n_natives
FROM fct_logins JOIN roles USING (id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

LOGIN_CUBE = f"""
SELECT week_start, country, count(*) AS n_logins, count(DISTINCT user_id) AS n_members
FROM (SELECT *, {_WEEK} AS week_start FROM {LOGINS}) GROUP BY CUBE (week_start, country)
"""

ACTIVE_MEMBERS = f"""
WITH logins AS (SELECT *, min(login_date) OVER (PARTITION BY user_id) AS first_login FROM {LOGINS})
SELECT day AS login_date, count(DISTINCT user_id) FILTER (day = l.login_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day - l.login_date < 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (day = first_login) AS n_new
FROM {_LOGIN_DAYS} LEFT JOIN logins l ON l.login_date BETWEEN day - 27 AND day GROUP BY day
"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT user_id, {_WEEK} AS week, min({_WEEK}) OVER (PARTITION BY user_id) AS cohort_week
    FROM {LOGINS}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
        ((SELECT max(week) FROM weeks) - cohort_week) // 7 AS last_no
    FROM weeks GROUP BY cohort_week
), grid AS (SELECT *, unnest(generate_series(0, last_no))::INT AS week_no FROM cohorts)
SELECT g.cohort_week, week_no, cohort_size, count(DISTINCT user_id) AS n_active,
    n_active / cohort_size AS retention
FROM grid g
LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_size
"""

LOGIN_STREAKS = f"""
WITH islands AS (
    SELECT *,
        login_date - (row_number() OVER (PARTITION BY user_id ORDER BY login_date))::INT AS island
    FROM {LOGINS}
), streaks AS (
    SELECT user_id, min(login_date) AS first_day, max(login_date) AS last_day, count(*) AS n,
        lag(max(login_date)) OVER (PARTITION BY user_id ORDER BY island) AS previous_day
    FROM islands GROUP BY user_id, island
)
SELECT user_id, min(first_day) AS first_login, max(last_day) AS last_login,
    sum(n)::BIGINT AS n_days, count(*) AS n_streaks, max(n)::INT AS longest_streak,
    first(first_day ORDER BY n DESC, first_day) AS longest_start,
    coalesce(max(first_day - previous_day - 1), 0)::INT AS longest_gap
FROM streaks GROUP BY user_id
"""

LOGIN_GAP_QUANTILES = f"""
WITH gaps AS (
    SELECT country,
        (login_date - lag(login_date) OVER (PARTITION BY user_id ORDER BY login_date))::INT AS gap
    FROM {LOGINS}
), sorted AS (
    SELECT country, count(*) AS n_gaps, list(gap ORDER BY gap) AS gaps
    FROM gaps WHERE gap IS NOT NULL GROUP BY country
)
SELECT country, n_gaps, gaps[ceil(0.5 * n_gaps)::INT] AS p50, gaps[ceil(0.9 * n_gaps)::INT] AS p90,
    gaps[ceil(0.99 * n_gaps)::INT] AS p99
FROM sorted
"""

PROFILE_CHANGE_LOG = f"""
WITH fields AS (
    UNPIVOT (SELECT user_id, effective_date, {TRACKED_COALESCED} FROM {DEDUPED_VERSIONS})
    ON {TRACKED} INTO NAME field_name VALUE new_value
), settings AS (
    SELECT *, lag(new_value) OVER (PARTITION BY user_id, field_name ORDER BY effective_date)
        AS old_value
    FROM fields QUALIFY new_value IS DISTINCT FROM old_value
)
SELECT user_id, effective_date AS changed_date, field_name, old_value, new_value,
    (effective_date - lag(effective_date) OVER (
        PARTITION BY user_id, field_name ORDER BY effective_date
    ))::INT AS days_held
FROM settings QUALIFY days_held IS NOT NULL
"""

_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN coalesce(o.{name}, '') <> coalesce(n.{name}, '') THEN '{name}' END"
    for name in (*TRACKED_FIELDS, *CARRIED_FIELDS)
)

SNAPSHOT_DIFF = f"""
SELECT user_id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'lost' ELSE 'changed' END AS status,
    o.id AS old_id, n.id AS new_id,
    CASE WHEN status = 'changed' THEN concat_ws(',', {_DIFFERING_FIELDS}) END AS changed_fields
FROM {members(valid_on(PAST_DAY))} o
FULL JOIN {members(valid_on(f"DATE '{MONTH_LATER}'"))} n USING (user_id)
WHERE changed_fields IS DISTINCT FROM ''
"""

LANGUAGE_SWITCH_FLOWS = f"""
WITH versions AS (
    SELECT user_id, effective_date, {languages("practicing_language")} AS langs,
        row_number() OVER (PARTITION BY user_id ORDER BY effective_date) AS n
    FROM {DEDUPED_VERSIONS}
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY user_id, from_lang ORDER BY n) AS island
    FROM versions, unnest(langs) x(from_lang)
), listed AS (
    SELECT *, min(effective_date) OVER (PARTITION BY user_id, from_lang, island) AS since
    FROM islands
)
SELECT from_lang, to_lang, count(*) AS n_switches, count(DISTINCT a.user_id) AS n_members,
    avg(b.effective_date - since) AS mean_days
FROM listed a JOIN versions b ON b.user_id = a.user_id AND b.n = a.n + 1, unnest(b.langs) y(to_lang)
WHERE NOT list_contains(b.langs, from_lang) AND NOT list_contains(a.langs, to_lang) GROUP BY ALL
"""

DAILY_LEARNER_COUNTS = f"""
WITH profiles AS (
    FROM (SELECT {days(f"({FIRST_LOADED_DAY} - 1)", LAST_LOADED_DAY)} AS day)
    JOIN dim_members ON {valid_on("day")} WHERE user_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id, day)
), learners AS (
    SELECT day, user_id, unnest({languages("practicing_language")}) AS lang FROM profiles
)
SELECT a.day AS as_of, a.lang, count(*) AS n_learners, count(*) - count(b.day) AS n_started
FROM learners a
LEFT JOIN learners b ON b.user_id = a.user_id AND b.lang = a.lang AND b.day = a.day - 1
WHERE a.day >= {FIRST_LOADED_DAY} GROUP BY ALL
"""

FREQUENT_VALUES = """
SELECT field_name, field_value, count(*) AS est_rows
FROM (
    UNPIVOT (
        SELECT user_id::VARCHAR AS user_id, name, city, image_url, description FROM staged_listings
    )
    ON COLUMNS(*) INTO NAME field_name VALUE field_value
)
GROUP BY ALL HAVING est_rows >= 0.002 * (SELECT count(*) FROM staged_listings)
"""

EXACT_ACTIVE_MEMBERS = f"""
SELECT day AS login_date, coalesce(country, '') AS country, count(*) AS n_facts,
    count(DISTINCT user_id) AS n_members
FROM {_LOGIN_DAYS} JOIN fct_logins f ON f.login_date BETWEEN day - 27 AND day
JOIN dim_members USING (id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

EXACT_CRAWL_OVERLAP = """
WITH runs AS (
    SELECT file_stamp, list(DISTINCT user_id) AS ids FROM staged_listings
    WHERE user_id IS NOT NULL GROUP BY file_stamp
)
SELECT a.file_stamp AS stamp_a, b.file_stamp AS stamp_b,
    len(list_distinct(a.ids || b.ids)) AS n_either, len(list_intersect(a.ids, b.ids)) AS n_both
FROM runs a JOIN runs b ON a.file_stamp < b.file_stamp
"""
