"""DuckDB SQL for the queries in ``warehouse``.

Surrogate keys of new versions are arbitrary, so the ``*_WITHOUT_NEW_IDS`` queries leave them null.
"""

from lingomart.queries.shared_sql import (
    CHAINED_VALIDITY,
    DAILY_BATCHES,
    DEDUPED_VERSIONS,
    FIRST_STAGED_DAY,
    KEYED_LISTINGS,
    LAST_LOADED_DAY,
    LOGINS,
    NEXT_START,
    OPEN_END,
    PAST_DAY,
    TRACKED,
    TRACKED_COALESCED,
    batch,
    first_per_day,
    tracked_values,
    valid_on,
)
from lingomart.queries.warehouse import ROLLBACK_DAY

_CHANGE_COLUMNS = f"""user_id, {TRACKED_COALESCED}, description, image_url, true AS is_changed,
    last_login AS changed_date"""

_FIRST_STAGED_CHANGES = f"""(
    FROM {first_per_day(batch(FIRST_STAGED_DAY))} s
    WHERE NOT EXISTS (
        FROM dim_members v
        WHERE v.is_current AND v.user_id = s.user_id
            AND {tracked_values("v")} = {tracked_values("s")}
    )
)"""
_IS_REPLACED = (
    f"is_current AND user_id IN (SELECT user_id FROM {_FIRST_STAGED_CHANGES})"
)


def _differs_from_previous(alias: str, order_by: str) -> str:
    values = tracked_values(alias)
    return f"{values} IS DISTINCT FROM lag({values}) OVER (PARTITION BY user_id ORDER BY {order_by})"


DIM_CURRENT = "SELECT * FROM dim_members WHERE is_current"

DIM_AS_OF = f"SELECT * FROM dim_members WHERE {valid_on(PAST_DAY)}"

CHANGE_PROJECTION = f"SELECT {_CHANGE_COLUMNS} FROM {DAILY_BATCHES}"

DETECT_CHANGES = f"""
SELECT {_CHANGE_COLUMNS}
FROM {batch(LAST_LOADED_DAY)} s
WHERE user_id IS NOT NULL AND NOT EXISTS (
    FROM dim_members v
    WHERE v.user_id = s.user_id AND {valid_on(f"{LAST_LOADED_DAY} - 1")}
        AND {tracked_values("v")} = {tracked_values("s")}
)
"""

VERSIONS_TO_REOPEN = f"""
SELECT * FROM dim_members
WHERE NOT is_current AND expiration_date = {LAST_LOADED_DAY} - 1
    AND user_id IN (SELECT user_id FROM dim_members WHERE effective_date = {LAST_LOADED_DAY})
"""

VERSIONS_TO_EXPIRE = f"SELECT * FROM dim_members WHERE {_IS_REPLACED}"

SCD2_EXPIRE = f"""
SELECT * EXCLUDE replaced REPLACE (
    if(replaced, false, is_current) AS is_current,
    if(replaced, {FIRST_STAGED_DAY} - 1, expiration_date) AS expiration_date
)
FROM (SELECT *, {_IS_REPLACED} AS replaced FROM dim_members)
"""

SCD2_INSERT_WITHOUT_NEW_IDS = f"""
SELECT NULL::BIGINT AS id, user_id, {TRACKED_COALESCED}, description, image_url, true AS is_current,
    last_login AS effective_date, {OPEN_END} AS expiration_date
FROM {_FIRST_STAGED_CHANGES}
"""

SCD2_BACKFILL_WITHOUT_NEW_IDS = f"""
WITH openings AS (
    SELECT *, last_login AS effective_date FROM {first_per_day("staged_listings")} s
    QUALIFY {_differs_from_previous("s", "last_login")}
)
SELECT NULL::BIGINT AS id, user_id, {TRACKED_COALESCED}, description, image_url, {CHAINED_VALIDITY}
FROM openings
"""

SCD2_ROLLBACK = f"""
SELECT * REPLACE (
        if(expiration_date >= DATE '{ROLLBACK_DAY}' - 1, true, is_current) AS is_current,
        if(expiration_date >= DATE '{ROLLBACK_DAY}' - 1, {OPEN_END}, expiration_date)
            AS expiration_date
    ),
    (SELECT count(*) FROM fct_logins f WHERE f.id = v.id AND login_date < DATE '{ROLLBACK_DAY}')
        AS n_facts
FROM dim_members v
WHERE effective_date IS NULL OR effective_date < DATE '{ROLLBACK_DAY}'
"""

SCD2_LATE_CHANGES = f"""
WITH stored AS (SELECT user_id, effective_date, id AS stored_id, {TRACKED} FROM {DEDUPED_VERSIONS}),
late AS (
    SELECT user_id, last_login AS effective_date, NULL AS stored_id, {TRACKED}
    FROM {first_per_day("staged_listings")} WHERE last_login <= {LAST_LOADED_DAY}
), points AS (
    FROM (FROM stored UNION ALL FROM late ANTI JOIN stored USING (user_id, effective_date)) p
    QUALIFY stored_id IS NOT NULL OR ({_differs_from_previous("p", "effective_date")})
)
SELECT user_id, effective_date, coalesce({NEXT_START} - 1, {OPEN_END}) AS expiration_date,
    {NEXT_START} IS NULL AS is_current, stored_id, {TRACKED_COALESCED}
FROM points
"""

SCD2_HISTORY_REPAIR = f"""
WITH survivors AS (FROM {DEDUPED_VERSIONS} v QUALIFY {_differs_from_previous("v", "effective_date")}),
repaired AS (
    SELECT id, user_id, {TRACKED}, description, image_url, {CHAINED_VALIDITY} FROM survivors
)
SELECT *, (
    SELECT count(*) FROM {LOGINS} l WHERE l.user_id = v.user_id AND {valid_on("login_date")}
) AS n_facts
FROM repaired v
"""

DESCRIPTION_HISTORY = f"""
WITH kept AS (
    FROM {KEYED_LISTINGS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, last_login ORDER BY city, description, image_url
    ) = 1
), filled AS (
    SELECT user_id, last_login, coalesce(city, '') AS city,
        coalesce(description, '') AS description, coalesce(image_url, '') AS image_url
    FROM kept
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login) - row_number() OVER (
        PARTITION BY user_id, city, description, image_url ORDER BY last_login
    ) AS island
    FROM filled
), runs AS (
    SELECT * EXCLUDE last_login, min(last_login) AS effective_date, count(*) AS n_days
    FROM islands GROUP BY ALL
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY effective_date))::INT AS version_no,
    city, description, image_url, effective_date,
    coalesce({NEXT_START} - 1, {OPEN_END}) AS expiration_date, n_days
FROM runs
"""

SURROGATE_KEYS = f"""
WITH newcomers AS (
    SELECT user_id, min(last_login) AS effective_date
    FROM {KEYED_LISTINGS} ANTI JOIN dim_members USING (user_id) GROUP BY user_id
)
SELECT (SELECT coalesce(max(id), 0) FROM dim_members)
    + row_number() OVER (ORDER BY effective_date, user_id) AS id, user_id, effective_date
FROM newcomers
"""

FACT_KEY_LOOKUP = f"""
SELECT DISTINCT id, last_login AS login_date
FROM {DAILY_BATCHES} JOIN dim_members USING (user_id) WHERE is_current
"""

FACT_KEY_AS_OF = f"""
SELECT user_id, last_login AS login_date, max(id) AS id
FROM staged_listings JOIN dim_members USING (user_id)
WHERE {valid_on("last_login")} GROUP BY ALL
"""

FACT_RELOAD_DAY = f"""
SELECT DISTINCT * FROM fct_logins WHERE login_date <> {LAST_LOADED_DAY}
UNION ALL SELECT * FROM ({FACT_KEY_LOOKUP}) WHERE login_date = {LAST_LOADED_DAY}
"""

INSERT_IF_ABSENT = f"""
SELECT DISTINCT id, login_date, false AS is_new FROM fct_logins
UNION ALL
SELECT id, login_date, true FROM ({FACT_KEY_AS_OF}) ANTI JOIN fct_logins USING (id, login_date)
WHERE login_date <= {LAST_LOADED_DAY}
"""
