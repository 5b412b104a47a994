"""DuckDB SQL for the queries in ``matching``, using brute-force pairwise member comparison."""

from lingomart.queries.matching import WEEKDAY_WINDOW_START
from lingomart.queries.shared_sql import (
    LAST_LOADED_DAY,
    LOGINS,
    OPEN_END,
    PAST_DAY,
    languages,
    members,
    valid_on,
)

ARE_CANDIDATES = """a.user_id <> b.user_id AND list_has_any(a.practises, b.natives)
    AND list_has_any(a.natives, b.practises)"""


def _recency_match_sql(profiles_sql: str, as_of_day: str) -> str:
    return f"""
    WITH profiles AS {profiles_sql}, latest AS (
        SELECT user_id, max(login_date) AS partner_login FROM {LOGINS}
        WHERE login_date <= {as_of_day} GROUP BY user_id
    )
    SELECT a.user_id, (row_number() OVER (
            PARTITION BY a.user_id ORDER BY partner_login DESC NULLS LAST, b.user_id
        ))::INT AS partner_rank, b.user_id AS partner_id, partner_login
    FROM profiles a JOIN profiles b ON {ARE_CANDIDATES} LEFT JOIN latest l ON l.user_id = b.user_id
    QUALIFY partner_rank <= 3
    """


PARTNER_MATCH = _recency_match_sql(members(), OPEN_END)

PARTNER_MATCH_AS_OF = _recency_match_sql(members(valid_on(PAST_DAY)), PAST_DAY)

FIRST_DAY_MATCHES = f"""
WITH first_days AS (SELECT user_id, min(effective_date) AS day FROM dim_members GROUP BY user_id),
versions AS (
    SELECT day, user_id, {languages("native_language")} AS natives,
        {languages("practicing_language")} AS practises
    FROM (SELECT DISTINCT day FROM first_days) JOIN dim_members ON {valid_on("day")}
    QUALIFY id = max(id) OVER (PARTITION BY user_id, day)
), profiles AS (
    SELECT *, (
        SELECT max(login_date) FROM {LOGINS} l WHERE l.user_id = v.user_id AND login_date <= day
    ) AS latest
    FROM versions v
)
SELECT a.user_id, a.day AS first_day, (row_number() OVER (
        PARTITION BY a.user_id ORDER BY b.latest DESC NULLS LAST, b.user_id
    ))::INT AS partner_rank, b.user_id AS partner_id, b.latest AS partner_login
FROM (FROM profiles JOIN first_days USING (user_id, day)) a
JOIN profiles b ON a.day = b.day AND {ARE_CANDIDATES}
QUALIFY partner_rank <= 3
"""

MATCH_BACKTEST = f"""
WITH contacts AS (
    SELECT sender_id, receiver_id, sent_date, sent_date - 1 AS day, bool_or(answered) AS answered
    FROM member_contacts WHERE sender_id <> receiver_id AND sent_date IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT day, user_id, {languages("native_language")} AS natives,
        {languages("practicing_language")} AS practises
    FROM (SELECT DISTINCT day FROM contacts) JOIN dim_members ON {valid_on("day")}
    QUALIFY id = max(id) OVER (PARTITION BY user_id, day)
), profiles AS (
    SELECT *, (
        SELECT max(login_date) FROM {LOGINS} l WHERE l.user_id = v.user_id AND login_date <= day
    ) AS latest
    FROM versions v
), offers AS (
    SELECT a.user_id AS sender_id, b.user_id AS receiver_id, a.day, true AS offered
    FROM (FROM profiles p SEMI JOIN contacts c ON sender_id = user_id AND c.day = p.day) a
    JOIN profiles b ON a.day = b.day AND {ARE_CANDIDATES}
    QUALIFY row_number() OVER (
        PARTITION BY a.user_id, a.day ORDER BY b.latest DESC NULLS LAST, b.user_id
    ) <= 3
)
SELECT date_trunc('week', sent_date)::DATE AS week_start,
    CASE WHEN a.user_id IS NULL OR b.user_id IS NULL THEN 'no_profile' WHEN offered THEN 'offered'
        WHEN {ARE_CANDIDATES} THEN 'candidate'
        WHEN list_has_any(a.practises, b.natives) THEN 'teacher' ELSE 'no_fit' END AS fit,
    count(*) AS n_contacts, count(answered) AS n_known, count(*) FILTER (answered) AS n_answered,
    n_answered / nullif(n_known, 0) AS answer_rate
FROM contacts c LEFT JOIN offers USING (sender_id, receiver_id, day)
LEFT JOIN profiles a ON a.user_id = sender_id AND a.day = c.day
LEFT JOIN profiles b ON b.user_id = receiver_id AND b.day = c.day
GROUP BY week_start, fit
"""

MATCH_CHURN = f"""
WITH old_matches AS ({PARTNER_MATCH_AS_OF}), new_matches AS ({PARTNER_MATCH}),
profiles AS {members()}, pairs AS (
    SELECT user_id, partner_id, o.partner_rank AS old_rank, n.partner_rank AS new_rank
    FROM old_matches o FULL JOIN new_matches n USING (user_id, partner_id)
)
SELECT p.*, CASE WHEN old_rank + new_rank IS NOT NULL THEN 'kept'
        WHEN new_rank IS NULL THEN 'lost' ELSE 'gained' END AS status,
    coalesce({ARE_CANDIDATES}, false) AS still_fits
FROM pairs p
LEFT JOIN profiles a ON a.user_id = p.user_id LEFT JOIN profiles b ON b.user_id = p.partner_id
"""

PARTNER_MATCH_BY_WEEKDAY = f"""
WITH habits AS (
    SELECT user_id, list(DISTINCT isodow(login_date)) AS weekdays FROM {LOGINS}
    WHERE login_date BETWEEN DATE '{WEEKDAY_WINDOW_START}' AND {LAST_LOADED_DAY} GROUP BY user_id
), profiles AS (FROM {members()} JOIN habits USING (user_id)),
pairs AS (
    SELECT a.user_id, b.user_id AS partner_id,
        len(list_intersect(a.weekdays, b.weekdays))::INT AS shared_weekdays
    FROM profiles a JOIN profiles b ON {ARE_CANDIDATES}
)
SELECT user_id, (row_number() OVER (
        PARTITION BY user_id ORDER BY shared_weekdays DESC, partner_id
    ))::INT AS partner_rank, partner_id, shared_weekdays
FROM pairs WHERE shared_weekdays > 0 QUALIFY partner_rank <= 3
"""

# Jaccard similarity for all candidate pairs that share at least one token.
INTEREST_SIMILARITIES = rf"""
WITH profiles AS {members()}, used AS (
    SELECT DISTINCT user_id, unnest(regexp_extract_all(lower(description), '\p{{L}}+')) AS word
    FROM profiles
), telling AS (
    FROM used QUALIFY count(*) OVER (PARTITION BY word) <= 0.05 * (SELECT count(*) FROM profiles)
), words AS (
    SELECT user_id, natives, practises, word, count(*) OVER (PARTITION BY user_id) AS n_words
    FROM telling JOIN profiles USING (user_id)
)
SELECT a.user_id, b.user_id AS partner_id,
    count(*) / (a.n_words + b.n_words - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND {ARE_CANDIDATES}
GROUP BY a.user_id, b.user_id, a.n_words, b.n_words
"""

CANDIDATE_PAIRS = f"""
WITH profiles AS {members()}
SELECT a.user_id, b.user_id AS partner_id FROM profiles a JOIN profiles b ON {ARE_CANDIDATES}
"""

PARTNER_CANDIDATE_COUNTS = f"""
WITH profiles AS {members()}
SELECT a.user_id, count(*) FILTER ({ARE_CANDIDATES}) AS n_candidates, count(b.user_id) AS n_teachers
FROM profiles a
LEFT JOIN profiles b ON a.user_id <> b.user_id AND list_has_any(a.practises, b.natives)
GROUP BY a.user_id
"""

LANGUAGE_SUPPLY_DEMAND = f"""
WITH held AS (
    SELECT native, practised, count(*) AS n
    FROM {members()}, unnest(natives) x(native), unnest(practises) y(practised)
    WHERE native <> practised GROUP BY ALL
)
SELECT a.native, a.practised, a.n AS n_seeking, coalesce(b.n, 0) AS n_offering,
    n_offering / n_seeking AS offer_ratio
FROM held a LEFT JOIN held b ON a.native = b.practised AND a.practised = b.native
"""
