"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL prioritizes clarity over speed: it uses brute-force pairwise comparisons and full date
ranges, so that it validates the Spark jobs with an independent method.
"""

from lingomart.queries import dataset

FIRST_LOADED_DAY = f"DATE '{dataset.FIRST_LOADED_DAY}'"
LAST_LOADED_DAY = f"DATE '{dataset.LAST_LOADED_DAY}'"
FIRST_STAGED_DAY = f"DATE '{dataset.FIRST_STAGED_DAY}'"
PAST_DAY = f"DATE '{dataset.AS_OF_DAY}'"
OPEN_END = "DATE '9999-12-31'"

# DuckDB sorts text by code point and puts nulls last.
TIE_BREAK = (
    "city, country, description, image_url, name, native_language, practicing_language"
)

TRACKED = "name, country, native_language, practicing_language"
TRACKED_COALESCED = """coalesce(name, '') AS name, coalesce(country, '') AS country,
    coalesce(native_language, '') AS native_language,
    coalesce(practicing_language, '') AS practicing_language"""

KEYED_LISTINGS = (
    "(FROM staged_listings WHERE user_id IS NOT NULL AND last_login IS NOT NULL)"
)
DAILY_BATCHES = "(FROM staged_listings WHERE last_login = file_stamp - 1)"

DEDUPED_VERSIONS = """(
    FROM dim_members WHERE user_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id, effective_date)
)"""

LOGINS = """(
    SELECT user_id, login_date, arg_max(coalesce(country, ''), id) AS country
    FROM fct_logins JOIN dim_members USING (id) WHERE user_id IS NOT NULL
    GROUP BY user_id, login_date
)"""

NEXT_START = "lead(effective_date) OVER (PARTITION BY user_id ORDER BY effective_date)"
CHAINED_VALIDITY = f"""{NEXT_START} IS NULL AS is_current, effective_date,
    coalesce({NEXT_START} - 1, {OPEN_END}) AS expiration_date"""


def batch(day: str) -> str:
    """Return a subquery for the staged rows in the given day's batch."""
    return f"(FROM {DAILY_BATCHES} WHERE last_login = {day})"


def first_per_day(relation: str) -> str:
    """Return a subquery that deduplicates staged rows by member and login date."""
    return f"""(
        FROM {relation} WHERE user_id IS NOT NULL AND last_login IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, last_login ORDER BY {TIE_BREAK}) = 1
    )"""


def tracked_values(alias: str) -> str:
    """Return a list expression of a row's tracked fields, for change detection."""
    return (
        "["
        + ", ".join(f"coalesce({alias}.{name}, '')" for name in TRACKED.split(", "))
        + "]"
    )


def languages(column: str) -> str:
    """Return an expression that parses a comma-separated column into distinct languages."""
    items = f"list_transform(string_split(coalesce({column}, ''), ','), lambda x: trim(x, ' '))"
    return f"list_distinct(list_filter({items}, lambda x: x <> ''))"


def members(condition: str = "is_current") -> str:
    """Return a subquery for each member's highest-id version among those matching ``condition``."""
    return f"""(
        SELECT *, {languages("native_language")} AS natives,
            {languages("practicing_language")} AS practises
        FROM dim_members WHERE user_id IS NOT NULL AND {condition}
        QUALIFY id = max(id) OVER (PARTITION BY user_id)
    )"""


def valid_on(day: str) -> str:
    return f"{day} BETWEEN effective_date AND expiration_date"


def days(start: str, end: str) -> str:
    """Return an expression that generates every date from ``start`` to ``end``, inclusive."""
    return f"{start} + unnest(generate_series(0, {end} - {start}))::INT"
