"""DuckDB SQL for the queries in ``crawl`` that do not parse HTML."""


def _url_parameter(name: str) -> str:
    query_params = (
        "string_split(regexp_extract(split_part(url, '#', 1), '[?](.*)', 1), '&')"
    )
    first_match = f"list_filter({query_params}, lambda x: x LIKE '{name}=_%')[1]"
    return f"url_decode(replace({first_match}[{len(name) + 2}:], '+', ' '))"


URL_PARTS = f"""
WITH parameters AS (SELECT *, {_url_parameter("selCountry")} AS country FROM result_pages)
SELECT page_id, file_stamp,
    CASE WHEN regexp_full_match(country, '[0-9]{{1,9}}') THEN country::INT END AS code,
    coalesce({_url_parameter("Cnt")}, '1') AS page_text,
    coalesce({_url_parameter("nRows")}, 'undefined') AS rows_text
FROM parameters
"""

# A fixed offset is safe: Shanghai has been on UTC+8 year-round since 1992.
BUSINESS_DATES = """
WITH runs AS (
    SELECT run_id, make_timestamp(epoch_us(interval_start)) AS scheduled,
        make_timestamp(epoch_us(started_at)) AS started,
        string_split(export_uri, '?')[1] AS uri, strpos(uri, '://') AS scheme_end,
        uri[scheme_end + 3:] AS rest
    FROM crawl_runs
)
SELECT run_id, scheduled::DATE AS file_stamp,
    (scheduled + INTERVAL 8 HOUR)::DATE - 1 AS business_date, business_date - 1 AS previous_date,
    (started + INTERVAL 8 HOUR)::DATE - 2 AS cutoff, cutoff = business_date AS on_time,
    CASE WHEN scheme_end = 0 THEN '' ELSE string_split(rest, '/')[1] END AS bucket,
    CASE WHEN scheme_end = 0 THEN uri ELSE rest[length(bucket) + 1:] END AS object_name
FROM runs
"""
