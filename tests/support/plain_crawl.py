"""Pure-Python reference crawl jobs. HTML is parsed with regexes specific to the test pages."""

import re
from collections import deque
from datetime import timedelta
from html import unescape
from urllib.parse import parse_qs, urljoin, urlsplit
from zoneinfo import ZoneInfo

from lingomart.schemas import LISTING_FIELDS
from tests.support.plain_loads import group_rows, read_date


def get_query_param(url, name, default=None):
    return parse_qs(urlsplit(url).query).get(name, [default])[0]


def code(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


def links(html, prefix='<a href="'):
    return [
        unescape(link)
        for link in re.findall(f'{prefix}([^"]*)"', _strip_hidden_markup(html))
    ]


def records(html):
    """Extract the nine listing fields from each result row, or None for an unparseable row."""
    return [_record(row) for row in result_rows(html)]


def result_rows(html):
    table = _strip_hidden_markup(html).partition('TblSrchResults">')[2]
    table = re.sub(r"(?s)<(thead|tbody)>.*?</\1>", "", table)
    return re.split(r"(?i)(?<!<table>)<tr>", table)[1:]


def extract_cell_lines(row_html, heading):
    cell = row_html.partition(f'data-th="{heading}"')[2].partition("data-th=")[0]
    return [node.strip() for node in _extract_text_nodes("<div>(.*?)</div>", cell)]


def summaries(pages):
    """Yield each page enriched with the page-level fields that the pagination jobs derive."""
    for page in pages:
        rows = records(page["html"])
        tail_login = read_date(rows[-1]["last_login"]) if rows and rows[-1] else None
        cutoff = page["fetched_at"].astimezone(
            ZoneInfo("Asia/Shanghai")
        ).date() - timedelta(2)
        pagination_links = links(page["html"], 'PageArrow" href="')
        should_follow = (
            tail_login is not None and tail_login >= cutoff and pagination_links
        )
        yield {
            **page,
            "rows": rows,
            "tail_login": tail_login,
            "cutoff": cutoff,
            "is_stale": tail_login is not None and tail_login < cutoff,
            "next_url": (
                urljoin(page["url"], pagination_links[-1]) if should_follow else None
            ),
            "page_no": (
                1
                if (page_no := code(get_query_param(page["url"], "Cnt"))) is None
                else page_no
            ),
        }


def latest(fetches, *keys, tie_break="page_id"):
    groups = group_rows(fetches, *keys).values()
    return [
        max(group, key=lambda row: (row["fetched_at"], row[tie_break]))
        for group in groups
    ]


def group_pages_by_search(pages):
    return group_rows(summaries(pages), "file_stamp", "search_id").values()


def within_cutoff(pages):
    for fetches in group_pages_by_search(pages):
        is_within_cutoff = True
        for page in sorted(latest(fetches, "page_no"), key=lambda row: row["page_no"]):
            yield {**page, "kept": is_within_cutoff}
            is_within_cutoff = is_within_cutoff and not page["is_stale"]


def landed(pages):
    """Yield the records expected in the landing files, converting empty fields to None."""
    for page in within_cutoff(pages):
        for row in filter(None, page["rows"] if page["kept"] else []):
            yield {
                "file_stamp": page["file_stamp"],
                **{name: row[name] or None for name in row},
            }


def reachability(pages):
    for fetches in group_pages_by_search(pages):
        pages_by_url = {page["url"]: page for page in latest(fetches, "url")}
        hops = {url: 0 for url in pages_by_url if get_query_param(url, "Cnt") is None}
        queue = deque(hops)
        while queue:
            url = queue.popleft()
            next_url = pages_by_url[url]["next_url"]
            if next_url in pages_by_url and next_url not in hops:
                hops[next_url] = hops[url] + 1
                queue.append(next_url)
        for url, page in pages_by_url.items():
            has_dead_link = (
                page["next_url"] is not None and page["next_url"] not in pages_by_url
            )
            yield {**page, "hops": hops.get(url), "dead_link": has_dead_link}


def options(html):
    """Extract the ``(label, value)`` options of the country and sort controls."""
    options_by_control = {}
    for control, attr_pattern in (
        ("country", 'id="[^"]*selCountry'),
        ("sort", "name='selOrder"),
    ):
        select_html = "".join(
            re.findall(f"(?is)<select {attr_pattern}.*?</select>", html or "")
        )
        select_html = re.sub("(?s)<optgroup.*?</optgroup>", "<!---->", select_html)
        options_by_control[control] = []
        for option in re.finditer('<option(?: value="([^"]*)")?>([^<]*)', select_html):
            label = unescape(option[2])
            label = _collapse_whitespace(label) if control == "sort" else label or None
            options_by_control[control].append((label, option[1]))
    return options_by_control


def parse_form_lookups(html):
    """Return label-to-value lookups for both controls and a country code-to-label lookup."""
    values_by_label = {
        control: {label: value for label, value in pairs if label is not None}
        for control, pairs in options(html).items()
    }
    labels_by_code = {
        code(value): label for label, value in values_by_label["country"].items()
    }
    labels_by_code.pop(None, None)
    return values_by_label, labels_by_code


def _strip_hidden_markup(html):
    return re.sub(r"(?s)<!--.*?-->|<(script|style)>.*?</\1>", "", html or "")


def _collapse_whitespace(text):
    return re.sub("[ \t\r\n]+", " ", text).strip(" ")


def _extract_text_nodes(pattern, html):
    contents = "<br>".join(re.findall(f"(?s){pattern}", html))
    return [
        unescape(node)
        for node in re.split(r"(?s)<[bi]>.*?</[bi]>|<[^>]*>", contents)
        if node
    ]


def _record(row_html):
    link_texts = _extract_text_nodes('<a href="MemberInfo[^>]*>(.*?)</a>', row_html)
    location = extract_cell_lines(row_html, "Country(City)")
    if len(link_texts) < 2 or not location:
        return None
    values = (
        [*location, "not provided"][1],
        location[0],
        _collapse_whitespace(
            [*_extract_text_nodes("<span>(.*?)</span>", row_html), ""][0]
        ),
        [*links(row_html, '<img src="'), None][0],
        [*_extract_text_nodes("<small><font>(.*?)</font>", row_html), None][0],
        link_texts[1].strip(),
        ",".join(extract_cell_lines(row_html, "Native Language")),
        ",".join(extract_cell_lines(row_html, "Practicing Language")),
        links(row_html)[0].split("=")[-1],
    )
    return dict(zip(LISTING_FIELDS, values))
