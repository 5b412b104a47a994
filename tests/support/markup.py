"""Render synthetic HTML pages in the site's markup and CSV landing files for tests."""

from html import escape

from lingomart.schemas import LISTING_FIELDS

SEARCH_URL = "https://site.example/members/search.asp"
CSV_HEADER = ",".join(LISTING_FIELDS)


def result_row(
    user_id="1",
    name="Ann",
    login="August 1, 2022",
    location=("Oz", "Emerald"),
    native=("Elvish",),
    practised=("Dwarvish",),
    description="Hi",
    image="/p.jpg",
):
    link_tag = f'<a href="MemberInfo.asp?from=list&amp;id={escape(user_id)}">'
    image_tag = f'<img src="{escape(image)}">' if image is not None else ""
    login_html = (
        f"<small><font>{escape(login)}</font></small>" if login is not None else ""
    )
    return (
        f'<tr><td class="userdata">{link_tag} {image_tag}</a>{link_tag}{escape(name)}</a>{login_html}</td>\r\n'
        + _list_cell("Country(City)", location)
        + _list_cell("Native Language", native)
        + _list_cell("Practicing Language", practised)
        + f'<td data-th="Description"><span>{escape(description)}</span></td></tr>\r\n'
    )


def result_page(rows, links=()):
    pagination_html = "".join(
        f'<a class="Nav PageArrow" href="{escape(link)}">go</a>' for link in links
    )
    return f'<html><body><table class="Wide TblSrchResults">{"".join(rows)}</table>{pagination_html}</html>'


def search_form(country_options, sort_options):
    """Render a search form from ``(label, value)`` pairs. Either element may be None."""

    def render_options(options):
        return "".join(
            ("<option>" if value is None else f'<option value="{value}">')
            + f"{escape(label or '')}</option>"
            for label, value in options
        )

    return (
        f'<select id="selCountry">{render_options(country_options)}</select>'
        f"<select name='selOrder'>{render_options(sort_options)}</select>"
    )


def landing_file(rows, line_terminator="\r\n"):
    """Render rows as CSV, quoting all non-null values and writing nulls as empty fields."""

    def format_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = [
        CSV_HEADER,
        *(",".join(format_field(row[name]) for name in LISTING_FIELDS) for row in rows),
    ]
    return "".join(line + line_terminator for line in lines)


def _list_cell(heading, items):
    lines = "".join(f"<div>{escape(item)}</div>" for item in items)
    return f'<td data-th="{heading}"><table><tr><td>{lines}</td></tr></table></td>\r\n'
