"""Tests for URL resolution, using examples from RFC 3986 section 5.4 and implied edge cases."""

import pytest

from lingomart.crawl.links import resolve_url


@pytest.mark.parametrize(
    "link, expected",
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        (";x", "http://a/b/c/;x"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("./g/.", "http://a/b/c/g/"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("?", "http://a/b/c/d;p?"),
        ("https://x/y/../z#", "https://x/z#"),
    ],
)
def test_resolves_links_against_base_url(link, expected):
    assert resolve_url("http://a/b/c/d;p?q", link) == expected


def test_empty_segments_and_empty_base_path():
    assert resolve_url("http://h/a//b/", "c") == "http://h/a//b/c"
    assert resolve_url("http://h/a//b/", "../../c") == "http://h/a/c"
    assert resolve_url("http://h?q#f", "c") == "http://h/c"
