"""Resolve links per RFC 3986, section 5.2. ``urljoin`` drops empty segments and empty queries."""

import re

# Captures the scheme, authority, path, query and fragment, each with its delimiter.
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def resolve_url(base: str, link: str) -> str:
    scheme, authority, path, query, fragment = _URL_PARTS.fullmatch(link).groups("")
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS.fullmatch(
        base
    ).groups("")
    if not scheme and not authority:
        if not path:
            return (
                base_scheme
                + base_authority
                + base_path
                + (query or base_query)
                + fragment
            )
        authority = base_authority
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or ("/" if authority else "")) + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    resolved = []
    segments = path.removeprefix("/").split("/")
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return root + "/".join([*resolved, ""] if segments[-1] in (".", "..") else resolved)
