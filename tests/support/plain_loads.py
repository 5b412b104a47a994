"""Sequential pure-Python reference implementations of CSV ingestion and the daily loads."""

import gzip
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

from lingomart.schemas import LISTING_FIELDS, OPEN_END, TEXT_FIELDS, TRACKED_FIELDS

DAY = timedelta(days=1)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def read_csv(text):
    """Parse CSV text into ``(fields, quotes_closed)`` records."""
    records = []
    fields = []
    value = None
    in_quotes = False
    pos = 0
    while pos < len(text):
        char, char_pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes and char_pair == '""':
            value, pos = value + '"', pos + 1
        elif char == '"':
            value, in_quotes = value or "", not in_quotes
        elif in_quotes or (char not in ",\n" and char_pair != "\r\n"):
            value = (value or "") + char
        elif char != "\r":
            fields, value = [*fields, value], None
            if char == "\n":
                records, fields = records + [(fields, True)], []
    if fields or value is not None:
        records.append(([*fields, value], not in_quotes))
    return records


def decode_file(body):
    """Return the text of an uncompressed or gzip file, or None if it is corrupt."""
    if isinstance(body, str):
        return body
    try:
        return gzip.decompress(body).decode() if body else None
    except (EOFError, OSError, UnicodeDecodeError):
        return None


def read_id(text):
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    return None


def read_date(text):
    text = re.sub(" +", " ", text or "").strip(" ")
    if re.fullmatch(r"\d{4}-\d\d-\d\d|\w+ \d\d?, \d{4}", text):
        for date_format in ("%Y-%m-%d", "%B %d, %Y", "%b %d, %Y"):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


def find_invalid_fields(fields, quotes_closed=True):
    if not quotes_closed or len(fields) != len(LISTING_FIELDS):
        return {"shape"}
    row = dict(zip(LISTING_FIELDS, fields))
    checks = {"id": (row["user_id"], read_id), "date": (row["last_login"], read_date)}
    return {
        name
        for name, (text, parse) in checks.items()
        if text is not None and parse(text) is None
    }


def parse_run(file_stamp, records):
    """Parse a run into staging rows, or return None to reject it if any record is invalid."""
    if any(find_invalid_fields(*record) for record in records):
        return None
    rows = [
        dict(zip(LISTING_FIELDS, fields), file_stamp=file_stamp)
        for fields, _ in records
    ]
    for row in rows:
        row.update(
            user_id=read_id(row["user_id"]), last_login=read_date(row["last_login"])
        )
    return rows


def ingest(files):
    """Apply ``parse_run`` to each file stamp in an archive table, oldest first."""
    runs = {}
    for (file_stamp,), run_files in sorted(group_rows(files, "file_stamp").items()):
        texts = [decode_file(file["body"]) for file in run_files]
        indexed_records = (
            pair for text in texts for pair in enumerate(read_csv(text or ""))
        )
        records = [
            record for index, record in indexed_records if index or not record[1]
        ]
        runs[file_stamp] = None if None in texts else parse_run(file_stamp, records)
    return runs


def group_listings_by_stamp(listings):
    return {
        file_stamp: rows
        for (file_stamp,), rows in sorted(group_rows(listings, "file_stamp").items())
    }


class ReferenceWarehouse:
    """In-memory SCD Type 2 warehouse.

    New surrogate keys come from a reserved high range; ``versions`` masks them as None.
    """

    _FIRST_NEW_ID = 10**15

    def __init__(self, dim=(), facts=()):
        self.dim = [dict(version) for version in dim]
        self.facts = [(fact["id"], fact["login_date"]) for fact in facts]
        self._ids = count(self._FIRST_NEW_ID)

    def load(self, file_stamp, rows, checked=True):
        """Load a run and return its load report row."""
        day = file_stamp - DAY
        status = "rejected"
        batch_size = None
        baseline = None
        if rows is not None:
            batch = [row for row in rows if row["last_login"] == day]
            batch_size = len(batch)
            baseline = sum(login_date == day - DAY for _, login_date in self.facts)
            within_tolerance = 9 * baseline <= 10 * batch_size <= 11 * baseline
            status = (
                "no_baseline"
                if baseline == 0
                else "pass" if within_tolerance else "fail"
            )
            if status != "fail" or not checked:
                self.merge(day, batch)
                batch_user_ids = {row["user_id"] for row in batch} - {None}
                self.facts = [fact for fact in self.facts if fact[1] != day] + [
                    (v["id"], day)
                    for v in self.dim
                    if v["is_current"] and v["user_id"] in batch_user_ids
                ]
        return {
            "file_stamp": file_stamp,
            "status": status,
            "batch_rows": batch_size,
            "baseline": baseline,
            "dim_rows": len(self.dim),
            "current_rows": sum(version["is_current"] is True for version in self.dim),
            "fact_rows": len(self.facts),
        }

    def merge(self, day, rows):
        self.dim = [
            v for v in self.dim if not v["effective_date"] or v["effective_date"] < day
        ]
        for version in self.dim:
            if version["expiration_date"] and version["expiration_date"] >= day - DAY:
                version.update(is_current=True, expiration_date=OPEN_END)
        current_versions = group_rows(
            [v for v in self.dim if v["is_current"]], "user_id"
        )
        batch = [
            row
            for row in rows
            if row["last_login"] == day and row["user_id"] is not None
        ]
        for member_key, listings in group_rows(batch, "user_id").items():
            row = min(
                listings,
                key=lambda r: [(r[name] is None, r[name]) for name in TEXT_FIELDS],
            )
            if _get_tracked_fields(row) in map(
                _get_tracked_fields, current_versions[member_key]
            ):
                continue
            for version in current_versions[member_key]:
                version.update(is_current=False, expiration_date=day - DAY)
            self.dim.append(
                {
                    **{
                        name: row[name]
                        for name in ("user_id", "description", "image_url")
                    },
                    **_get_tracked_fields(row),
                    "id": next(self._ids),
                    "is_current": True,
                    "effective_date": day,
                    "expiration_date": OPEN_END,
                }
            )

    def versions(self):
        """Yield each dimension version with the login dates of its fact rows."""
        login_dates_by_id = defaultdict(list)
        for version_id, login_date in self.facts:
            login_dates_by_id[version_id].append(login_date)
        for version in self.dim:
            masked_id = version["id"] if version["id"] < self._FIRST_NEW_ID else None
            yield {**version, "id": masked_id}, login_dates_by_id[version["id"]]


def _get_tracked_fields(row):
    return {name: row[name] or "" for name in TRACKED_FIELDS}
