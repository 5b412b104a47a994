"""Generate small random tables dense with edge cases and invalid data. All content is synthetic."""

import gzip
import random
from datetime import date, datetime, time, timedelta, timezone

from lingomart.schemas import LISTING_FIELDS, OPEN_END
from tests.support import markup

USER_IDS = [*range(1, 70), 0, -5, 2**63 - 1, -(2**63), 5_000_000_000]
NEW_USER_IDS = list(range(100, 125))
LANGUAGES = ["Elvish", "Dwarvish", "Orcish", "elvish", "Entish", "Ünï", "Old Elvish"]
RARE_LANGUAGES = [f"Dialect {number}" for number in range(30)]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    'say "hi", then\\',
    "two\r\nlines\n",
    "ends in\r",
    "\u00a0\tpadded\u3000",
    "\u200bzero width",
    "NULL",
    "\\N",
    "\uff5e",
    "😀",
]
COUNTRIES = [None, "", "Oz", "Oz", "oz", "Narnia, Upper"]
ID_TEXTS = [
    "7",
    " 8 ",
    "+9",
    "-3",
    "007",
    "",
    " ",
    "1.0",
    "1e3",
    "x",
    "\t4",
    "5\n",
    "٣",
    "9" * 19,
]
DATE_TEXTS = [
    None,
    "",
    "July 5, 2022",
    " JULY  05, 2022 ",
    "jul 5, 2022",
    "May 31, 2022",
    "2022-07-05",
    "2022-7-5",
    "2022-02-30",
    "February 29, 2023",
    "February 29, 2024",
    "Sept 5, 2022",
    "July 2022",
    "2022",
    "Today",
]


def tables(seed):
    rng = random.Random(seed)
    profiles = {
        user_id: [_make_profile(rng) for _ in range(3)]
        for user_id in USER_IDS + NEW_USER_IDS
    }
    profiles[None] = [_make_profile(rng)]
    dim = _make_dimension_rows(rng, profiles)
    facts = _facts(rng, dim)
    baseline = sum(fact["login_date"] == date(2022, 6, 19) for fact in facts)
    rerun_baseline = sum(fact["login_date"] == date(2022, 6, 18) for fact in facts)
    file_stamps = [
        _make_date(6, 28, offset)
        for offset in (0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 22)
    ]
    return {
        "dim_members": dim,
        "fct_logins": facts,
        "staged_listings": _run(rng, profiles, date(2022, 6, 20), rerun_baseline)
        + [
            row
            for file_stamp in file_stamps
            for row in _run(rng, profiles, file_stamp, rng.randrange(20, 60))
        ],
        "scraped_records": [_make_scraped_row(rng) for _ in range(200)],
        "landing_files": _make_landing_files(rng, profiles, baseline),
        "gzip_files": _make_gzip_files(rng, profiles),
        "result_pages": _make_result_pages(rng),
        "search_forms": _make_search_forms(rng),
        "crawl_runs": _make_crawl_runs(rng),
        "pages": [
            {"page_id": 1, "html": '<a href="x?a=1&amp;b=2">one<a href="">two</a>'},
            {"page_id": 2, "html": None},
        ],
        "member_contacts": [
            _make_contact(rng, contact_id) for contact_id in range(3000)
        ],
    }


def _make_date(month, day, offset=0):
    return date(2022, month, day) + timedelta(days=offset)


def _make_timestamp(day, hours):
    return datetime.combine(day, time(), timezone.utc) + timedelta(hours=hours)


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _make_language_list(rng):
    random_value = rng.random()
    if random_value < 0.03:
        return ",".join(rng.sample(LANGUAGES + RARE_LANGUAGES, 30))
    candidates = (
        RARE_LANGUAGES[:4] if random_value < 0.3 else LANGUAGES + ["", " Elvish "]
    )
    return _maybe_null(
        rng, ",".join(rng.choices(candidates, k=rng.choice([0, 1, 1, 1, 2, 2, 3, 5])))
    )


def _make_profile(rng):
    hobbies = " ".join(
        f"{rng.choice('abcdefghÉ')}{rng.choice('stuvwxyZ')}" for _ in range(5)
    )
    return {
        "name": rng.choice(TEXTS),
        "country": rng.choice(COUNTRIES),
        "native_language": _make_language_list(rng),
        "practicing_language": _make_language_list(rng),
        "description": rng.choice([hobbies, rng.choice(TEXTS)]),
        "image_url": rng.choice([None, "", "/a.jpg"]),
    }


def _make_dimension_rows(rng, profiles):
    boundary_dates = [
        _make_date(5, 15),
        _make_date(6, 12),
        _make_date(6, 13),
        _make_date(6, 18),
        _make_date(6, 19),
        _make_date(6, 27),
    ]
    version_ids = iter(rng.sample(range(1, 2000), 1000))
    versions = []
    for user_id in [*USER_IDS, None, None]:
        start_dates = sorted(
            rng.choice(
                [rng.choice(boundary_dates), _make_date(3, 20, rng.randrange(90))]
            )
            for _ in range(30 if user_id == 1 else rng.randrange(1, 6))
        )
        for start, next_start in zip(start_dates, [*start_dates[1:], None]):
            end = next_start - timedelta(days=1) if next_start else OPEN_END
            if rng.random() < 0.25:
                end = rng.choice(
                    [OPEN_END, start + timedelta(days=rng.randrange(-2, 30))]
                )
            versions.append(
                {
                    **rng.choice(profiles[user_id]),
                    "id": next(version_ids),
                    "user_id": user_id,
                    "is_current": _maybe_null(
                        rng, (end == OPEN_END) != (rng.random() < 0.05)
                    ),
                    "effective_date": _maybe_null(rng, start),
                    "expiration_date": _maybe_null(rng, end),
                }
            )
    return versions


def _facts(rng, dim):
    max_id = max(version["id"] for version in dim)
    version_ids = [version["id"] for version in dim] + [max_id + 1, max_id + 9000]
    login_dates = [
        _make_date(3, 28, offset)
        for offset in (*range(5), *range(40, 70), *range(71, 85), 88)
    ]
    logins = [(rng.choice(version_ids), rng.choice(login_dates)) for _ in range(1500)]
    return [
        {"id": version_id, "login_date": login_date}
        for version_id, login_date in logins
    ]


def _make_contact(rng, contact_id):
    user_ids = [*USER_IDS, None, *NEW_USER_IDS[:3], *[7] * 20]
    return {
        "contact_id": contact_id,
        "sender_id": rng.choice(user_ids),
        "receiver_id": rng.choice(user_ids),
        "sent_date": rng.choice(
            [None, *(_make_date(3, 28, offset) for offset in range(0, 110, 3))]
        ),
        "answered": rng.choice([None, True, False]),
    }


def _run(rng, profiles, file_stamp, n_business_day_rows):
    """Generate staging rows for one run, skewed so that about a third belong to one member."""
    other_day_offsets = [0, 0, 1, 1, 2, -2, -2, -3, -15, -40, -70, 4000, None]
    rows = []
    for offset in [-1] * n_business_day_rows + rng.choices(other_day_offsets, k=50):
        user_id = 1 if rng.random() < 0.33 else rng.choice(list(profiles))
        rows.append(
            {
                **rng.choice(profiles[user_id]),
                "file_stamp": file_stamp,
                "city": rng.choice(TEXTS),
                "user_id": user_id,
                "last_login": (
                    None if offset is None else file_stamp + timedelta(days=offset)
                ),
            }
        )
    return rows


def _make_scraped_row(rng):
    return {
        **{name: rng.choice(TEXTS[1:]) for name in LISTING_FIELDS},
        "file_stamp": _make_date(7, rng.choice([30, 31])),
        "description": rng.choice(TEXTS),
        "user_id": rng.choice(ID_TEXTS),
        "last_login": rng.choice(DATE_TEXTS),
    }


def _make_archive_rows(bodies_by_stamp):
    files = [
        (file_stamp, body)
        for file_stamp, bodies in bodies_by_stamp.items()
        for body in bodies
    ]
    return [
        {"file_id": file_id, "file_stamp": file_stamp, "uri": "same", "body": body}
        for file_id, (file_stamp, body) in enumerate(files, start=-1)
    ]


def _make_landing_files(rng, profiles, baseline):
    def make_csv(day, batch_size, line_terminator="\r\n"):
        return markup.landing_file(
            _run(rng, profiles, _make_date(6, day), batch_size), line_terminator
        )

    header = markup.CSV_HEADER + "\n"
    return _make_archive_rows(
        {
            _make_date(6, 21): [
                make_csv(21, baseline - 5),
                make_csv(21, 5, "\n")[:-1],
                "",
                "other,names\n",
            ],
            _make_date(6, 22): [make_csv(22, 500)],
            _make_date(6, 23): [make_csv(23, 30)],
            _make_date(6, 24): [
                make_csv(24, 20),
                header + "\n",
                header + ',,"open,,,,,,1\n,,,,,,,,2\n',
                header + ",,,,,,,,,\n,,,,Today,,,,abc\n" + ',,,,,,,,""\n',
            ],
            _make_date(6, 25): [make_csv(25, 40)],
            _make_date(6, 26): [""],
            _make_date(6, 28): [make_csv(28, 40)],
        }
    )


def _make_gzip_files(rng, profiles):
    def make_csv_bytes(day):
        return markup.landing_file(_run(rng, profiles, _make_date(7, day), 40)).encode()

    multi_member_payload = make_csv_bytes(22)
    return _make_archive_rows(
        {
            _make_date(7, 20): [gzip.compress(make_csv_bytes(20)), gzip.compress(b"")],
            _make_date(7, 21): [
                gzip.compress(make_csv_bytes(21)),
                gzip.compress(make_csv_bytes(21))[:-3],
            ],
            _make_date(7, 22): [
                gzip.compress(multi_member_payload[:999])
                + gzip.compress(multi_member_payload[999:])
            ],
            _make_date(7, 23): [gzip.compress(make_csv_bytes(23) + b",,\xff,,,,,,1\n")],
            _make_date(7, 24): [b""],
            _make_date(7, 25): [gzip.compress(b'h\n1,"",3\n\n1,2,3,4,5,6,7,8,9,10\n')],
            _make_date(7, 26): [gzip.compress(make_csv_bytes(26))],
        }
    )


def _make_result_pages(rng):
    pages = []
    for file_stamp in (_make_date(8, 1), _make_date(8, 3), _make_date(8, 4)):
        for search_id, country_code in enumerate(["7", "", "08", "x", "99"]):
            url = f"{markup.SEARCH_URL}?selCountry={country_code}&nRows=1%30"
            for page_no in [*range(1, 13), 0, 1, 3]:
                if rng.random() < 0.06:
                    continue
                days_since_login = [-1, 0, 1] if page_no < 9 else [1, 1, 2]
                rows = [
                    _make_result_row(rng, file_stamp, days_since_login)
                    for _ in range(rng.choice([0] + [2, 3] * 9))
                ]
                next_link = f"?selCountry={country_code}&nRows=1%30&Cnt={page_no + 1 if page_no < 12 else 10}"
                html = (
                    markup.result_page(rows, ["../back", next_link])
                    if file_stamp.day < 4
                    else None
                )
                pages.append(
                    {
                        "page_id": len(pages) * 7 % 1009,
                        "file_stamp": file_stamp,
                        "search_id": search_id,
                        "url": url if page_no == 1 else f"{url}&Cnt={page_no}",
                        "fetched_at": _make_timestamp(
                            file_stamp, rng.choice([25] * 20 + [39.99, 40])
                        ),
                        "html": _maybe_null(rng, html),
                    }
                )
    return pages


def _make_result_row(rng, file_stamp, days_since_login):
    login_date = file_stamp - timedelta(days=rng.choice(days_since_login))
    return markup.result_row(
        user_id=rng.choice([*map(str, USER_IDS + NEW_USER_IDS), ""]),
        name=rng.choice(["", *TEXTS[2:] * 3]),
        login=rng.choice([f"{login_date:%B %d, %Y}"] * 30 + [None, f" {login_date} "]),
        location=rng.choices(TEXTS[2:], k=rng.choice([0] + [1, 2, 3] * 10)),
        native=rng.choices([*LANGUAGES, " "], k=rng.randrange(3)),
        practised=rng.choices(LANGUAGES, k=rng.randrange(3)),
        description=rng.choice(TEXTS[1:]),
        image=rng.choice([None, "", "/a.jpg"]),
    )


def _make_search_forms(rng):
    country_labels = [None, "- All -", "Oz", " Oz", "Narnia & Co", "Mordor", "Gondor"]
    option_values = [None, "", "null", "7", "8", "007", "1234567890"]
    sort_labels = [None, "Name", " Login \n Date ", "Login Date"]
    return [
        {
            "form_id": form_id,
            "file_stamp": _make_date(7, 28, rng.randrange(7)),
            "url": markup.SEARCH_URL + rng.choice(["", "?old=1"]),
            "fetched_at": _make_timestamp(_make_date(8, 1), rng.randrange(2)),
            "html": _maybe_null(
                rng,
                markup.search_form(
                    [
                        (rng.choice(country_labels), rng.choice(option_values))
                        for _ in range(12)
                    ],
                    [
                        (rng.choice(sort_labels), rng.choice(option_values))
                        for _ in range(2)
                    ],
                ),
            ),
        }
        for form_id in range(20)
    ]


def _make_crawl_runs(rng):
    uris = [
        None,
        "",
        "s3://b",
        "s3://b/o#1?v=2",
        "/local/a%20b",
        "x?y://z/w",
        "file:///a://b",
    ]
    return [
        {
            "run_id": run_id,
            "interval_start": _make_timestamp(
                _make_date(11, 6), rng.choice([0, 8.5, 9.5, 15.99, 16, 23.9])
            ),
            "attempt": 1,
            "started_at": rng.choice(
                [None, _make_timestamp(_make_date(11, 7), rng.choice([1, 16]))]
            ),
            "export_uri": uris[run_id % len(uris)],
        }
        for run_id in range(30)
    ]
