"""Small edge-case tables. All data, including the mojibake, is synthetic.

Values are sampled from short lists so that ties, duplicates and collisions are common. The data is skewed:
site 1 has a third of the shifts, offers and changes.
"""

import json
import random
from datetime import timedelta

from sitecat.defaults import PULL_TIME
from sitecat.sources import schemas
from sitecat.sources.schemas import TableSpec
from tests.support import INF, NAN, parse_utc

SITE_IDS = [-(2**63), -5, 0, *range(1, 140), 2**63 - 1]
NAMES = [
    *(
        None,
        "",
        " ",
        "\t\xa0",
        "---",
        "a",
        "ab",
        "N/A",
        "Ã",
        "Ã± ☀",
        "Ã‘u",
        "ÃƒÂ±u",
        "Ã\x81vila",
        "Ã\x81â‚¬",
    ),
    *(
        "Clínica Sol",
        "CLÍNICA SOL",
        "ClÃ\xadnica Sol",
        " Clínica Sol",
        "Clinica  Sal",
        "Cli\u0301nica Sol",
    ),
    *(
        'Casa "Ulmo"; ala\\2\r\nsur',
        "Grupo ULM Norte",
        "Velmór 🩺",
        "x" * 300,
        "x" * 299 + "y",
        "#1\r",
    ),
    *(f"Centro de Salud {number}" for number in range(40)),
]
ADDRESSES = [
    None,
    "",
    "!!",
    "Calle Mayor, 1",
    "CALLE MAYOR 1",
    "Plaça\nNova",
    *(f"Ronda {n}" for n in range(25)),
]
CITIES = [
    None,
    "",
    " ",
    "Torvelán",
    "TORVELÁN",
    "TorvelÃ¡n",
    "Tor",
    "Gran Brunesca",
    "Brunesca",
    "a.c",
    "Lejos",
]
LISTS = [
    None,
    "",
    " , ,",
    "Urgencias",
    "\xa0Pediatría\t,Urgencias,Urgencias",
    "PediatrÃ\xada",
    "urgencias,Médico,\x1c",
]
EDGE_CASE_COORDINATES = [
    *(
        (None, None),
        (40.0, None),
        (NAN, -3.0),
        (NAN, NAN),
        (0.0, 0.0),
        (-0.0, 0.0),
        (1.0, 1.0),
        (INF, 1.0),
    ),
    *(
        (35.0, -10.0),
        (44.0, 5.0),
        (44.000001, 5.0),
        (100.0, -100.0),
        (-3.1, 40.7),
        (40.0, 0.0),
        (40.0, -0.0),
    ),
    *(
        (4074210.0, -312630.0),
        (40.7, -3126.0),
        (4.07e30, 2.0),
        (9999.0, 1.0),
        (407.0, 777.0),
        (407.0, -INF),
    ),
]
MAP_LINKS = [
    None,
    "",
    "x/@40.5,-3.25,15z",
    "@1,2/@40,-3",
    "@40.,-3",
    "@41,2.",
    "@ 40,-3",
    "%4040,-3",
    "@@36.5,-0.5.5",
]
CATEGORIES = [None, "", "ENF", "ENF", "TCAE", "TCAE", "enf", "MED"]
START_TIMES = [
    *(
        None,
        PULL_TIME,
        PULL_TIME + timedelta(microseconds=1),
        parse_utc("2025-01-15T06:00"),
        parse_utc("2025-02-03T21:00"),
    ),
    *(
        parse_utc(text)
        for text in (
            "2025-03-29T22:30",
            "2025-03-29T23:00",
            "2025-03-30T00:59:59",
            "2025-03-30T01:00",
        )
    ),
    *(
        parse_utc(text)
        for text in (
            "2025-06-01T00:00",
            "2025-06-01T08:00",
            "2025-10-25T22:00",
            "2025-10-26T00:30",
        )
    ),
]
DURATIONS = [
    None,
    *(timedelta(hours=hours) for hours in (-1, 0, 1, 1, 8, 8, 16, 24, 24.000001)),
]

SERVER_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"busy"',
        "[]",
        " [ ] ",
        "[{}]",
        "{}",
        "[1]",
        "[null]",
        '[{"id":1},[]]',
        "<h1>",
    ),
    *(
        '[{"id":1}',
        '[{"id":1}] x',
        '[{"id":1}]]',
        '[{"id":1}],"more":1',
        '[{"id":1}]}',
        "[{'id':1}]",
        '[{"id":01}]',
    ),
    *(
        '{"data":[]}',
        '{"data":{"rows":[]}}',
        '{"data":{"rows":[],"cols":[]}}',
        '{"data":{"rows":[[]],"cols":[]}}',
    ),
    '{"data":{"rows":[],"cols":[{"display_name":"Only Header"}]}}',
    '{"data":{"rows":[[1],[1,2]],"cols":[{"display_name":"id"}]}}',
    '{"data":{"rows":[null],"cols":[{"display_name":"id"}]}}',
    '{"data":{"rows":[[1]],"cols":[{"display_name":5}]}}',
    '{"data":{"rows":[[1]],"cols":["id"]}}',
    '\n{"x":1,"data":{"cols":[{"display_name":"ID"},{"display_name":"id","y":2}],"rows":[[1,2],[3,null]]}}\n',
    '[{"ID":1,"id":2},{"id":1,"ID":2},{"id":1,"id":3},{"\\u0069d":4,"name":"\\ud83e\\ude7a \\"x\\"\\n"}]',
    '[{"facility_id":null,"id":5,"Address Latitude":"40,5","latitude":40.5,"name":null,"public_name":"P"}]',
    '[{"id":1e2,"capacity":"1E1","salary_min":1e999,"external_id":123456789012345678901234567890}]',
]
FIELD_VALUES = [
    *(
        None,
        True,
        False,
        "true",
        7,
        -7,
        "7",
        "007",
        " 7",
        "+7",
        32.0,
        "32.0",
        32.5,
        "40,5",
        "NaN",
        "",
        1e-30,
    ),
    *(
        2**31,
        2**63 - 1,
        2**63,
        str(2**63 - 1),
        [1],
        {"a": 1},
        "PUBLISHED",
        "ENF",
        " España ",
        "2025-06-01",
    ),
    *(
        "2025-06-01T10:00:00Z",
        "2025-06-01 10:00:00",
        "2025-10-26T02:30:00.123456+01:00",
        "2025-06-01T10:00:00Z\n",
    ),
    *(
        "2025-02-30T10:00:00Z",
        "2025-06-01T24:00:00Z",
        "2025-06-01T10:00:00.1234567Z",
        "2025-06-01T10:00:00+0100",
    ),
]
CARDS = [
    *(
        None,
        "",
        "null",
        "[]",
        '[{"id":1}]',
        '"card"',
        "{}",
        '{"id":1',
        '{"id":1} x',
        '{"name":null,"id":null}',
    ),
    '{"id":"7","name":5,"description":[],"collection":"root","database_id":2.0,"table_id":true}',
    '{"id":7,"name":" HEALTHCARE Centro ","description":"","collection":{"name":""},"created_at":"then"}',
    '{"id":8,"name":"Clínica","description":"one\\r\\ntwo \\"2\\"","collection":[{"name":"x"}],"table_id":-1}',
    json.dumps(
        {
            "id": 9,
            "name": "Polyclinics",
            "description": "🩺" * 101,
            "collection": {"name": None},
        }
    ),
]
SITE_FILE_TEXTS = [
    *(
        "",
        "\ufeff",
        "\n\r\n",
        "id|name",
        "id|name\r\n",
        "id\n \n\n1.0.0\n",
        '""\n""\n',
        "|\n|\n||\n",
    ),
    '\ufeff"ID"| Public Name |Name|name\n32.0|P||last\n\n1|"a|b\r\n\r\n""c"""\r\nNone|"N/A"| N/A|x|extra\n7',
    "latitude|Address Latitude|longitude\n1|x| -3.5 \n.5||1e2\n+4.|nan|Infinity\n\t1||1d\n",
    *(
        'id\n"open',
        'id\nst"ray',
        'id\n"closed"early',
        'id\n "padded"',
        "id|name\n1|lone\rreturn\r",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[TableSpec, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_coordinates() -> tuple:
        clustered = (
            40.7 + rng.randrange(12) * 0.0003,
            -3.1 + rng.randrange(12) * 0.0004,
        )
        return choice(
            [
                choice(EDGE_CASE_COORDINATES),
                clustered,
                (rng.uniform(40.5, 40.9), rng.uniform(-3.3, -2.9)),
            ]
        )

    def random_facility_id() -> int | None:
        return choice([1, 1, 1, choice([None, 999]), *rng.sample(SITE_IDS, 5)])

    def make_site(site_id: int) -> dict:
        latitude, longitude = random_coordinates()
        return {
            "id": site_id,
            "name": choice([choice(NAMES), f"Hogar {site_id}"]),
            "facility_type": choice([None, "CLINIC", "HOSPITAL", "hospital"]),
            "address": choice(ADDRESSES),
            "address_city": choice(CITIES),
            "address_latitude": latitude,
            "address_longitude": longitude,
            "address_map_link": choice(MAP_LINKS),
            "avg_review_rating": choice([None, NAN, INF, 1e300, 4.5]),
            "specialization": choice(LISTS),
        }

    def make_shift(shift_id: int) -> dict:
        start = choice(START_TIMES)
        duration = choice(DURATIONS)
        return {
            "id": shift_id,
            "facility_id": random_facility_id(),
            "start_time_utc": start,
            "finish_time_utc": (
                None if duration is None else (start or PULL_TIME) + duration
            ),
            "status": choice(
                [
                    *["PUBLISHED"] * 6,
                    "FILLED",
                    "FILLED",
                    "EXPIRED",
                    "published",
                    "PUBLISHED ",
                    None,
                ]
            ),
            "external_visible": choice([True, True, True, True, False, None]),
            "specialization": choice([None, "", "ICU"]),
            "specialization_display_text": choice([None, "", "QuirÃ³fano"]),
            "category": choice(CATEGORIES),
            "capacity": choice([None, -1, 0, 1, 1, 2, 3, 2**31 - 1]),
            "facility_name": choice(NAMES),
        }

    def make_offer(offer_id: int) -> dict:
        return {
            "id": offer_id,
            "external_id": choice([None, "", "007", "N/A", "null"]),
            "facility_id": random_facility_id(),
            "category": choice(CATEGORIES),
            "skill": choice(LISTS),
            "contract_type": choice([None, "PERMANENT"]),
            "salary_min": choice(
                [None, NAN, INF, 0.0, -1.0, 10.0, 10.0, rng.uniform(5, 50)]
            ),
            "salary_max": choice([None, NAN, -INF, 1e-7]),
            "salary_period": choice([None, "HOUR", "YEAR", "hour"]),
            "status": choice(
                ["PUBLISHED", "PUBLISHED", "PUBLISHED", " PUBLISHED", None]
            ),
            "job_description": choice(
                [*NAMES[:26], "🩺" * 100, "🩺" * 101, '"', "\\", '\\"', ",\n"]
            ),
        }

    def make_correction(line_no: int) -> dict:
        latitude, longitude = random_coordinates()
        candidate_names = [
            *NAMES[:36],
            "Centro de Salu 7",
            "Centro de Salud 123",
            "clinica sol",
            "b",
            "x" * 298,
        ]
        return {
            "line_no": line_no * 3 - 50,
            "nombre_original": choice(candidate_names),
            "nombre_correcto": choice(candidate_names),
            "ciudad": choice(CITIES),
            "latitud_corregida": latitude,
            "longitud_corregida": longitude,
            "fuente_problema": choice([None, "", "a;b"]),
        }

    def make_geocoder_response(response_id: int) -> dict:
        site = choice(sites)
        lat = choice([40.7, 41, -80.25, 12.5])
        label = choice(["", "España\n"])
        hit = {
            "formatted_address": label,
            "geometry": {"location": {"lat": lat, "lng": -3.1}},
        }
        payload = {
            "status": "OK",
            "results": [hit, 5],
            "latitude": lat,
            "longitude": -3,
            "address": label,
        }
        invalid_overrides = [
            {"status": "ok"},
            {"results": []},
            {"results": [{}, hit]},
            {"results": hit},
        ]
        invalid_overrides += [
            {"latitude": "41"},
            {"longitude": None},
            {"longitude": True},
            {"address": 5},
        ]
        body = json.dumps(payload | choice([{}, choice(invalid_overrides)]))
        return {
            "response_id": response_id,
            "provider": choice(
                ["primary", "primary", "secondary", "secondary", "Primary"]
            ),
            "query_text": ", ".join(
                filter(None, [site["address"], site["address_city"], "Spain"])
            ),
            "requested_at": parse_utc("2025-02-10T23:59:59")
            + timedelta(seconds=rng.randrange(3)),
            "http_status": choice([200, 200, 200, 500, None]),
            "body": choice(
                [body, body, choice([None, "null", body[:-1], body + "}", f"[{body}]"])]
            ),
        }

    def make_response_body(table: TableSpec, rows: list[dict]) -> str:
        if rng.random() < 0.5:
            return json.dumps(
                [_to_json_row(row) for row in rng.sample(rows, 12)],
                ensure_ascii=choice([True, False]),
            )
        field_names = [
            *table.columns,
            *(name for names in table.spellings.values() for name in names),
            "extra",
        ]
        names = [
            choice([name, name.replace("_", " ").title()])
            for name in rng.choices(field_names, k=12)
        ]
        values = [rng.choices(FIELD_VALUES, k=len(names)) for _ in range(12)]
        tabular = {
            "data": {"rows": values, "cols": [{"display_name": name} for name in names]}
        }
        return json.dumps(
            choice([tabular, [dict(zip(names, row, strict=True)) for row in values]])
        )

    def make_change_feed(make_row, ids: list[int], count: int) -> list[dict]:
        feed = []
        for change_id in rng.sample(range(count), count):
            changed_at = PULL_TIME + timedelta(
                minutes=15 * rng.randrange(80), microseconds=choice([0, 0, 0, 1])
            )
            metadata = {
                "change_id": change_id,
                "changed_at": changed_at,
                "landed_at": changed_at + timedelta(seconds=choice([5, 3600, 3601])),
                "is_deleted": rng.random() < 0.15,
            }
            unchanged = feed and rng.random() < 0.3
            feed.append(
                (feed[-1] if unchanged else make_row(choice([1, *rng.sample(ids, 2)])))
                | metadata
            )
        return add_duplicates(feed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [choice(rows)] * 30
        return rng.sample(all_rows, len(all_rows))

    sites = [make_site(site_id) for site_id in SITE_IDS]
    shifts = [
        make_shift(shift_id) for shift_id in (-(2**63), *range(-3, 500), 2**63 - 1)
    ]
    offers = [make_offer(offer_id) for offer_id in range(-3, 250)]
    source_tables = [
        (schemas.FACILITIES, sites),
        (schemas.SHIFTS, shifts),
        (schemas.OFFERS, offers),
    ]
    bodies = [
        (table.name, make_response_body(table, rows))
        for table, rows in source_tables
        for _ in range(20)
    ]
    bodies += [
        (name, body)
        for name in ("facilities", "shifts", "offers", "other")
        for body in SERVER_BODIES
    ]
    centroids = [
        ("gran brunesca vieja", 41.0),
        ("brunesca", 40.7),
        ("torvelán", 40.7),
        ("brunesca", 42.0),
        ("abc", 28.1),
    ]
    return {
        schemas.FACILITIES: sites,
        schemas.SHIFTS: add_duplicates(shifts),
        schemas.OFFERS: add_duplicates(offers),
        schemas.CORRECTIONS: [
            make_correction(line_no) for line_no in rng.sample(range(70), 70)
        ],
        schemas.GEOCODER_RESPONSES: [
            make_geocoder_response(response_id) for response_id in range(260)
        ],
        schemas.CITY_CENTROIDS: [
            {"seq": seq, "city": city, "lat": lat, "lon": choice([-3.1, -0.3, 356.95])}
            for seq, (city, lat) in enumerate(centroids)
        ][::-1],
        schemas.BRAND_KEYWORDS: [
            {"seq": seq, "keyword": keyword, "brand": f"Brand {seq % 3}"}
            for seq, keyword in enumerate(
                ["ulm", "grupo ulm", "velmór", "SOL", ".", "salud 1", "\\2"]
            )
        ][::-1],
        schemas.QUESTION_RESPONSES: [
            {
                "response_id": response_id,
                "dataset": dataset,
                "fetched_at": PULL_TIME + timedelta(minutes=rng.randrange(99)),
                "http_status": choice([*[200] * 12, 504, None]),
                "body": body,
            }
            for response_id, (dataset, body) in enumerate(
                rng.sample(bodies, len(bodies))
            )
        ],
        schemas.QUESTION_CARDS: [
            {"card_no": -7 * n, "card": card} for n, card in enumerate(CARDS * 2)
        ],
        schemas.SITE_FILES: [
            {"file_id": file_id, "sep": sep, "content": text.replace("|", sep)}
            for file_id, (sep, text) in enumerate(
                (sep, text) for sep in ",;|" for text in SITE_FILE_TEXTS
            )
        ],
        schemas.FACILITY_CHANGES: make_change_feed(
            make_site, [*SITE_IDS[:40], 500, 501], 150
        ),
        schemas.SHIFT_CHANGES: make_change_feed(
            make_shift, [*range(60), 900, 901], 400
        ),
    }


def _to_json_row(row: dict) -> dict:
    """Convert a row to the server's JSON format: timestamps become strings, NaN and infinity become null."""
    return json.loads(json.dumps(row, default=str), parse_constant=lambda _: None)
