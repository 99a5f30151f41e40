"""Generate small versions of all input tables from a limited set of mostly edge-case values.

All people, addresses and malformed strings are synthetic. Because the values have low
cardinality, name collisions, duplicate ids and tied scores are far more common than in real data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollmatch.schemas import PAIR_CONTACT_SOURCES, PAIR_VOTER_SOURCES, REGISTRY_COLUMNS
from rollmatch.sources.pages import SIGNUP_KEYS
from tests.helpers import raw_line

MISSING = [None, ""]
FIRST_NAMES = [
    "ROBERT",
    "Robert",
    "Bob",
    "ROB",
    " bob\t",
    "ANA",
    "Ána",
    "NAN",
    "ZOE",
    " ",
    *MISSING,
]
LAST_NAMES = [
    *"LOPEZ|Lopez|LOPEZ-DIAZ|LOPEX|LOPEZ\xa0|LI|WILLIAMS|Muñoz|NULL".split("|"),
    *MISSING,
]
RARE_NAMES = ["OPEZ", "LOPE", "MUNOZ", "LIU", "QUILL", "Щукин", "L🌻"]
HOUSES = ["12", "12", "12", "012", "12a", "37-12", "7", *MISSING]
STREETS = [
    *"EAST 117 STREET|e 117th St|MAIN ST|Main  Street |MAIN ST.|AVENUE A| ST".split(
        "|"
    ),
    *MISSING,
]
UNITS = ["4C", "Apt. 4-c", "Apt Unit 4C", "PH", "B", "#2", "2", "-", None, *MISSING]
ZIPS = [
    "11207",
    "11207",
    "11207",
    "11207-1234",
    "10035.0",
    "7030",
    "1001a",
    "1001A",
    " 1120",
    *MISSING,
]
COUNTIES = ["24", "24", "31", "41", "43", "60", "03", " 24", *MISSING]
STATUSES = ["Unsure", "Democrat", " democrat", "Other", "WFP", "Not Registered"]
HISTORY_ENTRIES = [
    "20241105 GE(P)",
    "2024 General Election",
    "\xa02022 pr",
    "2020 PP",
    "202411 GE",
    "2019  GE",
    "",
]
DISTRICTS = ["54", "055", *MISSING]
PARTIES = ["DEM", "dem", "BLK", "WOR", "REP", "OTH", "CON", *MISSING]
FREE_TEXT = [
    'say "hi", then',
    "C\\O DESK",
    'ends in \\"',
    "#1",
    "NA",
    " ",
    None,
    None,
    *MISSING,
]
START = datetime(2025, 5, 1, tzinfo=UTC)


class _DataGenerator(random.Random):
    def moment(self) -> datetime:
        return START + timedelta(minutes=30 * self.randrange(9))

    def voter_id(self) -> str:
        return self.choice(["V{}"] * 16 + ["v{}", " V{}", ""]).format(
            self.randrange(220)
        )

    def address(self) -> str | None:
        separator = self.choice([" ", " ", " ", "\t", "\xa0 "])
        line = f"{self.choice(HOUSES) or ''}{separator}{self.choice(STREETS) or ''}"
        return self.choice([line] * 9 + [f"{line}\nrear door", *MISSING])

    def email(self) -> str | None:
        valid_email = self.choice(["p{}@mail.test", " P{}@MAIL.test\t"]).format(
            self.randrange(150)
        )
        return self.choice([valid_email] * 6 + ["none@mail.test", " ", *MISSING])

    def phone(self) -> str | None:
        valid_phone = self.choice(["+1 (100) 555-0{:03d}", "1005550{:03d}"]).format(
            self.randrange(150)
        )
        return self.choice([valid_phone] * 6 + ["000-000-0000", "555-01", *MISSING])

    def voter(self) -> dict:
        choices = {
            "lastname": LAST_NAMES,
            "firstname": FIRST_NAMES,
            "raddnumber": HOUSES,
            "rstreetname": STREETS,
            "rapartment": UNITS,
            "rzip5": ZIPS,
            "mailadd1": FREE_TEXT,
            "dob": ["19700101", "19700101", "19800202", "18500101", "1970010", None],
            "enrollment": PARTIES,
            "countycode": COUNTIES,
            "prevaddress": [self.address(), f"{self.address()}, TOWN 10001"],
            "prevname": ["LOPEZ", "lopez , ANA", "LI", ",", *MISSING],
            "regdate": ["20200101", "20210101", *MISSING],
            "status": ["A", "A", "P", "p", None],
            "voterhistory": FREE_TEXT,
        }
        values = {
            name: self.choice(choices.get(name, [None])) for name in REGISTRY_COLUMNS
        }
        row_rng = random.Random(str(values))
        history = row_rng.choice(
            [values["voterhistory"], ";".join(row_rng.choices(HISTORY_ENTRIES, k=4))]
        )
        return values | {
            "sboeid": self.voter_id(),
            "voterhistory": history,
            "ad": row_rng.choice(DISTRICTS),
        }

    def contact(self, voter: dict) -> dict:
        status = random.Random(str(voter)).choice(STATUSES)
        boe_id = self.choice([voter["sboeid"]] * 4 + [self.voter_id(), "X1"])
        return {
            "contact_id": self.randrange(-3, 400),
            "contact_first_name": self.choice(
                [voter["firstname"], self.choice(FIRST_NAMES)]
            ),
            "contact_last_name": self.choice(
                [voter["lastname"]] * 4 + [self.choice(RARE_NAMES)]
            ),
            "contact_phone_number": self.phone(),
            "contact_email": self.email(),
            "contact_address1": self.address(),
            "contact_address2": self.choice(UNITS),
            "contact_city": self.choice(FREE_TEXT),
            "contact_state": self.choice(["NY", *MISSING]),
            "contact_zip5": self.choice(
                [voter["rzip5"], voter["rzip5"], self.choice(ZIPS), "10001"]
            ),
            "contact_registration_status": self.choice(["Unsure", *MISSING]) and status,
            "contact_boe_id": self.choice([None, None, boe_id]),
        }

    def signup(self) -> dict:
        names = self.choice(FIRST_NAMES), self.choice(LAST_NAMES)
        address_fields = self.choice(FREE_TEXT), None, "NY", self.choice(ZIPS)
        return dict(
            zip(
                SIGNUP_KEYS,
                (*names, self.phone(), self.email(), self.address(), *address_fields),
            )
        )

    def line(self) -> bytes:
        valid = raw_line(**self.voter()).replace(b"\n", b" ")
        malformed = [
            b"",
            b"  ",
            valid[:40],
            valid[:-1],
            valid + b",",
            valid + b"," + valid,
            b"," * 46,
        ]
        return self.choice([valid] * 20 + malformed)

    def property(self, label: str | None):
        return self.choice(
            [
                label,
                label,
                [{"label": label}, {"label": "x"}],
                [],
                [{"value": 1}],
                7,
                None,
            ]
        )

    def nested_record(self, contact: dict) -> dict:
        address = {
            key: contact[f"contact_{key}"]
            for key in ("address1", "address2", "city", "state")
        }
        properties = {
            "registration-status": self.property("Unsure"),
            "boe-state-file-id": self.property(contact["contact_boe_id"]),
            "dues paid.2025": self.choice([True, 1.5, "[1]", None]),
        }
        keys = ("first_name", "last_name", "phone_number", "email")
        record = {key: contact[f"contact_{key}"] for key in keys}
        zip_code = self.choice([contact["contact_zip5"], 11207, 10035.0])
        return self.without_some(
            record
            | {
                "id": self.choice([contact["contact_id"]] * 12 + [None, "12", 1.5]),
                "address": self.choice([address | {"zip_code": zip_code}] * 9 + [None]),
                "custom_user_properties": self.choice(
                    [self.without_some(properties)] * 9 + [None]
                ),
            }
        )

    def without_some(self, record: dict) -> dict:
        return {key: value for key, value in record.items() if self.random() > 0.05}

    def pages(self, key: str, record_factory) -> list[dict]:
        """Generate API pages in random order from (offset, record count or invalid body) specs."""
        truncated = f'{{"{key}":[],"m":{{"'
        null_records = f'{{"{key}":null}}'
        concatenated = f'{{"{key}":[]}}{{}}'
        downloads = [
            [(0, 100), (100, 70), (200, truncated), (200, 100), (300, 5), (400, 0)],
            [(0, 4), (0, 3), (100, 0), (200, 2), (300, 0)],
            [(0, None), (100, 6), (150, 1), (300, concatenated), (400, 2), (450, 0)],
            [(0, 5), (100, "<html>"), (200, 3), (200, 0)],
            [(0, null_records), (0, "[]")],
            [(0, 0)],
        ]
        responses = [
            (download_id, *page)
            for download_id, pages in enumerate(downloads)
            for page in pages
        ]
        self.shuffle(responses)

        def build_body(content):
            is_record_count = isinstance(content, int)
            return (
                json.dumps({key: [record_factory() for _ in range(content)]})
                if is_record_count
                else content
            )

        return [
            {
                "page_id": page_id,
                "download_id": download_id,
                "page_offset": offset,
                "fetched_at": self.moment(),
                "http_status": self.choice([200, 500, None]),
                "response_body": build_body(content),
            }
            for page_id, (download_id, offset, content) in enumerate(responses)
        ]

    def pair(self, pair_id: int, contact: dict, voter: dict) -> dict:
        return {
            "pair_id": pair_id,
            "contact_id": contact["contact_id"],
            **{name: contact[source] for name, source in PAIR_CONTACT_SOURCES.items()},
            **{name: voter[source] for name, source in PAIR_VOTER_SOURCES.items()},
            "proposed_at": self.moment(),
            "is_match": self.choice(
                [contact["contact_last_name"] == voter["lastname"], True, False, None]
            ),
        }

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)


def _get_column_type(name: str) -> pa.DataType:
    if name in (
        "line_id",
        "line_no",
        "contact_id",
        "page_id",
        "download_id",
        "page_offset",
        "pair_id",
    ):
        return pa.int64()
    if name.endswith("_at"):
        return pa.timestamp("us", "UTC")
    return {
        "raw_line": pa.binary(),
        "http_status": pa.int32(),
        "is_match": pa.bool_(),
    }.get(name, pa.string())


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _DataGenerator(seed)
    voters = generator.with_repeats([generator.voter() for _ in range(320)])
    contacts = generator.with_repeats(
        [generator.contact(generator.choice(voters)) for _ in range(200)]
    )
    pairs = generator.with_repeats(
        [(generator.choice(contacts), generator.choice(voters)) for _ in range(600)]
    )
    nicknames = [
        ("robert", "bob"),
        ("BOB ", "Robert"),
        ("robert", "rob"),
        ("ana", "ana"),
        ("ana", None),
    ]
    tables = {
        "voters": voters,
        "contacts": contacts,
        "signups": generator.with_repeats([generator.signup() for _ in range(80)]),
        "review_pairs": [
            generator.pair(pair_id, *pair) for pair_id, pair in enumerate(pairs)
        ],
        "nicknames": [
            {"given_name": given_name, "nickname": nickname}
            for given_name, nickname in nicknames
        ],
        "voter_file_lines": [
            {
                "line_id": line_id,
                "file_name": "delivery.txt",
                "line_no": line_id + 1,
                "issued_at": generator.moment(),
                "raw_line": generator.line(),
            }
            for line_id in range(260)
        ],
        "contact_pages": generator.pages(
            "data",
            lambda: generator.nested_record(
                generator.contact(generator.choice(voters))
            ),
        ),
        "signup_pages": generator.pages(
            "list",
            lambda: generator.without_some(
                dict(zip(SIGNUP_KEYS.values(), generator.signup().values()))
            ),
        ),
    }
    for name, rows in tables.items():
        schema = pa.schema((column, _get_column_type(column)) for column in rows[0])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
