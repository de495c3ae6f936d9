"""Small edge-case datasets for every table.

Values are drawn from short lists of boundary cases, so nulls, ties and duplicates are common, and
each event log has a hot key with about a third of the rows. All names, passwords and malformed
files are synthetic test data.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from sparkledger.sources import catalog
from sparkledger.sources.tables import TableSpec
from tests.support import timestamp_at, write_table

NOW = datetime(2025, 7, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)

NAMES = [
    None,
    "",
    " ",
    "Asha Rao",
    "asha rao ",
    "Asha Roa",
    "Ashaa Rao",
    "sha Rao",
    "Ásha Rao",
    'Li "Lee", Wu',
    "two\nlines",
    "x" * 50,
    "x" * 51,
    "é" * 25,
    "é" * 26,
    "😀",
    "a",
]
MONEY_VALUES = [
    None,
    0,
    "0.00000001",
    "0.00000050",
    "-0.00000050",
    "0.5",
    -100,
    40,
    4999,
    5000,
    10000,
    "10000.00000001",
    25000,
    "123456789012.12345678",
]
AMOUNTS = [
    None,
    0,
    -300,
    "0.00000001",
    "12.25",
    40,
    40,
    1000,
    1000,
    2500,
    5000,
    9000,
    10**12,
]
COUNTRY_CODES = ["IND", "ind", "DEU", "JPN", "NUL"]
NUMBERS = [None, "", "007", "7", " 7", "a/b", "Ab", "ab", "0123", "0124", "0125"]
PASSWORDS = {
    "ann": "pw-1",
    "Ann": "a:colon",
    "bob": "",
    "zoë": "päss",
    "": "anon",
    "locked": "x",
}

XML_EDGE_CASES = [
    None,
    "",
    "timed out",
    '{"error": "busy"}',
    "<beans/>",
    "<error>busy</error>",
    "<beans>",
    "<beans/><beans/>",
    "<beans></beans>trailing",
    "<beans>&unknown;</beans>",
]
JSON_EDGE_CASES = [
    None,
    "",
    "[]",
    "null",
    "timed out",
    '{"id": 1}',
    "[1]",
    "[null]",
    '[{"id": 1}, 2]',
    '[{"id": 1}] trailing',
    '[{"id": 1}][]',
    '[{"id": 1}],[]',
    "[{'id': 1}]",
    '[[{"id": 1}]]',
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    for name, rows in generate_edge_case_rows(seed).items():
        write_table(folder, get_table_spec(name), rows)
    return str(folder)


def get_table_spec(name: str) -> TableSpec:
    return next(spec for spec in catalog.TABLES if spec.name == name)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    choice = generator.choice
    return {
        "bank_customers": [(key, *generator.customer_values()) for key in range(1, 81)],
        "bank_accounts": [generator.account(key) for key in range(-2, 38)],
        "loans": [generator.loan(key) for key in range(150)],
        "employees": [generator.employee(key) for key in range(300)],
        "countries": [
            (
                code,
                choice(NAMES[:5]),
                choice([None, 0, -1, 7, 2**33]),
                choice(NAMES),
                choice(NAMES),
            )
            for code in COUNTRY_CODES
        ],
        "app_users": [generator.user(name) for name in PASSWORDS],
        "squads": [generator.squad(key) for key in range(30)],
        "landed_files": [generator.landed_file(key) for key in range(320)],
        "transfers": generator.log(700, generator.transfer),
        "customer_feed": generator.log(400, generator.change),
        "api_requests": generator.log(900, generator.request),
        "ui_events": generator.log(900, generator.press),
    }


def make_basic_auth_header(credentials: str | bytes) -> str:
    raw = credentials.encode() if isinstance(credentials, str) else credentials
    return "Basic " + base64.b64encode(raw).decode()


class _EdgeCaseGenerator(Random):
    def skewed(self, hot_key: int, upper_bound: int) -> int | None:
        """Return `hot_key` (33%), None (4%), or a random ID that may have no matching record."""
        return self.choices(
            [hot_key, None, self.randrange(-3, upper_bound)], [33, 4, 63]
        )[0]

    def some(self, factory: Callable[[], object], max_size: int) -> list:
        return [factory() for _ in range(self.randrange(max_size + 1))]

    def log(self, size: int, make_payload: Callable[[], tuple]) -> list[tuple]:
        """Generate shuffled event rows with tied and boundary timestamps and many duplicates."""
        rows = []
        for key in self.sample(range(10 * size), size):
            event_time = timestamp_at(
                days=self.choice([0, 1, 31, 90, 92]),
                minutes=self.choice([0, 1, 5, 31, 60]),
            )
            event_time += self.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
            delay = timedelta(hours=self.choice([0, 0, 0, -1, 2, 3, 200]))
            rows.append(
                (
                    key,
                    event_time,
                    (event_time + delay).replace(microsecond=0),
                    *make_payload(),
                )
            )
        rows += self.choices(rows, k=size // 10) + [rows[0]] * (size // 10)
        return self.sample(rows, len(rows))

    def customer_values(self) -> tuple:
        choice = self.choice
        flag = choice([None, "", "Y", "N", "y", "Yes", "é"])
        country = choice([None, "", *COUNTRY_CODES[:3]])
        return (
            choice(NAMES),
            choice([None, 60, 61, 61]),
            choice(MONEY_VALUES),
            choice(MONEY_VALUES),
            flag,
            country,
        )

    def account(self, key: int) -> tuple:
        choice = self.choice
        account_type = choice(
            [None, "savings", "savings", "Savings", "savings ", "current"]
        )
        return (
            key,
            choice(NUMBERS),
            self.skewed(7, 90),
            choice(NAMES),
            account_type,
            choice(MONEY_VALUES),
        )

    def loan(self, key: int) -> tuple:
        choice = self.choice
        due = (
            NOW
            + timedelta(days=choice([-200, -90, -30, 0, 30, 214]))
            + choice([0, 1, -1]) * ONE_MICROSECOND
        )
        terms = choice([None, 0, 9000, 400000]), choice([None, 0, -5, 3258, 800])
        return (
            key,
            choice(NUMBERS),
            self.skewed(7, 90),
            choice(NAMES),
            choice([None, "", "car", "Car"]),
            *terms,
            choice([None, 0, 1, 18, 600, 601]),
            choice([None, due, due, due]),
            self.choices([None, False, True], [3, 16, 1])[0],
        )

    def employee(self, key: int) -> tuple:
        department = self.choice(
            ["HR", "HR", "HR", None, "", "hr", "HR ", "d" * 30, "d" * 31]
        )
        return key, self.choice(NAMES), department, self.choice(MONEY_VALUES)

    def user(self, name: str) -> tuple:
        digest = (
            None
            if name == "locked"
            else hashlib.sha256(PASSWORDS[name].encode()).hexdigest()
        )
        roles = {
            "ann": [None, "USER"],
            "Ann": ["ADMIN", None],
            "bob": None,
            "zoë": ["user"],
        }
        return name, digest, roles.get(name, []), self.skewed(7, 9)

    def squad(self, key: int) -> tuple:
        def make_player() -> dict | None:
            entry = {
                "player_name": self.choice(NAMES),
                "score": self.choice([None, -1, 70, 71]),
            }
            return self.choice([None, entry, entry, entry])

        lists = [
            self.some(make_player, 12),
            *[self.some(lambda: self.choice(NAMES), 6) for _ in "ab"],
        ]
        return key, *[
            self.choice([None, entries, entries, entries]) for entries in lists
        ]

    def transfer(self) -> tuple:
        return self.skewed(3, 30), self.skewed(3, 30), self.choice(AMOUNTS)

    def change(self) -> tuple:
        change_type = self.choice(
            ["save", "save", "save", "delete", "delete", "SAVE", None]
        )
        values = self.choice(
            [(None,) * 6, self.customer_values(), self.customer_values()]
        )
        return change_type, self.skewed(7, 120), *values

    def request(self) -> tuple:
        name = self.choice(["ann", "ann", *PASSWORDS])
        valid = make_basic_auth_header(f"{name}:{PASSWORDS[name]}")
        invalid = [
            None,
            "",
            "Basic ",
            "Bearer abc",
            valid.lower(),
            valid + "\n",
            valid + "=",
            "Basic A",
            valid.replace(" ", "  "),
            make_basic_auth_header(name),
            make_basic_auth_header(f"{name}:wrong"),
            make_basic_auth_header(b"\xff\xe2\x82:x"),
        ]
        header = self.choice(
            [
                valid,
                valid,
                valid.rstrip("="),
                self.choice(invalid),
                self.choice(invalid),
            ]
        )
        resource_id = self.choice([*NUMBERS[1:], *COUNTRY_CODES, "iNd", "IND ", "7\n"])
        prefix = self.choice(
            ["/accounts/", "/accounts/", "/loans/", "/countries/", "/Loans/"]
        )
        path = self.choice(
            [
                "/authenticate",
                "/authenticate",
                "/countries",
                *[prefix + resource_id] * 3,
            ]
        )
        return self.choice([None, "", "10.0.0.1", "10.0.0.1"]), path, header

    def press(self) -> tuple:
        event_types = [
            "increment",
            "increment",
            "decrement",
            "login",
            "logout",
            "convert",
            "Login",
            None,
        ]
        amounts = [None, "", "40", "-40", "-39.9", "0.00625", "1e3", " 4", "4\n", "٤"]
        amounts += ["9" * 15, "9" * 16]
        currencies = [None, "", "rupees", "\tRUPEES\xa0", "Euro", "euro\n", "euros"]
        return self.skewed(5, 12), *map(self.choice, (event_types, amounts, currencies))

    def landed_file(self, key: int) -> tuple:
        feed = self.choice(
            "country_record country_list customer_rows posts students cohorts offices books".split()
        )
        if feed.startswith("country"):
            text, edge_cases = self.xml_file(), XML_EDGE_CASES
        elif feed == "customer_rows":
            text = self.csv_file()
            edge_cases = [None, "", "id,name\n1,a"]
        else:
            text = self.json_file()
            edge_cases = JSON_EDGE_CASES
        truncated = text[: self.randrange(len(text))]
        text = self.choices([text, truncated, self.choice(edge_cases)], [6, 1, 2])[0]
        return (
            key,
            feed,
            f"landing/{feed}/{key}",
            timestamp_at(minutes=self.randrange(5)),
            text,
        )

    def json_file(self) -> str:
        integer_cases = [
            None,
            "n/a",
            "7",
            True,
            0,
            1,
            2,
            2.0,
            2.5,
            -201,
            200,
            201,
            2**31,
            2**63,
            {"id": 3},
        ]
        money_cases = [
            None,
            "n/a",
            "60000",
            60000,
            60000.00000001,
            59999.5,
            -1,
            1e-8,
            1e20,
        ]
        text_fields = "title body name school cohortCode technology startDate trainerName address bname"
        choices = {
            **dict.fromkeys(["id", "ID", "total", "goal"], integer_cases),
            **dict.fromkeys(["rent", "price"], money_cases),
            **dict.fromkeys(text_fields.split(), NAMES),
            "currentStatus": [None, "Ongoing", "ongoing", "Ongoing "],
            "meta": [{"id": 9, "name": "nested"}],
        }

        def make_record() -> dict:
            return {
                name: self.choice(choices[name])
                for name in choices
                if self.random() < 0.9
            }

        json_options = {
            "indent": self.choice([None, 2]),
            "ensure_ascii": self.random() < 0.5,
        }
        return json.dumps(self.some(make_record, 8), **json_options)

    def xml_file(self) -> str:
        def make_property() -> str:
            name = self.choice(["code", "code", "name", "name", "Code"])
            values = [
                *COUNTRY_CODES[:4],
                "FRA",
                "",
                " IND",
                "Asha Rao",
                "&lt;&amp;&#233;&quot;",
                "a>b/",
            ]
            return f'<property value="{self.choice(values)}" name="{name}"/>'

        def make_bean(attributes: str = "", inner_xml: str = "") -> str:
            return f"<bean{attributes}>{''.join(self.some(make_property, 4))}{inner_xml}<!-- <bean> --></bean>"

        def make_named_bean() -> str:
            nested_beans = "".join(self.some(make_bean, 9))
            constructor_arg = (
                f"<constructor-arg><list>{nested_beans}</list></constructor-arg>"
            )
            name = self.choice(["country", "countryList", "countryList", "Country"])
            return make_bean(
                f' id="{name}"',
                self.choice(
                    [constructor_arg, constructor_arg, constructor_arg * 2, ""]
                ),
            )

        prolog = self.choice(
            ["", '<?xml version="1.0" encoding="UTF-8"?>\n<!-- note -->\n']
        )
        suffix = self.choice(["", "\n", "\n", "<!-- end -->\n", "<beans></beans>"])
        beans = "\n".join(self.some(make_named_bean, 4))
        return f'{prolog}<beans xmlns="http://schema.example/beans">{beans}</beans>{suffix}'

    def csv_file(self) -> str:
        def make_line() -> str:
            edge_case_keys = ["007", '"8"', "", "-1", "9" * 18, "9" * 19]
            key = self.choice([self.randrange(60)] * 9 + edge_case_keys)
            names = [
                "Asha",
                " Asha ",
                "",
                '""',
                '"Rao, ""A"""',
                '"open',
                'mis"placed',
                "é" * 26,
            ]
            balances = ["", "1", "1", "-0.5", '"2.25"', "1.", "1e3", "0.123456789"]
            trailing_fields = self.choice(
                [[], [], ["Y"], ["N"], [""], ["Yes"], ["N", "extra"]]
            )
            fields = [
                str(key),
                self.choice(names),
                self.choice(balances),
                *trailing_fields,
            ]
            return self.choice(["", *[",".join(fields)] * 9])

        header = "customer_id,customer_name,balance" + self.choice(["", ",is_vip"])
        return self.choice(["\n", "\r\n"]).join([header, *self.some(make_line, 25), ""])
