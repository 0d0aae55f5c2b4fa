"""Synthetic test datasets. All people, amounts and malformed text are fictitious."""

from __future__ import annotations

import random
from datetime import date, timedelta

from carbonstar.domain import (
    EQUIPMENT_TYPES,
    JOBS,
    MISSION_TYPES,
    OFFICES,
    PURCHASE,
    TRIP,
)
from tests.support import parse_utc

# Twenty fact rows whose reports can be verified by hand. They cover orphan keys for each dimension,
# unlisted values, a third emission type, a null amount, ties, and an ID shared by a trip and an item.
SMALL_STAR = {
    "staff": [
        ("P1", "PARIS", "Data Engineer", "1990-01-15"),
        ("P2", "PARIS", "Business Executive", "1985-07-31"),
        ("P3", "LOSANGELES", "Business Executive", "1980-03-10"),
        ("P4", "NEWYORK", "Data Engineer", None),
        ("P5", "LONDON", "Economist", "1975-12-01"),
        ("P6", "MADRID", "HRD", "1970-06-30"),
        ("P7", "BERLIN", "Intern", "2001-02-01"),
    ],
    "calendar": [
        ("D1", "2024-02-01"),
        ("D2", "2024-05-01"),
        ("D3", "2024-06-15"),
        ("D4", "2024-06-30"),
        ("D5", "2024-07-01"),
        ("D6", "2024-07-31 10:00:00"),
        ("D7", "2024-09-30"),
        ("D8", "2024-10-01"),
    ],
    "missions": [
        ("M1", "Vocational Training", "Tokyo"),
        ("M2", "Vocational Training", "Lima"),
        ("M3", "Conference", "Tokyo"),
        ("M4", "Business Meeting", "Oslo"),
        ("M5", "Offsite", "Bogotá"),
        ("M6", "Vocational Training", "Lima"),
        ("M7", "Development", "Quito"),
        ("M8", "Vocational Training", "Tokyo"),
        ("M9", "Team Meeting", "Rome"),
        ("X1", "Conference", "Dakar"),
    ],
    "equipment": [
        ("E1", "PC portable"),
        ("E2", "PC portable"),
        ("E3", "Serveur"),
        ("E4", "Ecran"),
        ("E5", "PC portable"),
        ("X1", "Imprimante"),
    ],
    "facts": [
        ("M1", TRIP, "P3", "D5", "1000"),
        ("M2", TRIP, "P3", "D6", "500"),
        ("M3", TRIP, "P2", "D3", "2000"),
        ("M4", TRIP, "P2", "D4", "750"),
        ("M5", TRIP, "P2", "D3", "750"),
        ("M6", TRIP, "P4", "D7", "250"),
        ("M7", TRIP, "P7", "D1", "125"),
        ("M8", TRIP, "P6", "D5", "4000"),
        ("M9", TRIP, "P1", "D99", "500"),
        ("X1", TRIP, "P1", "D8", None),
        ("M404", TRIP, "P1", "D2", "250"),
        ("M3", TRIP, "P404", "D3", "9000"),
        ("E1", PURCHASE, "P1", "D2", "250"),
        ("E2", PURCHASE, "P1", "D8", "250"),
        ("E3", PURCHASE, "P2", "D3", "1500"),
        ("E4", PURCHASE, "P4", "D5", "375"),
        ("E5", PURCHASE, "P4", "D7", "375"),
        ("X1", PURCHASE, "P3", "D4", "125"),
        ("E404", PURCHASE, "P7", "D3", "625"),
        ("Z1", "autre", "P5", "D3", "875"),
    ],
}

_AMOUNTS = [
    "5",
    "250",
    "250.0",
    "500",
    "750.005",
    "1000",
    "3000",
    "1.5E3",
    " 20 ",
    "-250",
    "0",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "12,5",
    "NaN",
    "3 kg",
    "\t7",
    "1e12",
    ".5",
    "0.0000005",
    "-9000",
]
_CITIES = ["Lima", "Oslo", "Tokyo", "Bogotá"]
_EDGE_CASE_CITIES = [None, "", "lima", "Bogota\N{COMBINING ACUTE ACCENT}", 'a;"b"\\']
# These two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_CITIES += [
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}ug",
    "\N{MATHEMATICAL BOLD CAPITAL Z}ug",
]
_HEADERS = [
    "id_emission;type_emission;id_personnel;date_id;kg_co2e",
    '\N{BYTE ORDER MARK}"KG_CO2E";DATE_ID;note;ID_EMISSION;type_emission;ID_PERSONNEL',
    "id_emission;type_emission;id_personnel;kg_co2e",
    "id_emission;type_emission;id_personnel;date_id;kg_co2e;DATE_ID",
]


def generate_edge_case_tables(
    seed: int, num_facts: int = 1500
) -> dict[str, list[tuple]]:
    """Generate all nine tables with ties, nulls, empty strings, duplicate keys and one hot key."""
    rng = random.Random(seed)

    def sample_value(common_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.12 else common_values)

    def random_key(prefix: str, count: int):
        return sample_value(
            [f"{prefix}{n}" for n in range(count)], [None, "", f" {prefix}1", "unknown"]
        )

    def make_keys_with_duplicates(prefix: str, count: int) -> list:
        extra_keys = [random_key(prefix, count) for _ in range(count // 4)]
        return [f"{prefix}{n}" for n in range(count)] + extra_keys

    def random_date():
        return date(2022, 11, 1) + timedelta(days=rng.randrange(850))

    def random_timestamp():
        return parse_utc("2023-12-01") + timedelta(hours=12 * rng.randrange(800))

    def random_office():
        return sample_value(OFFICES[:5], [None, "", "Paris", "MADRID"])

    def random_job():
        return sample_value(JOBS, [None, "Intern"])

    def make_fact():
        return (
            random_key("X", 150),
            sample_value([TRIP, TRIP, PURCHASE], [None, "materiel", "energie"]),
            "P0" if rng.random() < 0.3 else random_key("P", 40),
            random_key("D", 120),
            sample_value(_AMOUNTS, [*_EDGE_CASE_AMOUNTS, "250000"]),
        )

    def sample_filter_values(values):
        selections = [rng.sample(values, size) for size in (1, 1, 2, 3)]
        return sample_value(selections, [None, [], [None], ["nothing"]])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    fact_rows = add_duplicates(
        [(*make_fact(), random_timestamp()) for _ in range(num_facts)]
    )
    fact_rows += [(*row[:5], random_timestamp()) for row in fact_rows[:60]]

    def make_correction(correction_id: int) -> tuple:
        *business_key, _, _, loaded_at = rng.choice(fact_rows[:150])
        issued_at = loaded_at + timedelta(hours=rng.choice([-12, 0, 12, 360, 720, 732]))
        change_kind = sample_value(["upsert", "delete"], [None, "Upsert"])
        return (correction_id, issued_at, change_kind, *business_key, *make_fact()[3:])

    def make_staff_change(change_id: int) -> tuple:
        effective_date = sample_value(
            [date(2023, month, 1) for month in (2, 6, 11)] + [random_date()], [None]
        )
        recorded_at = parse_utc(f"2024-01-0{rng.randint(1, 3)}")
        return (
            change_id,
            recorded_at,
            random_key("P", 45),
            effective_date,
            random_office(),
            random_job(),
        )

    def make_request(request_id: int) -> tuple:
        report_type = rng.choice(
            ["equipment_impact", "mission_impact", "top_mission_types"]
            + ["mean_traveller_age", "office_ranking", "retired_form"]
        )
        period = sample_value(
            [sorted([random_date(), random_date()])],
            [
                (random_date(), random_date()),
                (None, random_date()),
                (random_date(), None),
            ],
        )
        return (
            request_id,
            random_timestamp(),
            report_type,
            sample_filter_values(
                EQUIPMENT_TYPES + ("Tablette",)
                if report_type == "equipment_impact"
                else MISSION_TYPES
            ),
            sample_filter_values(JOBS),
            sample_filter_values((*OFFICES, "paris", "New York", None)),
            *period,
            rng.choice(["all", "mission", "materiel", PURCHASE, None]),
            rng.choice([None, -1, 0, 1, 2, 10]),
        )

    def make_csv_line(header: str) -> str:
        columns = ["id_emission", "type_emission", "id_personnel", "date_id", "kg_co2e"]
        values = dict(zip(columns, rng.choice([make_fact(), rng.choice(fact_rows)])))
        header_names = (
            name.strip('\N{BYTE ORDER MARK}"').lower() for name in header.split(";")
        )
        line = ";".join(
            (
                sample_value(["{}"], ['"{}"']).format(values.get(name) or "")
                if name != "note"
                else '"a;b"'
            )
            for name in header_names
        )
        return sample_value(
            [line], ["", "  ", header, line + ";", line[3:] + '"', '"a""b";;;;']
        )

    files = [
        [header, *(make_csv_line(header) for _ in range(40))] for header in _HEADERS
    ]
    files += [files[0], [_HEADERS[0]], ["", "a;b"]]
    return {
        "facts": fact_rows,
        "staff": [
            (
                k,
                random_office(),
                random_job(),
                sample_value([f"19{rng.randint(60, 99)}-03-01"], [None, "2030-02-30"]),
            )
            for k in [*make_keys_with_duplicates("P", 42), None]
        ],
        "missions": [
            (
                k,
                sample_value(MISSION_TYPES, [None, "conference"]),
                sample_value(_CITIES, _EDGE_CASE_CITIES),
                None,
            )
            for k in [*make_keys_with_duplicates("X", 140), None]
        ],
        "equipment": [
            (k, sample_value(EQUIPMENT_TYPES, [None, "Écran", "Tablette"]))
            for k in [*make_keys_with_duplicates("X", 130), None]
        ],
        "calendar": [
            (
                k,
                sample_value(
                    [str(random_date())],
                    [
                        None,
                        "31/07/2024",
                        f" {random_date()}T09:30",
                        f"{random_date()}x",
                    ],
                ),
            )
            for k in make_keys_with_duplicates("D", 120)
        ]
        + [(None, "2024-06-01")],
        "lines": [
            (f"file{n}.csv", 10 * position + n, line)
            for n, lines in enumerate(files)
            for position, line in enumerate(lines)
        ],
        "corrections": add_duplicates([make_correction(n) for n in range(200)]),
        "changes": add_duplicates([make_staff_change(n) for n in range(200)]),
        "requests": [make_request(n) for n in range(240)],
    }
