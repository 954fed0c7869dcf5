"""A small dataset covering many edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import itertools
import random

from starcube.model import DIMENSIONS, FACT_HEADERS, MEASURE_COLUMNS
from tests.builders import (
    day,
    make_export,
    fact_id,
    facts_text,
    metadata_text,
    make_raw_fact,
    make_raw_member,
    make_stored_fact,
    stored_member,
)

MEMBERS = {
    "TravelMotives": {
        "0000": "All",
        "0110": "To WORK",
        "0210": "Shopping and groceries",
        "0220": "Shopping and groceries",
        "0310": "Preschool",
    },
    "Population": {"P05": "Everyone", "P65": "Seniors"},
    "TravelModes": {
        "V00": "All",
        "V31": "E-Bike",
        "V32": "Bicycle or bike",
        "NA": "Éclair",
    },
    "Margins": {"EST": "Estimate", "LO95": "Low", "HI95": "High"},
    "RegionCharacteristics": {
        "C0": "Country",
        "U1": "City",
        "D1": "Midwest",
        "D2": "Midwest",
        "D3": "WEST end",
    },
    "Periods": {
        "Y2018": "2018",
        "Y2020": "2020",
        "Y2021": "2021",
        "Y2022": "2022",
        "jüngst/1": "2022",
    },
}
DESCRIPTIONS = {
    "U1": "lies in: C0",
    "D1": "Text\nLies in:\u00a0C0\r\nLies in: U1",
    "D2": "Lies in: D1",
    "D3": " Lies in: C0\nLies in:L5",
    "SELF": "Lies in: SELF",
    "LOST": "Lies in: NOWHERE\nLies in: C0",
    "IN_SELF": "Lies in: SELF",
    "L1": "Lies in: D2",
    **{f"L{n}": f"Lies in: L{n - 1}" for n in range(2, 6)},
    **{f"RING{n}": f"Lies in: RING{(n + 1) % 3}" for n in range(4)},
}
VALID_MEASURE_VALUES = [
    *(
        None,
        "",
        " ",
        ".",
        "  .",
        "5",
        " 5",
        "5.0",
        "5.",
        "+.5",
        "-0",
        "0",
        "1.005",
        "-1.005",
        "2.675",
        "1e2",
        "1E-2",
    ),
    *(
        "0e99",
        "1e999",
        "1e-400",
        "99999999.994",
        "0.00499999999999999999",
        "007",
        "\u20037\u001f",
        "3*",
        "3**",
        "3***",
    ),
    *(
        "*",
        "3 *",
        "1e999*",
        "1,5",
        "1d",
        "inf",
        "NaN",
        "0x1p3",
        "１２",
        "1_000",
        "1e",
        "-",
        '5"',
        "1\n2",
    ),
]
OVERFLOW_MEASURE_VALUES = ["9999999999.995", "-1e10", "1.5e99", "12345678901"]
PADDING = ["", "", "", " ", "\t", "\u00a0", "\u3000 ", "\u001c"]
MEMBER_TEXTS = [
    None,
    "nan",
    " None ",
    "",
    "NA",
    'Says "so"; twice\n\n"Periods"\nover',
    "Plain",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    deliveries = list(_build_deliveries(rng))
    return {
        **_star(rng),
        **_build_landed_tables(rng, deliveries),
        "export_files": _build_exports(rng, deliveries),
    }


def _star(rng: random.Random) -> dict[str, list[dict]]:
    tables = {
        dim.table: [stored_member(*member) for member in MEMBERS[dim.header].items()]
        for dim in DIMENSIONS
    }
    titles = MEMBERS["RegionCharacteristics"]
    regions = titles | DESCRIPTIONS
    tables["dim_regions"] = [
        stored_member(key, titles.get(key), DESCRIPTIONS.get(key)) for key in regions
    ]

    codes = {dim.column: list(MEMBERS[dim.header]) for dim in DIMENSIONS}
    codes["region_key"] += ["RING0", "RING3", "unlisted"]
    cells = [dict(zip(codes, cell)) for cell in itertools.product(*codes.values())]
    cells = [
        cell for cell in cells if cell["period_key"] == "Y2021" or rng.random() < 0.7
    ]
    cells += [{column: code} for column in codes for code in ("", "stray")]
    values = [
        None,
        None,
        0,
        1,
        1,
        2,
        2.01,
        3,
        4,
        10,
        -1.5,
        365,
        25_000.55,
        99_999_999.99,
    ]
    facts = {
        fact_id(**cell): make_stored_fact(
            **cell, **{name: rng.choice(values) for name in MEASURE_COLUMNS}
        )
        for cell in cells
    }
    for fact in facts.values():
        if (fact["population_key"], fact["region_key"]) == ("P65", "D3"):
            fact["distance_yearly"] = None
    # This row shares its fact_id with an incoming fact and was ingested after that delivery was issued.
    facts[fact_id()] = make_stored_fact(
        period_key="Y1999", fact_id=fact_id(), ingested_at=day(99), trips_yearly=1
    )
    return {**tables, "fact_mobility": list(facts.values())}


def _build_deliveries(rng: random.Random):
    """Yield (members by section, facts) pairs: several valid deliveries, then one per failure case."""

    def add_padding(text: str) -> str:
        return rng.choice(PADDING) + text + rng.choice(PADDING)

    def make_valid_delivery() -> tuple[dict, list[dict]]:
        members = {
            section: [
                (
                    add_padding(key),
                    add_padding(title + rng.choice(["", "", "!"])),
                    rng.choice(MEMBER_TEXTS),
                )
                for key, title in {**titles, "NEW": "Westward bike course"}.items()
            ]
            for section, titles in MEMBERS.items()
        }
        facts = []
        for _ in range(30):
            sampled_dims = rng.sample(DIMENSIONS, rng.randint(0, 2))
            codes = {
                dim.column: add_padding(rng.choice([*MEMBERS[dim.header], "NEW"]))
                for dim in sampled_dims
            }
            measures = {
                name: rng.choice(VALID_MEASURE_VALUES)
                for name in rng.choice([MEASURE_COLUMNS, ["trips_yearly"]])
            }
            facts.append(codes | measures)
        return members, facts

    yield from (make_valid_delivery() for _ in range(8))
    invalid_members = [
        (None, "Keyless"),
        ("nan", "Keyless"),
        ("X", " "),
        (" EST", "Again"),
        ("K" * 21, "Long"),
    ]
    for key, title in [
        *invalid_members,
        ("X", "é" * 256),
        ("𝔎" * 20, "𝔗" * 255),
        ("est", "Other case"),
    ]:
        members, facts = make_valid_delivery()
        members["Margins"].append((key, title, None))
        yield members, facts
    invalid_codes = [
        {"region_key": code} for code in (None, " ", "c0", "nan", "R" * 21)
    ]
    overflows = [
        {name: value}
        for name, value in zip(MEASURE_COLUMNS[2:], OVERFLOW_MEASURE_VALUES)
    ]
    multi_error_fact = {
        "travel_mode_key": "?",
        "period_key": None,
        "trips_daily": "99999999.995",
    }
    for extra_fact in [
        *invalid_codes,
        *overflows,
        multi_error_fact,
        {"trips_yearly": "99999999.995"},
    ]:
        members, facts = make_valid_delivery()
        yield members, [*facts, extra_fact]
    yield make_valid_delivery()[0], []
    yield dict.fromkeys(MEMBERS), make_valid_delivery()[1]
    yield make_valid_delivery()[0] | {"Periods": None}, make_valid_delivery()[1]
    yield dict.fromkeys(MEMBERS, []) | {"periods": [("Y2022", None, None)]}, []


def _build_landed_tables(rng: random.Random, deliveries: list) -> dict[str, list[dict]]:
    facts, members = [], []
    for delivery_id, (sections, records) in enumerate(deliveries):
        issued = rng.choice([0, 0.99, 1, 1, 5.5])
        for record in records:
            facts.append(make_raw_fact(len(facts), delivery_id, issued, **record))
        for section, section_members in sections.items():
            for key, title, description in section_members or []:
                attributes = {"title": title, "description": description}
                members.append(
                    make_raw_member(
                        len(members), section, key, delivery_id, issued, **attributes
                    )
                )
    members.append(make_raw_member(-1, None, "C0", delivery_id=-1))
    for rows in (facts, members):
        rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
    return {"raw_facts": facts, "raw_members": members}


def _build_exports(rng: random.Random, deliveries: list) -> list[dict]:
    exports = []
    for index, (sections, records) in enumerate(deliveries):
        separator = rng.choice([None, ";", ",", "\t", "|"])
        headers = [
            *FACT_HEADERS,
            *rng.sample(
                ["ID", "Note", "id", None, "Note", "a.b `c`"], rng.randint(0, 4)
            ),
        ]
        rng.shuffle(headers)
        annotated = [
            record | {"Note": rng.choice(MEMBER_TEXTS), "id": " 12 "}
            for record in records
        ]
        facts = facts_text(*annotated, separator=separator or ";", headers=headers)
        modified = rng.choice(
            ["2024-03-31T14:05:00", "2024-02-30T00:00:00", "2024-03-31 14:05:00", ""]
        )
        metadata = (
            'Preamble;ignored\n "TableInfos"  \nIdentifier;Title;Modified\n'
            f' set {index % 3};"Run {index}";{modified}\n'
            f'second;record\n\n   \n{metadata_text(**sections)}"DataProperties"\nID;ParentID;Type;Key;Title;Decimals\n'
            "1;;TopicGroup\n1;;TopicGroup;;Second\n2;;TopicGroup;;Daily\n"
            "3;1;Topic;A;;02\n4; 2;Topic ;B;b;-1\n5;;Topic\n"
        )
        bom, line_end = rng.choice(["", "\ufeff"]), rng.choice(["\n", "\r\n", "\r"])
        exports.append(
            (
                *(bom + text.replace("\n", line_end) for text in (metadata, facts)),
                separator,
            )
        )

    valid_metadata = metadata_text()
    valid_facts = facts_text({"trips_yearly": "42"})
    edge_case_metadata = [
        *(None, "", "\ufeff", "no marker", '"Periods"'),
        valid_metadata + '"Periods"\nKey\ntoo;long\n"Notes"\n"More"\na\n1;2\n',
        '"Periods"\n' + valid_metadata,
        valid_metadata + "one;field;too;many",
        valid_metadata.replace("Description", "description", 1),
    ]
    edge_case_facts = [
        *(None, "", " \n\n", facts_text(), '"Periods"\n"Y2022"\n'),
        "\n" + valid_facts.rstrip(";\n"),
        valid_facts.rstrip("\n") + ";",
        facts_text({"Note": "kept"}, headers=[*list(FACT_HEADERS)[:7], "Note"]),
        facts_text({"Note": "lost"}, headers=[*list(FACT_HEADERS)[1:], "Note"]),
    ]
    exports += [(text, valid_facts, None) for text in edge_case_metadata] + [
        (valid_metadata, text, None) for text in edge_case_facts
    ]
    return [
        make_export(n, *texts, rng.choice([0, 1, 1, 2]), sep)
        for n, (*texts, sep) in enumerate(exports)
    ]
