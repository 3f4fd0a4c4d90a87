"""Generate small input tables from handpicked edge cases and random mixes of edge-case values.

All data is synthetic, including the URL signatures and corrupted payloads.
"""

import gzip
import json
import random
from pathlib import Path

from tests.builders import (
    append_table_file,
    at,
    make_chunk_row,
    make_document,
    make_fetch_row,
    file,
    item,
    landed,
    plan,
)

INSURERS = ["acme", "Acme", "", "007", "../a/b=c %41:*é", "_hidden"]
NAMES = [
    "2024-11-01_main",
    "2024-12-01_main",
    "2025-01-01_main",
    "2025-03-01_main",
    "side_2025-01-15_until_2026-02-02",
    "2024-13-01_main",
    "undated",
    "２０２５-01-01_wide_digits",
    "",
    "_2025-01-01 {a,b}[c]~" + "long" * 150,
]
URLS = [
    None,
    "",
    "  ",
    "NY",
    "NY_a_NY_both.json",
    "https://a.example/",
    "https://b.example/",
    "https://a.example/NY_one_1.json.gz",
    "https://b.example/NY_one_1.json.gz",
    " HTTPS://A.Example/NY_one_1.json.gz#part ",
    "https://a.example/NY_one_1.json.gz?sig=x/y",
    "https://a.example/NY_one_1.json.gz?sig=z",
    "https://a.example/other.json?sig=1/NY_x",
    "HTTPS://É.Example",
    "Path/To://Host/File",
    "https://a.example/x__NY_2.json",
    "https://a.example/x_y_NY",
    "https://a.example/x_y_NY.json",
    "https://a.example/ny_low.json",
    "https://a.example/CA_x_NY_border.json",
    "https://a.example/2024-12_net_TX_rates.json",
    "https://a.example/2025-01-01_net_TX_rates.json",
    "https://a.example/2025-01",
    "https://a.example/ca-tx\n.zip",
    "https://a.example/￮.json",
    "https://a.example/\U0001f600.json",
]
PLAN_IDS = [
    *(
        None,
        "",
        "000000000",
        "- -",
        "11-1111111",
        "111111111",
        "111111111\n",
        " 222222222",
    ),
    *("222222222", "22222222", "12345NY001", "1234NY", "NY", "￮", "\U0001f600"),
]
PLAN_NAMES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "Acme PPO",
        "ACME  ppo ",
        "acme PPO",
        " acme ppo",
        "Éclair HMO",
    ),
    *(
        "éclair hmo",
        "SUPPORT EPO",
        "P.P.O. 100%",
        'Say "POS"\\\n',
        "ＰＰＯ",
        "Standard PPO",
    ),
]
ID_TYPES = [None, "EIN", "EIN", "ein", "EIN ", "HIOS", "hios", "HİOS", "TIN"]
MARKETS = [None, "group", "Group", "individual", "individual ", ""]

MALFORMED_ITEMS = [
    {},
    {"reporting_plans": "all plans", "in_network_files": [file("NY_a")]},
    {"reporting_plans": [plan(123456789)], "in_network_files": file("NY_b")},
    {
        "reporting_plans": ["text", 5, [plan()], None, plan()],
        "in_network_files": [7, file("NY_c")],
    },
    {
        "reporting_plans": [plan({"a": 1}, ["PPO"], True)],
        "in_network_files": [file(-12)],
    },
    {
        "allowed_amount_file": [file("x")],
        "Reporting_Plans": [plan()],
        "notes": {"a": 1.5},
    },
    {
        "allowed_amount_file": {"location": "x", "size": 3},
        "reporting_structure": [item()],
    },
]


def _random_item(rng: random.Random) -> dict:
    def make_nullable_list(factory):
        size = rng.choice([None, 0, 1, 1, 2, 2, 3, 4])
        if size is None:
            return None
        return [factory() if rng.random() > 0.08 else None for _ in range(size)]

    def make_file():
        return file(rng.choice(URLS), rng.choice([None, "Hudson rates", "Bay rates"]))

    def make_plan():
        return plan(*map(rng.choice, (PLAN_IDS, PLAN_NAMES, ID_TYPES, MARKETS)))

    return item(
        make_nullable_list(make_plan),
        make_nullable_list(make_file),
        rng.choice([None, make_file()]),
    )


def _generate_objects(rng: random.Random) -> list[dict]:
    rows = [
        landed(
            name=rng.choice(NAMES),
            insurer=rng.choice(INSURERS),
            minute=rng.choice([0, 30, 60, 90.001, 120, 200_000]),
            object_no=rng.randint(1, 5),
            **_random_item(rng),
        )
        for _ in range(400)
    ]
    all_null_file = file(None, None)
    rows += [
        landed(["1", "2"], ["a", "b", "a"]),
        landed(["2", "1"], ["a", "a", "b"]),
        landed(["2", "1"], ["a", "b", "b"]),
        landed(None, [], object_no=1),
        landed([], None, object_no=1),
        landed([], None, allowed_amount_file=all_null_file),
        landed([], [None]),
        landed([], [all_null_file]),
        landed(
            [plan("5", "far")],
            list("abcde"),
            "0001-01-01_ancient",
            minute=-30_000_000.5,
        ),
        landed([plan("4", "far")], list("abcd"), "0001-01-01_ancient"),
        landed([None], [None], "2030-01-01_only_nulls", "007"),
        *(landed(name="2025-02-01_main") for _ in range(30)),
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_documents(rng: random.Random) -> list[dict]:
    def make_items(size):
        return [_random_item(rng) for _ in range(size)]

    raw_json = make_document(make_items(12))
    gzipped = gzip.compress(raw_json)
    invalid_payloads = [
        *(None, b"", b" ", b"<html>busy</html>", b"[]", b"null", b"{}", gzipped),
        *(
            raw_json[:-1],
            raw_json + b"x",
            raw_json + raw_json,
            b"\xef\xbb\xbf" + raw_json,
        ),
        b'{"reporting_structure": [{"a": "\xff"}]}',
        b'{"reporting_structure": [{"a": NaN}]}',
        b"{'reporting_structure': [{}]}",
        b'{"reporting_structure": {"a": 1}}',
        b'{"old": {"reporting_structure": [{}]}}',
    ]
    gzip_name = "2025-01-01_index.v2.json.gz"
    return [
        *(make_fetch_row(content, minute=99) for content in invalid_payloads),
        *(
            make_fetch_row(content, gzip_name)
            for content in (raw_json, gzipped[:-4], gzipped + b"x", gzipped)
        ),
        make_fetch_row(gzipped, f"{gzip_name}?sig=1"),
        make_fetch_row(raw_json[:-1], "undated.json"),
        make_fetch_row([None, "{}", 3, [item()]]),
        make_fetch_row([None, *MALFORMED_ITEMS, "{}", item(["1"], ["NY_z"])]),
        make_fetch_row(
            make_document(make_items(20), indent=2, ensure_ascii=False), minute=5
        ),
        *(
            make_fetch_row(
                make_items(rng.choice([0, 1, 3, 9, 10, 11, 23])),
                rng.choice(NAMES) + rng.choice([".json", ".json.gz"]),
                rng.choice(INSURERS),
                rng.randint(0, 2),
            )
            for _ in range(80)
        ),
    ]


def _generate_chunks(rng: random.Random) -> list[dict]:
    def make_payload():
        valid_json = json.dumps([_random_item(rng) for _ in range(rng.randint(0, 3))])
        return rng.choice(
            [valid_json] * 8 + [valid_json[:-1], valid_json + "]", "", "{}"]
        )

    labels = ["10", "10", "20", "30", "0", "leftover", "15", "010", "x"]
    return [
        make_chunk_row("10", [None, *MALFORMED_ITEMS, "{}"]),
        make_chunk_row("leftover", json.dumps([item(["1"], ["NY_z"])], indent=2)),
        make_chunk_row("9" * 17 + "0", name="huge"),
        make_chunk_row("1" + "0" * 18, name="too huge"),
        make_chunk_row("10", name="oddly named", chunk_name="other-10.json\n"),
        *(
            make_chunk_row(
                rng.choice(labels),
                make_payload(),
                rng.choice(NAMES),
                rng.choice(INSURERS),
                minute,
            )
            for minute in rng.choices(range(3), k=240)
        ),
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "state_code": rng.choice(["NY", "NY", "NY", "CA", "ny", "NY ", "", None]),
            "plan_text": rng.choice(["PPO", "PPO", "ppo", "", "%", "P_O", "P.P", None]),
            "insurer": rng.choice([None, None, "acme", ""]),
            "reporting_month": rng.choice([None, None, "01-2025", "2025-01"]),
        }
        for request_id in range(60)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    stored_index = [
        {
            "insurer": rng.choice([*INSURERS[:4], "gone"]),
            "reporting_month": rng.choice(
                ["12-2024", "01-2025", "09-2024", "", "1/2025"]
            ),
            "index_file_name": rng.choice(NAMES),
            "date_index_processed": at(rng.randint(-2, 1)),
            "url": rng.choice(URLS[:12]),
        }
        for _ in range(150)
    ]
    labels = [
        {
            "label_id": label_id,
            "plan_name": rng.choice([*PLAN_NAMES[1:10], "only labelled"]),
            "plan_type": rng.choice(["PPO", "HMO", None]),
            "labelled_at": at(0),
        }
        for label_id in range(20)
    ]
    active_flags = {
        "acme": True,
        "Acme": False,
        "007": None,
        "silent": True,
        "idle": None,
    }
    active_flags |= {"": True, INSURERS[4]: True}
    zones = {"NY": "east", "CA": "west", "TX": None, "VT": "east"}
    tables = {
        "toc_objects": _generate_objects(rng),
        "index_documents": _generate_documents(rng),
        "landed_chunks": _generate_chunks(rng),
        "stored_index": stored_index,
        "plan_labels": labels,
        "insurers": [
            {"insurer": name, "is_active": is_active}
            for name, is_active in active_flags.items()
        ],
        "state_codes": [
            {"state_code": code, "service_zone": zone} for code, zone in zones.items()
        ],
        "lookup_requests": _generate_requests(rng),
    }
    for name, rows in tables.items():
        midpoint = len(rows) // 2
        append_table_file(data_dir, name, rows[:midpoint])
        append_table_file(data_dir, name, rows[midpoint:])
    return str(data_dir)
