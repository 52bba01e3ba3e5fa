"""Small input tables with a high density of edge cases.

All records, including the deliberately malformed JSON, are synthetic. Values are sampled from short lists
with a fixed seed, so keys, timestamps and names collide often and the tables are deterministic.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from scholarspark.sources.tables import INPUT_SCHEMAS
from tests.support import at, line, write_table

ABSENT = object()

MARKUP_TEXTS = [
    "Artificial intelligence for ferries",
    "ARTIFICIAL-intelligence <i>tools</i>",
    "Swarm\u00a0intelligence &amp;amp; caf&eacute;s",
    "&#65;rtificial reefs &copy 2020 &#150; &unlisted; &notit;",
    "Counterintelligence",
    "a &lt; b &gt; c \u2003\x1f intelligence",
    "人工 intelligence 𝒜 \U0001f600",
    "<br/> \t",
    "",
]
NON_STRING_VALUES = [
    None,
    42,
    1.5,
    True,
    {"a": 1},
    ["nested"],
    123456789012345678901234,
]
DATE_PARTS = [
    [[2025, 2, 3]],
    [[2024]],
    [[2024, 2, 29, 7]],
    [["2026", "007"]],
    [[2023, 12, 31]],
    [[2025, 2, 30]],
    [[2025, None]],
    [[2025, "spring"]],
    [["2025-01", 2]],
    [[2025, -1, 3]],
    [[2025, 99999999999]],
    [[0, 1, 1]],
    [[10000]],
    [[1582, 10, 10]],
    [[None]],
    [[]],
    [],
    [2025],
    "2025",
    None,
]
INDEXED_TIMESTAMPS = [
    "2026-07-01T00:00:00Z",
    "2026-07-01T05:30:00+05:30",
    "2026-07-02 10:00:00",
    " 2026-07-03 ",
    "2026-07-04T01:02:03.1234567Z",
    "2026-06-30T23:59:59.999999Z",
    "2026-02-30T00:00:00Z",
    "2026-07-01T24:00:00Z",
    "2026",
    "now",
    "",
    20260701,
    None,
]
COUNTS = [
    0,
    3,
    250,
    -2,
    1.7,
    -1.7,
    1e3,
    "7",
    "+7",
    "-7",
    " 7",
    "7.5",
    "n/a",
    "",
    True,
    None,
    [1],
    2**63,
    1e30,
    ABSENT,
]
AUTHOR_ENTRIES = [
    {
        "given": "Ida",
        "family": "M&uuml;ller",
        "ORCID": " id-1 ",
        "affiliation": [{"name": "B &amp; C"}, {"name": "a"}],
    },
    {
        "given": "<b></b>",
        "family": " Oke ",
        "ORCID": "",
        "affiliation": [{"name": "B & C"}, {"name": None}, "x"],
    },
    {"family": "Solo", "ORCID": 5, "affiliation": "none"},
    {"given": None, "family": ["x"]},
    {"name": "The Harbour Consortium", "affiliation": [{"name": "Éc<i>ole</i>"}]},
    None,
    "Plain Name",
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "busy",
    "null",
    "42",
    "[]",
    '[{"DOI": "10.1/a"}]',
    '{"DOI": "10.1/a"',
    '{"a": 1} x',
    '{"a": 1},{"b": 2}',
    '{"a": 1}]}',
    "{'a': 1}",
    '{"title": ["cut',
]

KEYS = ["10.1/a", "10.1/A", " 10.1/a", "missing-doi-1", "é", "\U0001f600", "\uffee", ""]
KEYS += [f"10.2/{n}" for n in range(190)]
TITLES = [
    "Graph networks and tree search",
    "  graph  networks, and TREE-search!  ",
    "Multi-agent planning with self & weakly supervised drones",
    "multi\nagent a* search \\ell naïve bias in harbours",
    "Quiet harbour cranes",
    "Quiet, harbour of cranes",
    "multi\U0001f600agent (x) \U0001f600z!",
    "???",
    "\t",
]
NAMES = [
    None,
    "",
    " ",
    "Harbour Press",
    "HARBOUR PRESS",
    " Harbour Press ",
    "Unknown",
    "Éditions\u00a0",
    "Zed",
]
DATES = [
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 6, 1),
    date(2025, 12, 31),
    date(2026, 9, 12),
    date(2026, 12, 31),
]
TIMESTAMPS = [
    at("2026-06-30T23:59:59.999999"),
    at("2026-07-01"),
    at("2026-07-01T00:00:00.5"),
    at("2026-08-01"),
    at("2026-09-05"),
]
KEYWORDS = [
    ("Graphs", "graph network"),
    ("Graphs", "graph network"),
    ("Graphs", "GRAPH"),
    ("Search", "tree_search"),
    ("Search", "a* search"),
    ("Agents", "multi_agent"),
    ("Agents", "self%supervised%s"),
    (' Odd, "one"\r\n', "\\ell"),
    ("Odd", " bias "),
    ("Odd", "NAÏVE"),
    ("Odd", "(_) \U0001f600_"),
    ("Unmatched", "drones"),
    (None, "planning"),
    ("", "networks"),
    ("Idle", None),
    ("#Idle", ""),
    (None, None),
]


def write_empty_input_tables(output_dir: Path) -> str:
    for table in INPUT_SCHEMAS:
        write_table(output_dir, table, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    batch_ids = [f"run{n:02}" for n in range(30)]
    tables = {
        "raw_works": [
            _random_flat_work(rng, key)
            | {
                "ingested_at": rng.choice(TIMESTAMPS[:3]),
                "batch_id": rng.choice(batch_ids),
            }
            for key in KEYS[:160]
        ],
        "staged_works": [
            _random_delivery(rng, arrival_id)
            for arrival_id in rng.sample(range(-50, 1000), 220)
        ],
        "work_lines": [
            line(
                line_id,
                _random_payload(rng),
                rng.choice(["b1", "b1", "b2", "B3", "007", "a/b:c=%41 d", ""]),
            )
            for line_id in rng.sample(range(-50, 10_000), 600)
        ],
        "response_pages": [
            _random_response(rng, response_id)
            for response_id in rng.sample(range(1000), 150)
        ],
        "ingestion_runs": [_random_run(rng, batch_id) for batch_id in batch_ids[:24]],
        "run_events": rng.choices(
            [_random_run_event(rng, n, rng.choice(batch_ids[15:])) for n in range(40)],
            k=60,
        ),
        "topic_labels": [
            {
                "label_id": n,
                "source_record_key": rng.choice([None, *KEYS]),
                "topic": rng.choice([None, "", "A", "B"]),
            }
            for n in range(150)
        ],
        "topic_keywords": [
            {"topic": topic, "keyword": keyword} for topic, keyword in KEYWORDS
        ],
        "draft_keywords": [
            {"topic": topic, "keyword": keyword}
            for topic, keyword in [*KEYWORDS[3:], ("All", "%")]
        ],
        "extract_scopes": [
            _make_scope(1, "artificial intelligence"),
            _make_scope(2, "Artificial Intelligence", full_refresh=True),
            _make_scope(3, "ferries reefs Reefs", until_pub_date=date(2025, 2, 3)),
            _make_scope(4, "?!"),
            _make_scope(5, "cafés", until_pub_date=date(2020, 1, 1)),
        ],
        "extract_state": [
            {
                "state_key": "indexed_at:84b93c9d3b02c32a",
                "state_value": " 2026-07-01 05:30:00+05:30",
            },
            {"state_key": "junk", "state_value": "pending"},
            {"state_key": "unset", "state_value": None},
        ],
    }
    for table, rows in tables.items():
        write_table(output_dir, table, rows)
    return str(output_dir)


def _weighted_choice(rng: random.Random, common_values: list, rare_values: list):
    return rng.choice(common_values if rng.random() < 0.85 else rare_values)


def _random_item(rng: random.Random) -> dict:
    def random_text():
        return _weighted_choice(rng, MARKUP_TEXTS, NON_STRING_VALUES)

    def random_date_field(candidates):
        return _weighted_choice(
            rng,
            [{"date-parts": parts} for parts in candidates],
            [None, ABSENT, "2025", {}],
        )

    fields = {
        "DOI": _weighted_choice(
            rng,
            ["10.1/a", *rng.sample(KEYS, 2)],
            ["\u2003 10.1/B\n", ABSENT, *NON_STRING_VALUES],
        ),
        "title": _weighted_choice(
            rng,
            [[random_text()], [random_text(), "second"]],
            [[], "bare", None, ABSENT, {"0": "x"}],
        ),
        "container-title": _weighted_choice(
            rng, [[random_text()]], [[], "bare", ABSENT]
        ),
        "publisher": random_text(),
        "type": _weighted_choice(
            rng,
            ["journal-article"],
            ["Journal-Article", " journal-article", 7, None, ABSENT],
        ),
        "published-print": rng.choice([ABSENT, random_date_field(DATE_PARTS)]),
        "published-online": rng.choice([ABSENT, random_date_field(DATE_PARTS[:6])]),
        "published": random_date_field(DATE_PARTS[:4]),
        "indexed": _weighted_choice(
            rng,
            [{"date-time": timestamp} for timestamp in INDEXED_TIMESTAMPS],
            [None, {}, "2026-07-09", ABSENT],
        ),
        "is-referenced-by-count": rng.choice(COUNTS),
        "references-count": rng.choice(COUNTS),
        "subject": rng.choice(
            [["Tides", "Tides", " é ", None, 4], [], None, "Tides", ABSENT]
        ),
        "author": _weighted_choice(
            rng,
            [rng.choices(AUTHOR_ENTRIES, k=rng.randrange(4))],
            [None, "x", {}, ABSENT],
        ),
        "URL": rng.choice(["https://link.example/?a=1&amp;b", "", 9, ABSENT]),
        rng.choice(["abstract", "doi", "a.b", ""]): rng.choice(
            [ABSENT, "text", 0.25, False]
        ),
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _random_payload(rng: random.Random) -> str:
    text = json.dumps(
        _random_item(rng),
        ensure_ascii=rng.random() < 0.5,
        indent=_weighted_choice(rng, [None], [1]),
    )
    return _weighted_choice(
        rng,
        [text],
        [
            "{}",
            f" {text}\r\n",
            '{"DOI": 1, "x": 1, "DOI": "10.1/a", "x": []}',
            *MALFORMED_PAYLOADS,
        ],
    )


def _random_response(rng: random.Random, response_id: int) -> dict:
    cursors = ["*", "a", "b", "c", "C"]
    items = [
        _weighted_choice(rng, [_random_item(rng)], [None, "{}", 3, []])
        for _ in range(rng.randrange(1, 5))
    ]
    message = {
        "items": _weighted_choice(rng, [items], [[], None, {}]),
        "next-cursor": _weighted_choice(rng, cursors, [None, "", 4]),
    }
    body = json.dumps({"status": "ok", "message": message})
    return {
        "response_id": response_id,
        "batch_id": f"fetch{rng.randrange(16)}",
        "request_cursor": rng.choice(cursors),
        "http_status": _weighted_choice(rng, [200], [None, 429, 503]),
        "fetched_at": rng.choice(TIMESTAMPS),
        "response_body": _weighted_choice(
            rng,
            [body],
            [None, body[:-1], "<html>", '{"message": "busy"}', '{"message": {}}'],
        ),
    }


def _random_flat_work(rng: random.Random, key: str) -> dict:
    def random_author():
        return {
            "given": _weighted_choice(
                rng, ["Ida", "IDA", " Ida ", "I."], [None, "", " "]
            ),
            "family": _weighted_choice(
                rng, [f"Oke{n}" for n in range(25)], [None, "", " "]
            ),
            "orcid": _weighted_choice(
                rng,
                [None, "", " "],
                [" id-1", "ida oke1", *(f"id-{n}" for n in range(12))],
            ),
        }

    authors = [
        _weighted_choice(rng, [random_author()], [None])
        for _ in range(_weighted_choice(rng, [0, 1, 2, 3], [4, 12]))
    ]
    return {
        "source_record_key": key,
        "doi": _weighted_choice(rng, [key], [None, "", " 10.1/A ", "10.1/a"]),
        "title": _weighted_choice(rng, TITLES, [None, "", "  ", *TITLES]),
        "publisher": rng.choice(NAMES),
        "venue": rng.choice(NAMES),
        "work_type": rng.choice([None, "report"]),
        "published_date": _weighted_choice(
            rng,
            DATES,
            [
                None,
                date(1899, 12, 31),
                date(1900, 1, 1),
                date(2027, 1, 1),
                date(rng.randrange(2005, 2020), 5, 5),
            ],
        ),
        "citation_count": _weighted_choice(
            rng, [0, 0, 1, 2, 5, 40], [None, -99_999, 2**40]
        ),
        "reference_count": _weighted_choice(rng, [0, 8], [None, None, -1]),
        "subjects": rng.choice(
            [None, [], [None, " "], ["Tides", " Tides", "tides"], ["Unknown", "Tides"]]
        ),
        "authors": _weighted_choice(rng, [authors], [None]),
        "indexed_at": _weighted_choice(
            rng, TIMESTAMPS, [None, at("1969-12-31T23:59:59.5")]
        ),
        "source_url": rng.choice([None, ""]),
        "raw_payload": _weighted_choice(
            rng, [_random_payload(rng), "{}"], MALFORMED_PAYLOADS
        ),
    }


def _random_delivery(rng: random.Random, arrival_id: int) -> dict:
    key = rng.choice(["10.1/a", *rng.sample(KEYS, 2)])
    # Seed about half of the deliveries by key so that they repeat the same version of a record.
    record = _random_flat_work(rng.choice([rng, random.Random(key)]), key)
    metadata = {
        "batch_id": rng.choice(["b1", "b2", "b10", "B3"]),
        "scope_id": rng.choice([1, 2, 3, 99]),
    }
    return (
        record
        | metadata
        | {"arrival_id": arrival_id, "received_at": rng.choice(TIMESTAMPS)}
    )


def _random_run_details(rng: random.Random) -> dict:
    return {
        "status": rng.choice(
            ["running", "running", "success", "success", "failed", "Success"]
        ),
        "search_text": rng.choice([None, "tides", "TIDES", "ferries"]),
        "incremental_from": rng.choice([None, "2026-07-01T00:00:00Z"]),
        "fetched_count": rng.choice([None, 1, 20]),
        "inserted_count": rng.choice([None, 1, 20]),
        "updated_count": rng.choice([None, 0]),
        "error_message": rng.choice([None, "timed out"]),
    }


def _random_hour(rng: random.Random):
    return at("2026-07-01") + timedelta(hours=rng.randrange(4))


def _random_run(rng: random.Random, batch_id: str) -> dict:
    completed_at = _weighted_choice(
        rng, [_random_hour(rng) + timedelta(hours=1)], [None, at("2031-01-01")]
    )
    return _random_run_details(rng) | {
        "batch_id": batch_id,
        "started_at": _random_hour(rng),
        "completed_at": completed_at,
    }


def _random_run_event(rng: random.Random, event_id: int, batch_id: str) -> dict:
    return _random_run_details(rng) | {
        "run_event_id": event_id,
        "batch_id": batch_id,
        "event_at": _random_hour(rng),
    }


def _make_scope(scope_id: int, search_text: str, **overrides) -> dict:
    scope = {
        "scope_id": scope_id,
        "search_text": search_text,
        "from_pub_date": date(2024, 1, 1),
        "full_refresh": False,
    }
    return scope | overrides
