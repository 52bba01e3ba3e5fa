"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import hashlib
import html
import json
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import cache

import regex

from tests.support import input_rows

KEY = "source_record_key"


def parse_json_object(text: str | None) -> dict | None:
    with suppress(ValueError, TypeError):
        return value_if_type(json.loads(text), dict)


def value_if_type(value, *types: type):
    return value if type(value) in types else None


def get_nested(value, *path: str | int):
    for key in path:
        members = (
            dict(enumerate(value))
            if type(value) is list
            else value_if_type(value, dict) or {}
        )
        value = members.get(key)
    return value


def scalar_text(value) -> str | None:
    return None if value_if_type(value, str, int) is None else str(value)


def strip_whitespace(text: str) -> str:
    return regex.fullmatch(r"(?s)\p{White_Space}*(.*?)\p{White_Space}*", text)[1]


def plain(value) -> str | None:
    fragments = regex.split("<[^>]+>", html.unescape(scalar_text(value) or ""))
    return " ".join(word for fragment in fragments for word in fragment.split()) or None


def words(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower()))


def get_date_parts(item, field: str) -> list:
    return value_if_type(get_nested(item, field, "date-parts", 0), list) or []


def day_of(parts: list) -> date | None:
    texts = [scalar_text(part) or "" for part in [*parts, 1, 1][:3]]
    if parts and all(regex.fullmatch("[0-9]+", text) for text in texts):
        with suppress(ValueError, OverflowError):
            return date(*map(int, texts))
    return None


def parse_count(value) -> int:
    is_numeric = type(value) in (int, float) or regex.fullmatch(
        "[+-]?[0-9]+", value_if_type(value, str) or ""
    )
    return int(value) if is_numeric and -(2**63) <= int(value) < 2**63 else 0


def parse_timestamp(value) -> datetime | None:
    text = (value_if_type(value, str) or "").strip(" ")
    if regex.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text
    ):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(text)
            return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return None


def flat(payload: str) -> dict:
    """Flatten one raw line into a dict of all derived columns."""
    item = parse_json_object(payload)
    date_fields = [
        name
        for name in ("published-print", "published-online", "published")
        if get_date_parts(item, name)
    ]
    row = {
        "doi": strip_whitespace(scalar_text(get_nested(item, "DOI")) or "").lower()
        or None,
        "title": plain(get_nested(item, "title", 0)),
        "publisher": plain(get_nested(item, "publisher")),
        "venue": plain(get_nested(item, "container-title", 0)),
        "work_type": value_if_type(get_nested(item, "type"), str),
        "date_source": date_fields[0] if date_fields else None,
        "published_date": (
            day_of(get_date_parts(item, date_fields[0])) if date_fields else None
        ),
        "citation_count": parse_count(get_nested(item, "is-referenced-by-count")),
        "reference_count": parse_count(get_nested(item, "references-count")),
        "subjects": [
            value_if_type(subject, str)
            for subject in value_if_type(get_nested(item, "subject"), list) or []
        ],
        "authors": [
            {field: plain(get_nested(author, field)) for field in ("given", "family")}
            | {"orcid": value_if_type(get_nested(author, "ORCID"), str)}
            for author in value_if_type(get_nested(item, "author"), list) or []
        ],
        "indexed_at": parse_timestamp(get_nested(item, "indexed", "date-time")),
        "source_url": value_if_type(get_nested(item, "URL"), str),
        "raw_payload": payload,
    }
    if row["doi"]:
        return row | {KEY: row["doi"], "key_kind": "doi"}
    fallback_text = "|".join(
        str(row[name] or "") for name in ("title", "publisher", "published_date")
    ).lower()
    kind, text = (
        ("unreadable", payload) if item is None else ("fallback", fallback_text)
    )
    return row | {
        KEY: f"missing-doi-{hashlib.sha256(text.encode()).hexdigest():.24}",
        "key_kind": kind,
    }


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@cache
def flat_lines(sf_dir: str) -> list[dict]:
    lines = sorted(input_rows(sf_dir, "work_lines"), key=lambda line: line["line_id"])
    return [line | flat(line["payload"]) for line in lines]


def to_archive_line(payload: str) -> str:
    return regex.sub("[\r\n]", " ", payload)


def in_window(
    row: dict, first: date = date(2024, 1, 1), last: date | None = None
) -> bool:
    published = row["published_date"]
    return (
        row["work_type"] == "journal-article"
        and published is not None
        and first <= published <= (last or date.max)
    )


def is_at_or_after_watermark(row: dict, mark: datetime | None) -> bool:
    return mark is None or (row["indexed_at"] is not None and row["indexed_at"] >= mark)


def backlog_place(row: dict) -> tuple:
    return (
        row["indexed_at"] or datetime.max.replace(tzinfo=UTC),
        row[KEY],
        row["line_id"],
    )


def run_ingest(
    bronze: dict[str, dict],
    lines: list[dict],
    mark: datetime | None,
    cap: int | None = None,
) -> dict:
    """Apply one ingest run with the default scope to ``bronze`` in place, line by line, and return its metrics."""
    query_terms = words("artificial intelligence")
    fetched = [
        row
        for row in lines
        if in_window(row)
        and is_at_or_after_watermark(row, mark)
        and query_terms & words(row["title"])
    ]
    if cap is not None:
        fetched = sorted(fetched, key=backlog_place)[:cap]
    existing_keys = set(bronze)
    action_counts = Counter()
    for row in fetched:
        action = "updated" if row[KEY] in existing_keys else "inserted"
        action_counts[action] += 1
        bronze[row[KEY]] = row | {"action": action}
    return {
        "mode": "full" if mark is None else "incremental",
        "mark_used": mark,
        "fetched": len(fetched),
        "inserted": action_counts["inserted"],
        "updated": action_counts["updated"],
        "bronze_records": len(bronze),
        "bronze_citations": sum(row["citation_count"] or 0 for row in bronze.values()),
        "new_mark": max(
            filter(None, (row["indexed_at"] for row in fetched)), default=mark
        ),
    }


def read_stored_bronze(sf_dir: str) -> dict[str, dict]:
    return {
        row[KEY]: row | {"action": "kept"} for row in input_rows(sf_dir, "raw_works")
    }


def read_default_watermark(sf_dir: str) -> datetime | None:
    state = {
        row["state_key"]: row["state_value"]
        for row in input_rows(sf_dir, "extract_state")
    }
    return parse_timestamp(state.get("indexed_at:84b93c9d3b02c32a"))


def parse_response_message(response: dict) -> dict | None:
    return (
        value_if_type(
            get_nested(parse_json_object(response["response_body"]), "message"), dict
        )
        if response["http_status"] == 200
        else None
    )


def deduplicate_pages(responses: list[dict]) -> dict[tuple[str, str], dict]:
    pages = {}
    for response in sorted(
        responses, key=lambda row: (row["batch_id"], row["response_id"])
    ):
        if (message := parse_response_message(response)) is not None:
            content = {
                "items": value_if_type(message.get("items"), list) or [],
                "next": value_if_type(message.get("next-cursor"), str),
            }
            pages.setdefault(
                (response["batch_id"], response["request_cursor"]), response | content
            )
    return pages


def extract_page_items(responses: list[dict]) -> list[dict]:
    """Return the work items of the deduplicated pages in load order."""
    return [
        page
        | {
            "item_position": position,
            "item": item,
            "raw_doi": value_if_type(item.get("DOI"), str),
        }
        for page in deduplicate_pages(responses).values()
        for position, item in enumerate(page["items"], start=1)
        if type(item) is dict
    ]


def audit_pagination(responses: list[dict]) -> list[dict]:
    pages = deduplicate_pages(responses)
    audits = []
    for batch_id in {response["batch_id"] for response in responses}:
        visited, cursor, stop_reason = {}, "*", None
        while stop_reason is None:
            if (batch_id, cursor) not in pages:
                stop_reason = "missing_page"
                break
            page = visited[cursor] = pages[batch_id, cursor]
            cursor = page["next"]
            stop_conditions = {
                "empty_page": not page["items"],
                "no_cursor": not cursor,
                "repeated_cursor": cursor in visited,
            }
            stop_reason = next(
                (name for name, applies in stop_conditions.items() if applies), None
            )
        audits.append(
            {
                "batch_id": batch_id,
                "pages_read": len(visited),
                "item_count": sum(len(page["items"]) for page in visited.values()),
                "stop_reason": stop_reason,
                "unreached_pages": sum(batch == batch_id for batch, _ in pages)
                - len(visited),
                "unusable_responses": sum(
                    row["batch_id"] == batch_id and parse_response_message(row) is None
                    for row in responses
                ),
            }
        )
    return audits


def replay_deliveries(deliveries: Iterable[tuple[str, str]]) -> list[dict]:
    """Return the Bronze rows after upserting (batch id, payload) pairs in order into an empty table."""
    bronze = {}
    for batch_id, payload in deliveries:
        row = flat(payload)
        existing = bronze.get(row[KEY], {"first_batch_id": batch_id, "deliveries": 0})
        counts = {
            "deliveries": existing["deliveries"] + 1,
            "author_count": len(row["authors"]),
        }
        bronze[row[KEY]] = (
            existing
            | row
            | counts
            | {"batch_id": batch_id, "payload_md5": md5(payload)}
        )
    return list(bronze.values())


def bronze_from_pages(sf_dir: str) -> list[dict]:
    return replay_deliveries(
        (row["batch_id"], json.dumps(row["item"]))
        for row in extract_page_items(input_rows(sf_dir, "response_pages"))
    )


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(groups: Iterable[Iterable]) -> list[set]:
    """Merge overlapping groups into disjoint connected components."""
    component_by_node = {}
    for group in groups:
        components = sorted(
            (component_by_node.get(node, {node}) for node in group), key=len
        )
        merged = components.pop()
        nodes_to_merge = set(group).union(
            *(component for component in components if component is not merged)
        )
        merged |= nodes_to_merge
        component_by_node.update(dict.fromkeys(nodes_to_merge, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def compute_random_walk_scores(
    author_lists: list[list[str]], iterations: int = 20
) -> list[dict]:
    paper_counts = Counter(author for authors in author_lists for author in authors)
    scores = {author: 1 / len(paper_counts) for author in paper_counts}
    for _ in range(iterations):
        contributions = Counter()
        for authors in author_lists:
            paper_score = sum(
                scores[author] / paper_counts[author] for author in authors
            )
            contributions.update(dict.fromkeys(authors, paper_score / len(authors)))
        scores = {
            author: 0.15 / len(paper_counts) + 0.85 * contributions[author]
            for author in paper_counts
        }
    return [
        {"person": author, "paper_count": paper_counts[author], "score": score}
        for author, score in scores.items()
    ]
