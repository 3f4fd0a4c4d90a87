"""Brute-force reference implementations for checking Spark job logic that SQL cannot express."""

import gzip
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

from rateatlas.schemas import FILE_FIELDS, OBJECT_FIELDS, PLAN_FIELDS


def parse_month(name: str) -> str | None:
    date_match = re.search("([0-9]{4})-([0-9]{2})-[0-9]{2}", name)
    return date_match and f"{date_match[2]}-{date_match[1]}"


def url_file_name(url: str | None) -> str | None:
    return url and url.split("/")[-1]


def state_pieces(url: str | None) -> list[str]:
    return [] if url is None else url_file_name(url).split("_")[0:3:2]


def document_name(row: dict) -> str:
    return url_file_name(row["source_url"]).split(".")[0]


def get_urls(item: dict) -> list[str | None]:
    return [file and file["location"] for file in item["in_network_files"] or []]


def get_plans(item: dict) -> list[dict]:
    return [
        plan or dict.fromkeys(PLAN_FIELDS) for plan in item["reporting_plans"] or []
    ]


def get_links(items: Iterable[dict]) -> list[tuple[dict, str | None]]:
    return [
        (plan, url)
        for item in items
        for plan in get_plans(item)
        for url in get_urls(item)
    ]


def _conform_value(value, schema):
    if schema is str:
        return str(value) if type(value) in (str, int) else None
    if isinstance(schema, list):
        return (
            [_conform_value(element, schema[0]) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(value, dict):
        return {
            key: _conform_value(value.get(key), field_schema)
            for key, field_schema in schema.items()
        }
    return None


def conform_objects(elements: list) -> list[dict]:
    """Conform the JSON objects in ``elements`` to the fixed schema, dropping other values."""
    file_schema = dict.fromkeys(FILE_FIELDS, str)
    plan_schema = dict.fromkeys(PLAN_FIELDS, str)
    object_schema = dict(
        zip(OBJECT_FIELDS, [file_schema, [file_schema], [plan_schema]])
    )
    return [item for item in _conform_value(elements, [object_schema]) if item]


def decompress_payload(row: dict) -> bytes:
    return (
        gzip.decompress(row["payload"])
        if row["source_url"].endswith(".gz")
        else row["payload"]
    )


def read_document(row: dict) -> tuple[str, list[dict] | None]:
    """Return a fetch's intake status and its parsed objects (None if it is unreadable)."""
    content = row["payload"]
    if not content:
        return "empty", None
    if content.startswith(b"\x1f\x8b") != row["source_url"].endswith(".gz"):
        return "wrong_compression", None
    try:
        document = json.loads(decompress_payload(row).decode(), parse_constant=int)
    except (ValueError, OSError, EOFError, zlib.error):
        return "broken", None
    if not isinstance(document, dict) or not isinstance(
        document.get("reporting_structure"), list
    ):
        return "no_structure", None
    items = conform_objects(document["reporting_structure"])
    if not items:
        return "no_objects", items
    return "ok" if parse_month(document_name(row)) else "undated", items


def readable(rows: Iterable[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each readable fetch with its parsed objects, oldest first."""
    for row in sorted(rows, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        if (items := read_document(row)[1]) is not None:
            yield row, items


def group_by_insurer_month(
    objects: Iterable[dict],
) -> dict[tuple[str, str], list[dict]]:
    groups = defaultdict(list)
    for row in objects:
        if month := parse_month(row["index_file_name"]):
            groups[row["insurer"], month].append(row)
    return groups


def plans_by_url(objects: Iterable[dict]) -> dict[str, set[str]]:
    plan_ids_by_url = defaultdict(set)
    for plan, url in get_links(objects):
        if url is not None and plan["plan_id"] is not None:
            plan_ids_by_url[url].add(plan["plan_id"])
    return plan_ids_by_url


def merge_overlapping(sets: Iterable[set]) -> list[set]:
    merged = []
    for current in sets:
        overlapping = [group for group in merged if group & current]
        merged = [group for group in merged if not group & current] + [
            current.union(*overlapping)
        ]
    return merged


def greedy_cover(plan_ids_by_url: dict[str, set[str]]) -> list[str]:
    uncovered, selected_urls = set().union(*plan_ids_by_url.values()), []
    while uncovered:
        selected_urls.append(
            min(
                plan_ids_by_url,
                key=lambda url: (-len(plan_ids_by_url[url] & uncovered), url),
            )
        )
        uncovered -= plan_ids_by_url[selected_urls[-1]]
    return selected_urls
