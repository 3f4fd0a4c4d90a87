"""Test splitting documents into parts. All documents, including corrupt ones, are synthetic."""

import gzip
import io
import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateatlas.sources import parts
from rateatlas.sources.parts import split_document
from tests.builders import make_document, item

texts = st.text('ab"\\[]{},:é', max_size=6)
values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | texts,
    lambda children: st.lists(children)
    | st.dictionaries(texts | st.just("reporting_structure"), children),
    max_leaves=12,
)
KEYS = ["a", "reporting_structure", r"reporting\u005Fstructure"]
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def parse_objects_from_parts(
    content: bytes, gzipped: bool = False, part_bytes: int = 7
) -> list[dict] | None:
    """Return the objects from all parts in order, or None if any part has an error or invalid JSON."""
    all_elements = []
    for _, _, error, part in split_document(io.BytesIO(content), gzipped, part_bytes):
        try:
            parsed = json.loads(error or part)
        except ValueError:
            return None
        elements = (
            parsed.get("reporting_structure") if isinstance(parsed, dict) else None
        )
        all_elements += elements if isinstance(elements, list) else []
    return [element for element in all_elements if isinstance(element, dict)]


@hypothesis_settings
@given(
    st.lists(values),
    values,
    st.sampled_from([None, 1]),
    st.booleans(),
    st.integers(5, 60),
)
def test_parses_objects_for_any_part_size(
    elements, sibling_value, indent, ensure_ascii, part_bytes
):
    document = {
        "before": sibling_value,
        "reporting_structure": elements,
        "after": sibling_value,
    }
    content = json.dumps(document, indent=indent, ensure_ascii=ensure_ascii).encode()
    expected = [element for element in elements if isinstance(element, dict)]
    assert parse_objects_from_parts(content, part_bytes=part_bytes) == expected


@pytest.mark.parametrize("part_bytes", [5, 23])
def test_mutated_document_is_rejected_iff_json_is_invalid(part_bytes):
    valid_json = b'{"a":{"b":[1,2]},"reporting_structure":[{"c":[{},"\\\\"]},null,{"n":-1.5e3},{}]}'
    for offset in range(len(valid_json)):
        for replacement in [b"", b",,", *map(str.encode, '{}[],:"\\0 ')]:
            content = valid_json[:offset] + replacement + valid_json[offset + 1 :]
            try:
                json.loads(content)
            except ValueError:
                assert (
                    parse_objects_from_parts(content, part_bytes=part_bytes) is None
                ), content
            else:
                assert parse_objects_from_parts(
                    content, False, part_bytes
                ) == parse_objects_from_parts(content, False, 999)


@pytest.mark.parametrize("zipped", [False, True])
def test_detects_truncation_at_any_offset(zipped):
    content = make_document([item(["1"], ["a"]), item()])
    content = gzip.compress(content) if zipped else content
    assert len(parse_objects_from_parts(content, zipped)) == 2
    assert all(
        parse_objects_from_parts(content[:length], zipped) is None
        for length in range(len(content))
    )


def test_small_document_is_returned_unchanged():
    content = make_document([item()] * 3, indent=2)
    assert list(split_document(io.BytesIO(gzip.compress(content)), True)) == [
        (0, True, None, content)
    ]


def test_supports_multi_member_gzip():
    content = make_document([item()] * 3)
    assert (
        len(
            parse_objects_from_parts(
                gzip.compress(content[:50]) + gzip.compress(content[50:]), True
            )
        )
        == 3
    )


def test_objects_under_escaped_key_are_not_split():
    content = rb'{"reporting_structure": [{"a": [1, 2, 3, 4, 5, 6, 7, 8, 9]}]}'
    assert parse_objects_from_parts(content) == [{"a": list(range(1, 10))}]


@pytest.mark.parametrize("nested", [False, True])
def test_peak_memory_is_bounded_for_large_documents(nested):
    content = make_document([item(["1"], ["x" * 2000])] * 30_000)
    content = gzip.compress(
        b'{"old": %s}' % content if nested else content, compresslevel=1
    )
    tracemalloc.start()
    part_sizes = [
        len(part) for *_, part in split_document(io.BytesIO(content), True, 2**20)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(part_sizes) > 60 * 2**20
    assert peak_bytes < 10 * 2**20


def test_oversized_value_raises_without_unbounded_buffering(monkeypatch):
    monkeypatch.setattr(parts, "LONGEST_VALUE", 1000)
    stream = io.BytesIO(b'{"reporting_structure": ["' + b"{}," * 100_000)
    with pytest.raises(OverflowError):
        list(split_document(stream, False, 100))
    assert stream.tell() < 2000


@hypothesis_settings
@given(
    st.lists(st.tuples(st.sampled_from(KEYS), values | st.lists(values))),
    st.integers(5, 400),
)
def test_duplicate_keys_use_first_array_for_any_part_size(members, part_bytes):
    content = "{%s}" % ", ".join(
        f'"{key}" : {json.dumps(value)}' for key, value in members
    )
    first_array = next(
        (value for key, value in members if key != "a" and isinstance(value, list)), []
    )
    expected = [element for element in first_array if isinstance(element, dict)]
    assert parse_objects_from_parts(content.encode(), part_bytes=part_bytes) == expected


def test_io_error_is_raised_instead_of_reported_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if size > 2:
                raise OSError("connection lost")
            return super().read(size)

    with pytest.raises(OSError, match="connection lost"):
        list(split_document(FailingStream(make_document([item()])), False))


def test_small_document_does_not_allocate_full_part_buffer():
    content = gzip.compress(make_document([item()]))
    tracemalloc.start()
    list(split_document(io.BytesIO(content), True))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < parts.PART_BYTES / 8


def test_large_payload_is_split_without_full_copy():
    content = make_document([item(["1"], ["x" * 2000])] * 15_000)
    batch = pa.record_batch(
        {"source": [content, None], "zipped": [False] * 2, "name": ["a", "b"]}
    )
    tracemalloc.start()
    errors = {
        (row_index, error)
        for row_index, (_, _, error, _) in parts._iter_batch_parts(batch, 2**20)
    }
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert errors == {(0, None), (1, parts.EMPTY)}
    assert peak_bytes < len(content) / 2
