"""DuckDB SQL fragments shared by the queries' SQL statements."""

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
STEM_DATE_PATTERN = r"\d{4}-\d{2}(-\d{2})?"


def url_file_name(url: str) -> str:
    return f"string_split({url}, '/')[-1]"


def strip_query_and_fragment(url: str) -> str:
    return f"regexp_extract({url}, '^[^?#]*')"


def piece(name: str, position: int) -> str:
    return f"string_split({name}, '_')[{position}]"


def name_has_state(name: str, state: str) -> str:
    return f"({piece(name, 1)} = {state} OR {piece(name, 3)} = {state})"


def lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def upper(text: str) -> str:
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def _with_months(table: str) -> str:
    return f"""
    SELECT *, day[6:7] || '-' || day[1:4] AS reporting_month,
        CASE WHEN day[6:7] BETWEEN '01' AND '12'
            THEN day[1:4]::INT * 12 + day[6:7]::INT END AS month
    FROM (SELECT *, nullif(regexp_extract(index_file_name, '{DATE_PATTERN}'), '') AS day FROM {table})"""


NAME_COLUMNS = f"""{url_file_name("url")} AS network_file_name,
    {piece(url_file_name("url"), 1)} AS state1, {piece(url_file_name("url"), 3)} AS state2"""

# CTEs over toc_objects. `links` holds the dated links; `pairs` their distinct plan ids and URLs.
OBJECT_VIEWS = f"""
objects AS (
    SELECT *, coalesce(len(reporting_plans), 0) AS plans,
        coalesce(len(in_network_files), 0) AS files
    FROM ({_with_months("toc_objects")})
),
objects_once AS (SELECT DISTINCT ON (object_id) * FROM objects),
all_links AS (
    SELECT object_id, insurer, index_file_name, reporting_month, month, landed_at,
        p.plan_id, p.plan_id_type, p.plan_market_type, p.plan_name,
        f.location AS url, {url_file_name("f.location")} AS network_file_name
    FROM (
        SELECT *, unnest(in_network_files) AS f
        FROM (SELECT *, unnest(reporting_plans) AS p FROM objects)
    )
),
links AS (SELECT * FROM all_links WHERE reporting_month IS NOT NULL),
pairs AS (
    SELECT DISTINCT insurer, reporting_month, plan_id, url
    FROM links WHERE plan_id IS NOT NULL AND url IS NOT NULL
)"""


def _json_to_struct(json_expr: str, *fields: str) -> str:
    scalar_types = "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'"
    field_exprs = ", ".join(
        f"{field} := CASE WHEN json_type({json_expr}, '$.{field}') IN ({scalar_types}) "
        f"THEN json_extract_string({json_expr}, '$.{field}') END"
        for field in fields
    )
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN struct_pack({field_exprs}) END"


def _json_to_struct_list(key: str, *fields: str) -> str:
    return f"""CASE WHEN json_type(item, '$.{key}') = 'ARRAY' THEN list_transform(
        json_extract(item, '$.{key}[*]'), lambda e: {_json_to_struct("e", *fields)}) END AS {key}"""


# CTEs over landed_chunks. `elements` is null unless the text is a single valid JSON array.
CHUNK_VIEWS = rf"""
chunks AS (
    SELECT *,
        CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS elements,
        CASE WHEN regexp_full_match(label, '[1-9]\d{{0,16}}0') THEN label::BIGINT END AS number,
        label IN ('0', 'leftover') AS closing
    FROM (
        SELECT *, CASE WHEN json_valid(json_text) THEN json_text END AS content,
            regexp_extract(chunk_name, '-([^-]*)\.json$', 1) AS label
        FROM ({_with_months("landed_chunks")})
    )
),
chunk_objects AS (
    SELECT write_id, insurer, index_file_name, chunk_name, reporting_month, place, item,
        {_json_to_struct("json_extract(item, '$.allowed_amount_file')", "description", "location")}
            AS allowed_amount_file,
        {_json_to_struct_list("in_network_files", "description", "location")},
        {_json_to_struct_list("reporting_plans", "plan_id", "plan_id_type", "plan_market_type", "plan_name")}
    FROM (SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) AS place FROM chunks)
    WHERE json_type(item) = 'OBJECT'
)"""
