"""DuckDB SQL reference implementations of the deduplication queries, used by the tests.

Each statement checks all windows or all pairs by brute force, so it suits small tables only.
"""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _gaps_sql(width: int) -> str:
    """Build SQL for the gaps between removed windows, using the ``starts`` and ``texts`` CTEs."""
    return f"""
    SELECT doc_id, start AS stop, lag(start + {width}, 1, 0) OVER in_text AS first,
        row_number() OVER in_text AS turn
    FROM (SELECT doc_id, start FROM starts UNION ALL SELECT doc_id, size FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY first < stop OR turn IN (1, count(*) OVER (PARTITION BY doc_id))"""


BYTES_WITHOUT_REPEATS_SQL = f"""
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS size
    FROM documents
),
blocks AS (
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 398) AS digits
    FROM (SELECT *, unnest(range(0, size - 99, 100)) AS origin FROM texts)
),
starts AS (
    SELECT doc_id, origin + shift AS start
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS shift FROM blocks)
    QUALIFY row_number() OVER (
        PARTITION BY md5_number(substr(digits, 2 * shift + 1, 200)) ORDER BY doc_id, start
    ) > 1
),
gaps AS ({_gaps_sql(100)})
SELECT doc_id, size AS n_bytes, (size - sum(stop - first))::BIGINT AS n_removed,
    count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(digits[2 * first + 1 : 2 * stop], '' ORDER BY stop))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, size
"""

WORDS_WITHOUT_REPEATS_SQL = f"""
WITH texts AS (SELECT doc_id, {_words_sql("text")} AS words, len(words) AS size FROM documents),
starts AS (
    SELECT doc_id, start FROM (SELECT *, unnest(range(size - 34)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY array_to_string(words[start + 1 : start + 35], ' ')) > 1
),
gaps AS ({_gaps_sql(35)})
SELECT doc_id, size AS n_words, (size - sum(stop - first))::BIGINT AS n_removed,
    sha256(coalesce(array_to_string(flatten(list(words[first + 1 : stop] ORDER BY stop)), ' '), ''))
        AS kept_sha256
FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, size
"""

SHINGLE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")} AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start + 1 : start + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(greatest(len(words) - 2, 1))) AS start FROM texts)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 90 * (min(a.n_shingles + b.n_shingles) - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
