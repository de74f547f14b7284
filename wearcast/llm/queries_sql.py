"""DuckDB SQL reference implementations of the exact corpus queries. Input tables must have unique ids."""


def _removal_flags_sql(width: int) -> str:
    """Build CTEs that flag each row of ``judged`` (a word or byte) covered by a duplicate window of ``width`` rows."""
    return f"""
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS is_removed
    FROM judged),
removed AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered)"""


SUBSTRING_DEDUP = rf"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)),
passages AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM passages),
{_removal_flags_sql(50)}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256,
    count(*) FILTER (opens_span) AS n_spans
FROM documents LEFT JOIN removed USING (doc_id)
GROUP BY doc_id"""

# Each byte is two hex digits. Substrings are extracted from two adjacent 200-byte blocks rather than the full text.
SUFFIX_ARRAY_DEDUP = f"""
WITH blocks AS (
    SELECT doc_id, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS block_no
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{{1,400}}') AS blocks FROM documents)),
stretches AS (SELECT *, concat(block, lead(block) OVER (PARTITION BY doc_id ORDER BY block_no)) AS stretch FROM blocks),
starts AS (
    SELECT doc_id, 200 * block_no + shift AS place, substr(stretch, 2 * shift + 1, 400) AS ahead
    FROM (SELECT *, unnest(range(length(block) // 2)) AS shift FROM stretches)),
passages AS (
    SELECT doc_id, place, left(ahead, 2) AS byte, length(ahead) = 400 AS is_whole, md5_number(ahead) AS passage
    FROM starts),
judged AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeat FROM passages),
{_removal_flags_sql(200)}
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN removed USING (doc_id)
GROUP BY doc_id"""

# Every five hex digits of a digest map to four base32 characters. Assumes URLs need no percent-encoding.
ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
captures AS (SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, letter // 4 * 5 + 1, 5))::BIGINT >> (15 - letter % 4 * 5)) & 31)]
        FOR letter IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to, url
FROM captures"""
