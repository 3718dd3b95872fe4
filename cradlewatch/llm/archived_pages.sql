-- What archived_pages returns, for DuckDB.
WITH placed AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        row_number() OVER equal_payloads > 1 AS is_revisit,
        first_value(page_id) OVER equal_payloads AS first_page
    FROM pages
    WINDOW equal_payloads AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INTEGER + 1]
            FOR place IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_page, NULL) AS refers_to
FROM placed
