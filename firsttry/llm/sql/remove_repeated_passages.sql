WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 99)) AS start,
        unnest(list_transform(range(n_bytes - 99), lambda i: bytes[i + 1:i + 100])) AS content
    FROM texts
), later AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, start AS gap_end,
        lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM (SELECT * FROM later UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY gap_start IS NULL OR gap_start < gap_end
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_end - coalesce(gap_start, 0)))::BIGINT AS n_removed,
    count(*) FILTER (gap_end < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[coalesce(gap_start, 0) + 1:gap_end]), '' ORDER BY gap_end)))
        AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, n_bytes
