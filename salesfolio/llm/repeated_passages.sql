WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes FROM documents
), places AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest([digits[2 * i + 1:2 * i + 200] FOR i IN range(n_bytes)]) AS ahead
    FROM texts
), repeats AS (
    SELECT doc_id, place, ahead[:2] AS byte,
           length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places
), covered AS (
    SELECT *, max(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone FROM repeats
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
