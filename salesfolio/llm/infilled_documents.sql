WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS units, len(units) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * place, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS one,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS two,
           coalesce(array_to_string(units[:one], ''), '') AS head,
           coalesce(array_to_string(units[one + 1:two], ''), '') AS middle,
           coalesce(array_to_string(units[two + 1:], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
