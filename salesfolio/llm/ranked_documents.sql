WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark))
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS own_terms,
           count(DISTINCT id) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM terms WHERE NOT is_item
), scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf
                  // (1000 * postings.tf + 8 * (25 + 75 * own_terms * all_documents // all_terms)))
           )::BIGINT AS score
    FROM terms AS asked JOIN postings USING (term) WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
