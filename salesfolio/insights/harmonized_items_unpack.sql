WITH sections AS (
    SELECT origin, legacy_customer, section, json_extract(try_cast(body AS JSON), '$[*]') AS elements
    FROM harmonized_dataset UNPIVOT (body FOR section IN (item_sls, item_qty, returns))
)
SELECT origin, legacy_customer, section, pos::INT AS pos,
       e ->> 'tf' AS tf, e ->> 'cat' AS cat, e ->> 'vendor' AS vendor, e ->> 'item' AS item,
       e ->> 'itemdesc' AS itemdesc,
       (e ->> 'slscy')::DECIMAL(20, 2) AS slscy,
       (e ->> 'slspy')::DECIMAL(20, 2) AS slspy,
       (e ->> 'slsvar')::DECIMAL(20, 2) AS slsvar,
       (e ->> 'qtycy')::BIGINT AS qtycy,
       (e ->> 'qtypy')::BIGINT AS qtypy
FROM (SELECT * EXCLUDE (elements), unnest(elements) AS e, generate_subscripts(elements, 1) AS pos FROM sections)
