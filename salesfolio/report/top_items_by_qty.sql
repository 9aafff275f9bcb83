-- uses: list_rows, item_labels
SELECT cust, tf, cat, entry AS item_id, vendor, item, itemdesc, slscy, slspy, slsvar, qtycy, qtypy, r
FROM list_rows LEFT JOIN item_labels ON item_labels.item_id = entry
WHERE kind = 'item by qty'
