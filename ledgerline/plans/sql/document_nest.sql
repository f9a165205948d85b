-- Each quotation with its lines ordered by idx then line name; [] when it has none.
SELECT q.name,
       coalesce((SELECT list(struct_pack(idx := qi.idx, item_code := qi.item_code, qty := qi.qty, amount := qi.amount)
                             ORDER BY qi.idx, qi.name)
                 FROM quotation_item qi WHERE qi.parent = q.name), []) AS items
FROM quotation q
