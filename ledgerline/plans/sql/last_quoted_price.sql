with lines as (
    select distinct i.name, i.parent, i.idx, i.item_code, i.uom, i.net_rate, q.party_name, q.currency, q.transaction_date as day
    from quotation_item i join quotation q on q.name = i.parent
    where q.docstatus = 1 and i.item_code is not null
)
select
    a.name as line_name, a.parent as quotation_name, a.item_code, a.net_rate,
    b.parent as previous_quotation, b.day as previous_date, b.net_rate as previous_net_rate,
    case when b.net_rate <> 0 then 100 * (a.net_rate - b.net_rate)::double / b.net_rate::double end as change_pct
from lines a
left join lines b
    on b.party_name = a.party_name and b.item_code = a.item_code and b.uom = a.uom and b.currency = a.currency and b.day < a.day
qualify row_number() over (
    partition by a.name order by b.day desc nulls last, b.parent desc, b.idx desc, b.name desc
) = 1
