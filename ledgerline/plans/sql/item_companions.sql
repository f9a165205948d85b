with held as (
    select distinct i.parent, i.item_code
    from quotation_item i join quotation q on q.name = i.parent
    where q.docstatus = 1 and i.item_code is not null
),
counts as (select item_code, count(*) as n from held group by item_code),
pairs as (
    select a.item_code, b.item_code as companion, count(*) as n_together
    from held a join held b on a.parent = b.parent and a.item_code <> b.item_code
    group by all having count(*) >= 3
),
scored as (
    select p.*, n_together / (x.n + y.n - n_together)::double as similarity
    from pairs p join counts x on x.item_code = p.item_code join counts y on y.item_code = p.companion
    where p.companion not in (select name from item_master where disabled)
)
select item_code, row_number() over (partition by item_code order by similarity desc, companion) as rank, companion, n_together, similarity
from scored
qualify rank <= 5
