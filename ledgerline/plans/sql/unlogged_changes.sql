with saves as (
    select * from doc_save where doctype in ('Quotation', 'Sales Order')
    qualify row_number() over (partition by doctype, docname order by saved_at desc, event_id desc) = 1
),
saved_lines as (
    select doctype, docname, list([l.idx::varchar, l.item_code, l.item_group, l.qty::varchar, l.rate::varchar] order by l.idx, l.item_code, l.item_group, l.qty, l.rate) as lines
    from (select doctype, docname, unnest(items) as l from saves) group by all
),
stored_lines as (
    select doctype, docname, list([idx::varchar, item_code, item_group, qty::varchar, rate::varchar] order by idx, item_code, item_group, qty, rate) as lines
    from (
        select 'Quotation' as doctype, parent as docname, idx, item_code, item_group, qty, rate
        from (select distinct on (name) * from quotation_item)
        union all
        select 'Sales Order', name, l.idx, l.item_code, l.item_group, l.qty, l.rate from (select name, unnest(items) as l from sales_order)
    )
    group by all
),
compared as (
    select
        s.doctype, s.docname, coalesce(q.name, o.name) is null as missing, s.event_id, s.saved_at,
        list_filter([
            case when q.name is not null and s.additional_discount_percentage is distinct from q.additional_discount_percentage then 'additional_discount_percentage' end,
            case when q.name is not null and s.base_grand_total is distinct from q.base_grand_total then 'base_grand_total' end,
            case when q.name is not null and s.discount_amount is distinct from q.discount_amount then 'discount_amount' end,
            case when s.docstatus is distinct from coalesce(q.docstatus, o.docstatus) then 'docstatus' end,
            case when a.lines is distinct from b.lines then 'items' end,
            case when q.name is not null and s.net_total is distinct from q.net_total then 'net_total' end,
            case when q.name is not null and s.selling_price_list is distinct from q.selling_price_list then 'selling_price_list' end,
            case when q.name is not null and s.workflow_state is distinct from q.workflow_state then 'workflow_state' end
        ], lambda x: x is not null) as changed
    from saves s
    left join quotation q on s.doctype = 'Quotation' and q.name = s.docname
    left join sales_order o on s.doctype = 'Sales Order' and o.name = s.docname
    left join saved_lines a on a.doctype = s.doctype and a.docname = s.docname
    left join stored_lines b on b.doctype = s.doctype and b.docname = s.docname
)
select doctype, docname, missing, case when missing then [] else changed end as changed, event_id as last_event_id, saved_at as last_saved_at
from compared
where missing or len(changed) > 0
