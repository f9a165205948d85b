"""Jobs over a folder of sales tables.

Each job takes (spark, data_dir) and returns a DataFrame; `JOBS` names them
for the command line and the tests.
"""

from __future__ import annotations

from ledgerline.plans import analytics, maintenance, permissions, report, rules

JOBS = {
    "quotation_follow_up": report.quotation_follow_up,
    "quotation_follow_up_filtered": report.quotation_follow_up_filtered,
    "quotation_filter": report.quotation_filter,
    "quotation_lines": report.quotation_lines,
    "ordered_quantity": report.ordered_quantity,
    "quotation_fulfilment": report.quotation_fulfilment,
    "quotation_total_once": report.quotation_total_once,
    "document_list": report.document_list,
    "user_role_flags": permissions.user_role_flags,
    "role_name_anomalies": permissions.role_name_anomalies,
    "subordinates": permissions.subordinates,
    "managers": permissions.managers,
    "team_members": permissions.team_members,
    "team_sales_persons": permissions.team_sales_persons,
    "hierarchy_depth": permissions.hierarchy_depth,
    "reporting_cycles": permissions.reporting_cycles,
    "customer_scope": permissions.customer_scope,
    "sales_document_scope": permissions.sales_document_scope,
    "outsider_scope": permissions.outsider_scope,
    "team_owned_scope": permissions.team_owned_scope,
    "owner_or_manager_scope": permissions.owner_or_manager_scope,
    "team_customer_scope": permissions.team_customer_scope,
    "assigned_customer_scope": permissions.assigned_customer_scope,
    "direct_report_scope": permissions.direct_report_scope,
    "network_customer_visibility": permissions.network_customer_visibility,
    "network_sales_visibility": permissions.network_sales_visibility,
    "owner_team_check": permissions.owner_team_check,
    "quotation_access": permissions.quotation_access,
    "customer_access": permissions.customer_access,
    "blocked_item_audit": rules.blocked_item_audit,
    "blocked_item_exposure": rules.blocked_item_exposure,
    "item_permission": rules.item_permission,
    "discount_entitlements": rules.discount_entitlements,
    "amount_discount_audit": rules.amount_discount_audit,
    "percent_discount_audit": rules.percent_discount_audit,
    "price_list_change_audit": rules.price_list_change_audit,
    "high_discount_notice": rules.high_discount_notice,
    "discount_policy_audit": rules.discount_policy_audit,
    "quotation_validity": rules.quotation_validity,
    "approval_routing": rules.approval_routing,
    "discount_tier_exposure": rules.discount_tier_exposure,
    "table_snapshot": maintenance.table_snapshot,
    "raw_document_load": maintenance.raw_document_load,
    "replace_grants": maintenance.replace_grants,
    "revoke_role_grants": maintenance.revoke_role_grants,
    "cascade_permission_type": maintenance.cascade_permission_type,
    "revoked_grant_counts": maintenance.revoked_grant_counts,
    "quotation_conversion_by_month": analytics.quotation_conversion_by_month,
    "open_quotation_backlog": analytics.open_quotation_backlog,
    "over_ordered_lines": analytics.over_ordered_lines,
    "orphan_order_lines": analytics.orphan_order_lines,
    "team_pipeline_value": analytics.team_pipeline_value,
    "approx_customers_per_item": analytics.approx_customers_per_item,
    "quotation_value_quantiles": analytics.quotation_value_quantiles,
    "top_quoted_items": analytics.top_quoted_items,
    "quotation_conversion_model": analytics.quotation_conversion_model,
    "approval_queue": analytics.approval_queue,
    "quotation_aging": analytics.quotation_aging,
    "sales_person_performance": analytics.sales_person_performance,
    "last_quoted_price": analytics.last_quoted_price,
    "item_companions": analytics.item_companions,
    "item_demand_forecast": analytics.item_demand_forecast,
    "unlogged_changes": rules.unlogged_changes,
    "visibility_switch_impact": permissions.visibility_switch_impact,
    "restricted_scope_counts": permissions.restricted_scope_counts,
    "effective_permissions": permissions.effective_permissions,
    "leaver_handover": maintenance.leaver_handover,
    "broken_links": maintenance.broken_links,
    "approval_bypass_audit": rules.approval_bypass_audit,
    "split_quotation_audit": rules.split_quotation_audit,
}
