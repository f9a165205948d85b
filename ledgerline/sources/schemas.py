"""Declared schemas of the sales-operations tables.

Every table is read with its schema stated up front, so a file that drifts
(a renamed column, a widened type) fails at read time instead of silently
changing results. Money is decimal(18,2), percentages decimal(9,2) and
quantities decimal(18,3); arithmetic stays in decimals throughout.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
PCT = DecimalType(9, 2)
QTY = DecimalType(18, 3)
S = StringType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QUOTATION = _struct(
    ("name", S), ("party_name", S), ("customer_name", S), ("company", S), ("currency", S),
    ("transaction_date", DateType()), ("valid_till", DateType()), ("owner", S),
    ("account_manager", S), ("workflow_state", S), ("status", S), ("docstatus", IntegerType()),
    ("selling_price_list", S), ("additional_discount_percentage", PCT), ("discount_amount", MONEY),
    ("total", MONEY), ("net_total", MONEY), ("total_taxes_and_charges", MONEY),
    ("grand_total", MONEY), ("base_grand_total", MONEY), ("in_words", S), ("terms", S),
    ("custom_commercial_registration", S), ("custom_buyer_id", S),
    ("creation", TimestampType()), ("modified", TimestampType()),
)

QUOTATION_ITEM = _struct(
    ("name", S), ("parent", S), ("idx", IntegerType()), ("item_code", S), ("item_name", S),
    ("item_group", S), ("description", S), ("warehouse", S), ("uom", S), ("qty", QTY),
    ("rate", MONEY), ("amount", MONEY), ("discount_percentage", PCT), ("discount_amount", MONEY),
    ("distributed_discount_amount", MONEY), ("net_rate", MONEY), ("net_amount", MONEY),
)

SALES_ORDER_ITEM = _struct(
    ("name", S), ("idx", IntegerType()), ("item_code", S), ("item_group", S), ("qty", QTY),
    ("rate", MONEY), ("amount", MONEY), ("prevdoc_docname", S),
)

SALES_ORDER = _struct(
    ("name", S), ("customer", S), ("customer_name", S), ("company", S),
    ("transaction_date", DateType()), ("delivery_date", DateType()), ("owner", S),
    ("account_manager", S), ("docstatus", IntegerType()), ("status", S), ("currency", S),
    ("grand_total", MONEY), ("creation", TimestampType()),
    ("items", ArrayType(SALES_ORDER_ITEM, True)),
)

SALES_INVOICE_ITEM = _struct(
    ("idx", IntegerType()), ("item_code", S), ("item_name", S), ("description", S), ("qty", QTY),
    ("uom", S), ("stock_uom", S), ("rate", MONEY), ("discount_percentage", PCT),
    ("discount_amount", MONEY), ("amount", MONEY),
)

SALES_INVOICE = _struct(
    ("name", S), ("customer", S), ("customer_name", S), ("company", S),
    ("posting_date", DateType()), ("currency", S), ("docstatus", IntegerType()), ("po_no", S),
    ("po_date", DateType()), ("total", MONEY), ("discount_amount", MONEY), ("net_total", MONEY),
    ("total_taxes_and_charges", MONEY), ("grand_total", MONEY), ("contact_mobile", S),
    ("contact_email", S), ("phone", S), ("customer_address", S), ("shipping_address_name", S),
    ("company_address", S), ("remarks", S), ("custom_commercial_registration", S),
    ("custom_buyer_id", S), ("items", ArrayType(SALES_INVOICE_ITEM, True)),
)

SALES_TEAM_ENTRY = _struct(("sales_person", S), ("allocated_percentage", DoubleType()))

CUSTOMER_MASTER = _struct(
    ("name", S), ("customer_name", S), ("customer_group", S), ("territory", S), ("owner", S),
    ("account_manager", S), ("creation", TimestampType()), ("custom_commercial_registration", S),
    ("custom_buyer_id", S), ("sales_team", ArrayType(SALES_TEAM_ENTRY, True)),
)

EMPLOYEE = _struct(
    ("name", S), ("employee_name", S), ("user_id", S), ("reports_to", S), ("company", S),
    ("status", S), ("sales_person", S),
)

HAS_ROLE = _struct(("parent", S), ("parenttype", S), ("role", S))

ITEM_MASTER = _struct(
    ("name", S), ("item_name", S), ("item_group", S), ("stock_uom", S),
    ("disabled", BooleanType()), ("standard_rate", MONEY),
)

ADDRESS_LINK = _struct(("link_doctype", S), ("link_name", S))

ADDRESS = _struct(
    ("name", S), ("address_title", S), ("address_type", S), ("address_line1", S),
    ("address_line2", S), ("city", S), ("country", S), ("pincode", S),
    ("links", ArrayType(ADDRESS_LINK, True)),
)

COMPANY = _struct(
    ("name", S), ("abbr", S), ("custom_company_registration", S), ("tax_id", S),
    ("default_currency", S), ("country", S),
)

# The fourteen permission flags of a custom grant, in declaration order.
GRANT_FLAGS = (
    "select", "read", "write", "create", "delete", "print", "email", "report", "import",
    "export", "share", "amend", "submit", "cancel",
)

CUSTOM_PERM = StructType(
    [StructField("name", S), StructField("role", S), StructField("permlevel", IntegerType()),
     StructField("perm_type", S)]
    + [StructField(flag, BooleanType()) for flag in GRANT_FLAGS]
)

DOCTYPE_REGISTRY = _struct(
    ("name", S), ("module", S), ("istable", BooleanType()), ("issingle", BooleanType()),
    ("perm_types", ArrayType(S, True)), ("custom_perms", ArrayType(CUSTOM_PERM, True)),
)

SAVE_ITEM = _struct(
    ("idx", IntegerType()), ("item_code", S), ("item_group", S), ("qty", QTY), ("rate", MONEY),
)

DOC_SAVE = _struct(
    ("event_id", LongType()), ("saved_at", TimestampType()), ("received_at", TimestampType()),
    ("doctype", S), ("docname", S), ("user", S), ("docstatus", IntegerType()),
    ("workflow_state", S), ("additional_discount_percentage", PCT), ("discount_amount", MONEY),
    ("net_total", MONEY), ("base_grand_total", MONEY), ("selling_price_list", S),
    ("items", ArrayType(SAVE_ITEM, True)),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "quotation": QUOTATION,
    "quotation_item": QUOTATION_ITEM,
    "sales_order": SALES_ORDER,
    "sales_invoice": SALES_INVOICE,
    "customer_master": CUSTOMER_MASTER,
    "employee": EMPLOYEE,
    "has_role": HAS_ROLE,
    "item_master": ITEM_MASTER,
    "address": ADDRESS,
    "company": COMPANY,
    "doctype_registry": DOCTYPE_REGISTRY,
    "doc_save": DOC_SAVE,
}
