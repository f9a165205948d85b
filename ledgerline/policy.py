"""Sales policy as data: role sets, discount tiers, approval limits.

Rules compare role names exactly (case and spaces matter), so the sets below
are the literal role strings. Company-scoped roles exist once per company
abbreviation. Everything is held in one frozen `Policy` so a deployment with
other companies or limits passes its own instance instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Abbreviations of the companies whose scoped roles the rules recognise.
COMPANY_CODES = ("DMS", "ALVOIP", "AVTECH")

# Roles of the network department, which the dormant visibility rules use.
NETWORK_MANAGER_ROLES = ("Sales Master Manager - Network", "Sales Manager - Network")
NETWORK_PRODUCT_ROLE = "Product MGR - Network"
NETWORK_COORDINATOR_ROLE = "Sales Coordinator - Network DEPT"
NETWORK_FIELD_ROLES = ("Senior Sales - Network DEPT", "Junior Sales - Network DEPT")
NETWORK_ROLES = (
    "Sales Master Manager - Network",
    "Sales Manager - Network",
    "Product MGR - Network",
    "Sales Coordinator - Network DEPT",
    "Senior Sales - Network DEPT",
    "Junior Sales - Network DEPT",
)

# Roles without a company suffix, used by the blocked-item and approval rules.
PLAIN_JUNIOR = "Junior Sales"
PLAIN_SENIOR = "Senior Sales"
PLAIN_TOP_ROLES = ("Sales Master Manager", "Sales Manager", "Product Manager", "CEO")

ADMINISTRATOR = "Administrator"
CEO = "CEO"
SYSTEM_MANAGER = "System Manager"

# Item group that plain juniors may not quote and company juniors may not pick.
BLOCKED_ITEM_GROUP = "Professional Service"


def scoped(prefix: str, codes: tuple[str, ...] = COMPANY_CODES) -> tuple[str, ...]:
    """Company-scoped role names: ``'<prefix> - <code>'`` for each company."""
    return tuple(f"{prefix} - {code}" for code in codes)


@dataclass(frozen=True)
class DiscountTier:
    """What a discount tier allows. `max_pct` of 100 means no cap is checked."""

    tier: str
    roles: tuple[str, ...]
    max_pct: Decimal
    can_percent: bool
    can_fixed: bool
    can_change_price_list: bool


@dataclass(frozen=True)
class Policy:
    company_codes: tuple[str, ...] = COMPANY_CODES
    blocked_item_group: str = BLOCKED_ITEM_GROUP
    # Fixed discounts above this share of net total raise a warning.
    fixed_discount_warn_ratio: Decimal = Decimal("0.20")
    # Additional discount percentages above this raise a notice for any role.
    high_discount_pct: Decimal = Decimal("5")
    # Days a reset draft stays valid.
    validity_days: int = 7
    # Approval limits of plain roles, first match wins; None means no limit.
    approval_limits: tuple[tuple[tuple[str, ...], Decimal | None], ...] = (
        (PLAIN_TOP_ROLES, None),
        ((PLAIN_JUNIOR,), Decimal("75000")),
        ((PLAIN_SENIOR,), Decimal("150000")),
    )
    tiers: tuple[DiscountTier, ...] = field(default=None)  # filled in __post_init__

    def __post_init__(self):
        if self.tiers is None:
            codes = self.company_codes
            top = (
                scoped("Sales Master Manager", codes)
                + scoped("Sales Manager", codes)
                + scoped("Product Manager", codes)
                + (SYSTEM_MANAGER,)
            )
            # Discount tiers, first match wins: cap, percent, fixed, price list.
            tiers = (
                DiscountTier("top", top, Decimal("100"), True, True, True),
                DiscountTier("senior", scoped("Senior Sales", codes), Decimal("10"), True, False, True),
                DiscountTier("junior", scoped("Junior Sales", codes), Decimal("5"), True, False, False),
                DiscountTier("coordinator", scoped("Sales Coordinator", codes), Decimal("0"), False, False, False),
            )
            object.__setattr__(self, "tiers", tiers)

    # Tier given to users that match no tier's roles.
    default_tier: DiscountTier = DiscountTier("default", (), Decimal("0"), True, True, False)

    @property
    def restricted_roles(self) -> tuple[str, ...]:
        return scoped("Junior Sales", self.company_codes) + scoped("Senior Sales", self.company_codes)

    @property
    def company_junior_roles(self) -> tuple[str, ...]:
        return scoped("Junior Sales", self.company_codes)

    @property
    def discount_top_roles(self) -> tuple[str, ...]:
        return self.tiers[0].roles

    @property
    def known_roles(self) -> tuple[str, ...]:
        """Every role string some rule names, for spotting near-miss spellings."""
        names: list[str] = []
        for group in (
            self.restricted_roles,
            (PLAIN_JUNIOR, PLAIN_SENIOR),
            PLAIN_TOP_ROLES,
            NETWORK_ROLES,
            *(t.roles for t in self.tiers),
            (CEO, SYSTEM_MANAGER, ADMINISTRATOR),
        ):
            for role in group:
                if role not in names:
                    names.append(role)
        return tuple(names)


DEFAULT_POLICY = Policy()
