"""Business rules of the scoring job, kept in one frozen object.

Every operator takes a ``Rules`` instance so that a deployment can change the geography,
aliases or routing without touching code.  The defaults are the rules the monthly
report has always applied.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Geography kept by the plan filter (compared after upper-casing, without trimming).
    geography: str = "AMERICAS"
    # Retired business-unit name and the code that replaced it.  The catalog alias applies to
    # this exact spelling only; actuals and model output alias the normalised form.
    bu_alias_from: str = "Division"
    bu_alias_to: str = "D200"
    # Opt-in: also read plan rows of the retired business unit as the new code.
    alias_plan_bu: bool = False
    # Umbrella plan product, the BU it applies in and the catalog groups it stands for.
    umbrella_key: str = "TOTAL CASEWORK"
    umbrella_bu: str = "D200"
    umbrella_members: tuple[str, ...] = ("ARTISAN CASEWORK", "SYNTHESIS CASEWORK")
    # Locations at which an umbrella plan row belongs to a single member group.
    location_routes: tuple[tuple[str, str], ...] = (
        ("LOC1020", "ARTISAN CASEWORK"),
        ("LOC1080", "SYNTHESIS CASEWORK"),
    )
    # Number of ways the umbrella product's plan rows are split in row-level joins: the umbrella
    # key can hold a large share of all plan rows, so it is salted rather than sent to one task.
    hot_key_salts: int = 32
    # Model type preferred over the recommended candidates.
    preferred_model: str = "BLEND"
    # Units that reach the dashboards; any other unit takes the dollar measure in the fact.
    quantity_unit: str = "quantity"
    dollar_unit: str = "dollars"
    # Presentation order of business units; other codes sort after these, by code.
    bu_order: tuple[tuple[str, int], ...] = (("D100", 1), ("D200", 2), ("D300", 3))
    other_bu_order: int = 99
    # Fiscal year used for planning-grid lines without one.
    default_fiscal_year: int = 2026
    # Reason attached to plan rows that match no catalog SKU.
    skip_reason: str = "Not in product catalog master"

    @property
    def reportable_units(self) -> tuple[str, str]:
        return (self.quantity_unit, self.dollar_unit)

    @property
    def bu_alias_key(self) -> str:
        """The retired business unit after key normalisation."""
        return self.bu_alias_from.strip().upper()


DEFAULT_RULES = Rules()
