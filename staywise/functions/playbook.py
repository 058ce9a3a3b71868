"""Retention playbook: rules that map model inputs to the offer an agent should make."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.sqltext import quoted


class RetentionAction(NamedTuple):
    """A retention action, its SQL eligibility condition, and the advice shown to the agent."""

    action: str
    condition: str
    advice: str


PLAYBOOK = (
    RetentionAction(
        "contract_offer",
        "contract = 'Month-to-month' AND tenure < 12",
        "Propose a 12-month contract and discount its first two months.",
    ),
    RetentionAction(
        "free_tech_support",
        "tech_support = 'No' AND internet_service != 'No'",
        "Give six months of tech support for free.",
    ),
    RetentionAction(
        "autopay_credit",
        "manual_payment_flag = 1",
        "Grant a small credit for switching to automatic payment.",
    ),
    RetentionAction(
        "fiber_plan_review",
        "is_fiber = 1 AND monthly_charges > 80",
        "Test the line and go through the plan and its price together.",
    ),
    RetentionAction(
        "free_addon",
        "total_services <= 1",
        "Let them pick a protection add-on for free.",
    ),
    RetentionAction(
        "courtesy_call",
        "true",
        "Call to ask how things are going and check their details.",
    ),
)


def recommended_action() -> Column:
    """Return the first playbook action whose condition matches the customer."""
    branches = " ".join(
        f"WHEN {rule.condition} THEN {quoted(rule.action)}" for rule in PLAYBOOK
    )
    return F.expr(f"CASE {branches} END")


def advice_for(action_col: str) -> Column:
    """Look up the agent-facing advice for the action in ``action_col``."""
    branches = " ".join(
        f"WHEN {quoted(rule.action)} THEN {quoted(rule.advice)}" for rule in PLAYBOOK
    )
    return F.expr(f"CASE {action_col} {branches} END")
