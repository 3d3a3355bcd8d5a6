"""Default assumptions for the planning reports, and parsing of user overrides from JSON."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from decimal import Decimal
from typing import Any

from tallyframe.plans.projects.costs import SCENARIOS, Scenario
from tallyframe.plans.retail.restocking import THIRD_QUARTER_WEEKS
from tallyframe.plans.sales.inventory import COVER_DAYS, DEMAND_DAYS
from tallyframe.plans.stores.finance import SALES_FACTORS
from tallyframe.sources.extracts import PERIOD_END


class AssumptionError(ValueError):
    """Raised when an assumptions file contains an unknown key or an invalid value."""


@dataclass(frozen=True)
class Assumptions:
    """Input parameters for the planning reports. None means the report uses its own default."""

    project_scenarios: Sequence[Scenario] = SCENARIOS
    store_scenarios: Mapping[str, Decimal] = field(default_factory=SALES_FACTORS.copy)
    demand_days: int = DEMAND_DAYS
    cover_days: int = COVER_DAYS
    min_margin: float | None = None
    period_start: date | None = None
    period_end: date = PERIOD_END
    restock_budget: Decimal | None = None
    first_week: int = THIRD_QUARTER_WEEKS[0]
    last_week: int = THIRD_QUARTER_WEEKS[-1]

    def listed(self) -> list[tuple[str, str]]:
        """Return a (name, JSON-encoded value) pair for each assumption."""
        return [
            (name, json.dumps(value, default=str))
            for name, value in asdict(self).items()
        ]


def parse_assumptions(text: str) -> Assumptions:
    """Apply the overrides in a JSON object to the defaults; blank text returns the defaults.

    The keys are the fields of `Assumptions`. Scenarios are overridden or added by name, as in
    `{"project_scenarios": {"base": {"contingency": 0.12}}, "store_scenarios": {"slump": 0.5}}`.
    """
    name, overrides = "the file", {}
    try:
        config = json.loads(
            text.strip() or "{}",
            parse_float=Decimal,
            object_pairs_hook=_reject_duplicate_keys,
        )
        for name, value in config.items():
            if name not in _FIELD_PARSERS:
                raise ValueError(f"the assumptions are {', '.join(_FIELD_PARSERS)}")
            overrides[name] = _FIELD_PARSERS[name](value)
    except (AttributeError, TypeError, ValueError) as error:
        raise AssumptionError(f"cannot use {name}: {error}") from error
    return Assumptions(**overrides)


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError(f"a name is repeated among {[name for name, _ in pairs]}")
    return dict(pairs)


def _parse_amount(value: Any) -> Decimal:
    if type(value) not in (int, Decimal) or value < 0:
        raise ValueError(f"{value!r} is not a number of zero or more")
    return Decimal(value)


def _parse_count(value: Any) -> int:
    if type(value) is not int or value < 1:
        raise ValueError(f"{value!r} is not a positive whole number")
    return value


def _parse_project_scenarios(revisions: dict) -> list[Scenario]:
    scenarios = {scenario.name: scenario for scenario in SCENARIOS}
    for name, config in revisions.items():
        overrides = {key: _parse_amount(value) for key, value in config.items()}
        defaults = asdict(scenarios[name]) if name in scenarios else {}
        defaults.pop("name", None)
        scenarios[name] = Scenario(name, **(defaults | overrides))
    return list(scenarios.values())


def _parse_store_scenarios(revisions: dict) -> dict[str, Decimal]:
    return SALES_FACTORS | {
        name: _parse_amount(factor) for name, factor in revisions.items()
    }


_FIELD_PARSERS = {
    "project_scenarios": _parse_project_scenarios,
    "store_scenarios": _parse_store_scenarios,
    "demand_days": _parse_count,
    "cover_days": _parse_count,
    "min_margin": lambda value: float(_parse_amount(value)),
    "period_start": date.fromisoformat,
    "period_end": date.fromisoformat,
    "restock_budget": _parse_amount,
    "first_week": _parse_count,
    "last_week": _parse_count,
}
