"""Planning parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PlanParams:
    """Rules of one planning period.

    cutoff: households with more past duties than this are not candidates.
    new_member_days: households must have joined more than this many days before the anchor.
    max_minutes: a duty event longer than this makes the team invalid.
    period_cap: most duties one household may take in the period.
    seats: households on duty at every event.
    as_of: date whose fiscal year measures years of membership.
    """

    cutoff: int = 8
    new_member_days: int = 90
    max_minutes: int = 180
    period_cap: int = 2
    seats: int = 2
    as_of: dt.date = dt.date(2024, 12, 20)
    all_category_rule: bool = False


DEFAULT = PlanParams()
