"""rosterkit: plan and audit parents' duty rosters for many youth sports teams at once.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function so
that Catalyst sees one declarative plan per job.  The only Python that runs inside tasks is
the per-team assignment in :mod:`rosterkit.operators.assign`.
"""

from rosterkit.config import PlanParams

__all__ = ["PlanParams"]
