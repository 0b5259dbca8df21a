"""Tunable thresholds of the audit rules.

The defaults are the audit's fixed rule set. All fields become Spark
literals, so changing one never changes the plan shape.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditSettings:
    # Factor 1: adult/child ratio above the threshold.
    ratio_threshold: float = 2.0
    ratio_weight: float = 30.0
    # Factor 2: ghost pattern, many biometric updates and no demographic update.
    bio_threshold: int = 50
    ghost_weight: float = 40.0
    # Factor 3: absolute z of adult enrolments against the state baseline.
    deviation_threshold: float = 2.0
    deviation_weight: float = 30.0
    # Factor 4: absolute z of total activity against the state baseline.
    activity_threshold: float = 2.0
    activity_weight: float = 20.0
    # Factor 5: many adults and no child enrolment.
    adult_limit: int = 100
    zero_child_weight: float = 15.0
    max_score: float = 100.0
    # Risk level edges: Low is [0, low_max], Medium (low_max, medium_max],
    # High (medium_max, max_score].
    low_max: float = 30.0
    medium_max: float = 60.0
    # Summaries count "high risk" as a score strictly above this line and
    # "medium risk" as (low_max, alert_score].
    alert_score: float = 70.0
    # IQR fence factor of the robust baseline.
    fence_factor: float = 1.5
    # Spike detector: trailing window in rows, z threshold and lift over the mean.
    spike_window: int = 7
    spike_z: float = 3.0
    spike_lift: float = 1.5

    def spike_reachable(self, window: int | None = None, z: float | None = None) -> bool:
        """Whether a z above the threshold is possible at all.

        A value inside its own sample of n values has z <= (n - 1) / sqrt(n),
        so the default 7-row window can never exceed z = 3.
        """
        n = self.spike_window if window is None else window
        threshold = self.spike_z if z is None else z
        return (n - 1) / n ** 0.5 > threshold


DEFAULT_SETTINGS = AuditSettings()
