"""Engine-usage categories.

Two rule sets exist and both are kept: the table job's and the stream job's.
They differ only at rpm 4750 and temperature 240. A reading can match no
category (fast and cool, or slow and hot); such a reading is counted nowhere,
so the expression has no ``otherwise`` branch. A null measure makes its own
comparisons null, which ``when`` treats as false, while the other arm of the
NORMAL rule can still hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH, NORMAL, LOW = "HIGH", "NORMAL", "LOW"
CATEGORIES = (HIGH, NORMAL, LOW)


@dataclass(frozen=True)
class UsageRules:
    """Thresholds of one rule set.

    HIGH needs both measures at or above (or, when ``strict_high``, strictly
    above) the high marks. NORMAL needs either measure strictly above its low
    mark and below (or, when ``normal_upper_inclusive``, at or below) its
    high mark. LOW needs both measures at or below the low marks.
    """

    name: str
    rpm_low: int = 4000
    rpm_high: int = 4750
    temp_low: int = 200
    temp_high: int = 240
    strict_high: bool = False
    normal_upper_inclusive: bool = False


#: The table job: HIGH is rpm >= 4750 and temperature >= 240.
TABLE_RULES = UsageRules("table", strict_high=False, normal_upper_inclusive=False)
#: The stream jobs: HIGH is rpm > 4750 and temperature > 240.
STREAM_RULES = UsageRules("stream", strict_high=True, normal_upper_inclusive=True)

RULE_SETS = {TABLE_RULES.name: TABLE_RULES, STREAM_RULES.name: STREAM_RULES}


def rules_named(name: str | UsageRules) -> UsageRules:
    """Look up a rule set by name ('table' or 'stream')."""
    if isinstance(name, UsageRules):
        return name
    return RULE_SETS[name]


def usage_category(rules: UsageRules | str, rpm: str | Column = "average_rpm",
                   temperature: str | Column = "engine_temperature") -> Column:
    """'HIGH', 'NORMAL', 'LOW', or null when the reading matches no rule."""
    r = rules_named(rules)
    rpm_c = F.col(rpm) if isinstance(rpm, str) else rpm
    temp_c = F.col(temperature) if isinstance(temperature, str) else temperature
    if r.strict_high:
        high = (rpm_c > r.rpm_high) & (temp_c > r.temp_high)
    else:
        high = (rpm_c >= r.rpm_high) & (temp_c >= r.temp_high)
    if r.normal_upper_inclusive:
        normal = (((rpm_c > r.rpm_low) & (rpm_c <= r.rpm_high))
                  | ((temp_c > r.temp_low) & (temp_c <= r.temp_high)))
    else:
        normal = (((rpm_c > r.rpm_low) & (rpm_c < r.rpm_high))
                  | ((temp_c > r.temp_low) & (temp_c < r.temp_high)))
    low = (rpm_c <= r.rpm_low) & (temp_c <= r.temp_low)
    return (F.when(high, F.lit(HIGH))
            .when(normal, F.lit(NORMAL))
            .when(low, F.lit(LOW)))
