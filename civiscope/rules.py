"""Thresholds for city alerts and summaries, shared by streaming jobs and replays."""

from civiscope.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS

# Gridlock: GRIDLOCK_CYCLES consecutive signal cycles with an average wait above the threshold.
LONG_WAIT_SEC = 180
GRIDLOCK_CYCLES = 3

# Air emergency: AQI above the threshold alerts within two minutes, plus the out-of-order allowance.
EMERGENCY_AQI = 300
EMERGENCY_DUE_MS = 2 * MINUTE_MS
MAX_OUT_OF_ORDER_MS = 10 * SECOND_MS
EMERGENCY_DEADLINE_MS = EMERGENCY_DUE_MS + MAX_OUT_OF_ORDER_MS

# Bunching: two buses on a route stay within NEAR_M for BUNCHING_MS. Stale positions are ignored.
NEAR_M = 200
BUNCHING_MS = 5 * MINUTE_MS
STALE_POSITION_MS = 10 * MINUTE_MS

# Ward energy: tumbling window size and allowed lateness.
WARD_WINDOW_MS = 15 * MINUTE_MS
WARD_LATENESS_MS = 45 * MINUTE_MS

# Health advisory: a zone's mean AQI over a sliding window exceeds the threshold.
ADVISORY_AQI = 150
ADVISORY_WINDOW_MS = 10 * MINUTE_MS
ADVISORY_SLIDE_MS = MINUTE_MS

# Composite AQI: factors that convert each pollutant to its sub-index, in tie-breaking order.
SUB_INDEX_FACTORS = {"pm25": 2.1, "pm10": 1.2, "no2": 1.5}
POLLUTANTS = tuple(SUB_INDEX_FACTORS)
MAX_AQI = 500

# Bus movement: the maximum plausible speed, and the speed below which a bus counts as stationary.
MAX_SPEED_KMH = 120
STATIONARY_KMH = 3

# A meter register delta across a longer gap cannot be attributed to a period and is not billed.
MAX_USAGE_GAP_MS = 48 * HOUR_MS
