"""Settings shared by the jobs."""

from fleetscope.functions.timegrid import TimeGrid

# The collection window the jobs use unless given another: two hours from
# 08:00 UTC on 2 March 2026 on the 15-second scrape grid (481 steps).
DEFAULT_GRID = TimeGrid("2026-03-02T08:00:00+00:00", "2026-03-02T10:00:00+00:00", 15)

# Lookback for gauges and range for counter rates, in seconds (five minutes).
LOOKBACK_SECONDS = 300

# Rows in the rolling-statistics window (five minutes at the 15 s step).
ROLLING_ROWS = 20

# Percentile of the ensemble score above which rows are flagged.
THRESHOLD_PERCENTILE = 0.95
