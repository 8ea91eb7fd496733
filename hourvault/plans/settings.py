"""Default run settings of the warehouse jobs: the reporting week and run clocks.

Every job takes these as keyword arguments; the defaults describe the week
the landed archive covers (2025-02-10 00:00 up to 2025-02-17 00:00 UTC).
"""

WEEK_FIRST_DAY = "2025-02-10"          # first day of the loaded week
WEEK_LAST_DAY = "2025-02-16"           # last day, inclusive
CALENDAR_START = "2025-02-10"          # calendar dimension, inclusive start
CALENDAR_END = "2025-02-17"            # calendar dimension, exclusive end
CHECK_TIME = "2025-02-17 06:00:00"     # "now" for the freshness check
RUN_TIME = "2025-02-17 07:00:00"       # clock of a nightly run
RELOAD_TIME = "2025-02-17 08:00:00"    # clock of a forced reload
FRESHNESS_LIMIT_HOURS = 26
