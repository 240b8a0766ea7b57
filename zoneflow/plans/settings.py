"""Routes and time ranges for the site's standard reports.

Area ids are 1xx, 2xx and 3xx for the three terminals: x01 forecourt, x02 check-in, x03 security,
x04 passport control, x05 lounge, x06 and x07 piers, x08 baggage, x09 arrivals hall and x10 food
court. 9xx ids are analyst-defined overlays.
"""

from zoneflow.parameters import TimeRange, to_epoch_seconds

CHECK_IN_TO_SECURITY = (102, 103)
CHECK_IN_TO_LOUNGE = (102, 103, 105)
CHECK_IN_TO_PIER = (102, 103, 105, 106)
FORECOURT_TO_FAR_PIER = (101, 102, 103, 104, 105, 107)
PIER_TO_EXIT = (106, 108, 109)
BAGGAGE_TO_EXIT = (108, 109)

# Equivalent routes and areas, one entry per terminal.
DEPARTURE_ROUTES = ((102, 103, 105), (202, 203, 205), (302, 303, 305))
SECURITY_TO_LOUNGE = ((103, 105), (203, 205), (303, 305))
CHECK_IN_AND_LOUNGE = ((102, 105), (202, 205), (302, 305))
LOUNGES = (105, 205, 305)

PASSPORT_CONTROL_AREA_ID = 104

# The area id and its new polygon vertices.
UPDATED_SECURITY_AREA = (103, [(100, 110), (200, 110), (200, 150), (100, 150)])

TWO_WEEK_RANGE = TimeRange.of("2024-03-04 00:00:00", "2024-03-17 23:59:59")
FIRST_WEEK_RANGE = TimeRange.of("2024-03-04 00:00:00", "2024-03-10 23:59:59")
SECOND_WEEK_RANGE = TimeRange.of("2024-03-11 00:00:00", "2024-03-17 23:59:59")
REPORTING_RANGE = TimeRange.of("2024-03-04 06:00:00", "2024-03-17 18:00:00")
SAVED_CASES_RANGE = TimeRange.of("2024-01-15 06:00:00", "2024-03-01 18:00:00")
FEED_DAY_RANGE = TimeRange.of("2024-03-18 00:00:00", "2024-03-18 23:59:59")

# Models are trained on pings before this cutoff and evaluated on pings at or after it.
TRAINING_CUTOFF_EPOCH = to_epoch_seconds("2024-03-14 00:00:00")
