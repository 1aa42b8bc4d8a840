"""The two booking policies: rooms and shared resources.

Rooms and resources share one set of operators; what differs between them
is captured here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Colour used for a room or resource with no catalog colour.
DEFAULT_COLOR = "#E53935"

# Venue time zone; request times and submitted_at are wall time there,
# created_at is stored in UTC.
VENUE_ZONE = "Asia/Kolkata"


@dataclass(frozen=True)
class Policy:
    scope: str                      # 'rooms' or 'resources'
    notice_hours: int               # minimum notice between submission and start
    opening: tuple[int, int] | None  # allowed [start, end] in seconds, both bounds allowed
    affiliations: tuple[str, ...]   # accepted affiliation values
    description_limit: int | None   # max description length, None when there is none
    window_back_days: int           # timeline window [as_of - back, as_of + ahead)
    window_ahead_days: int
    item_label: str                 # label of the room / resource field in messages


ROOMS = Policy(
    scope="rooms",
    notice_hours=0,
    opening=None,
    affiliations=("Member", "Partner"),
    description_limit=30,
    window_back_days=7,
    window_ahead_days=21,
    item_label="Conference Type",
)

RESOURCES = Policy(
    scope="resources",
    notice_hours=18,
    opening=(9 * 3600, 18 * 3600),
    affiliations=("Member", "Academic", "Other"),
    description_limit=None,
    window_back_days=1,
    window_ahead_days=10,
    item_label="Resource Type",
)

# Length limit of email, person and company, counted untrimmed.
FIELD_LIMIT = 100
