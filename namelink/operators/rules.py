"""Marker lists and required columns used by the cleaning rules.

Markers are matched case-sensitively and the spaces inside them matter: ' TRUST '
as a suffix needs a trailing space, and ' INC' also hits 'PAUL INCE'.  The lists
are kept exactly as the linkage rules define them.
"""

from __future__ import annotations

# Roster entries containing any of these are organisations, not people.
ROSTER_ORG_MARKERS = (" LLC", " TRUST", " MGMT", " Team", " INC")

# The vector matcher's roster prep drops names ending in these.
ROSTER_ORG_SUFFIXES_VECTOR = (" LLC", " TRUST ", " MGMT")

# Placeholder text that stands for a missing roster name.
ROSTER_PLACEHOLDERS = ("1",)

# Seller names containing this are government bodies.
GOVERNMENT_MARKER = "COUNTY"

# A first seller ending in one of these, with no second seller, is a sole organisation.
SOLE_ORG_SELLER_SUFFIXES = (" LLC", " TRUST ", " MGMT", " TRUST 2", " INC", " MTG", " LOANS")

# The shorter list used by the strict second-seller test and the vector matcher.
SOLE_ORG_SELLER_SUFFIXES_SHORT = (" LLC", " TRUST ", " MGMT", " TRUST 2")

# Owner 1's surname containing one of these, with no owner 2, is a sole organisation.
SOLE_ORG_OWNER1_MARKERS = ("COUNTY", " LLC", " TRUST ", " MGMT", " TRUST 2")

# Owner 2's surname containing one of these, with no owner 1, is a sole organisation.
SOLE_ORG_OWNER2_MARKERS = ("COUNTY", " MTG", " LOANS", " LLC", " TRUST ", " MGMT", " TRUST 2")

# The eight party-name columns of a conformed deed, in the order deduplication uses.
NAME_COLUMNS = (
    "owner1lastname",
    "owner1firstnamemi",
    "owner2lastname",
    "owner2firstnamemi",
    "sellerlastname",
    "sellerfirstname",
    "sellername1",
    "sellername2",
)

# Columns a delivered deed shard must carry, in header order.
REQUIRED_SHARD_COLUMNS = (
    "record_number",
    "sellerlastname",
    "sellerfirstname",
    "sellername1",
    "sellername2",
    "owner1lastname_cl",
    "owner1firstnamemi_cl",
    "owner2lastname",
    "owner2firstnamemi",
    "valid_longitude",
    "valid_latitude",
    "valid_mailadd",
)

# Vendor quality flags that linkage never reads.
DISCARDED_DEED_COLUMNS = ("valid_longitude", "valid_latitude", "valid_mailadd")

# Owner-1 columns arrive with a '_cl' suffix and are renamed to the plain names.
OWNER1_RENAMES = {"owner1lastname_cl": "owner1lastname", "owner1firstnamemi_cl": "owner1firstnamemi"}

# Whole-field words that mean "missing" in CSV deliveries.
CSV_NULL_WORDS = ("NA", "N/A", "NULL", "NaN", "nan")
