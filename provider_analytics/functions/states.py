"""Free-text state values into US postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US postal codes of states, districts and territories with their English names.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana",
    "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming", "DC": "District of Columbia", "AS": "American Samoa",
    "GU": "Guam", "MP": "Northern Mariana Islands", "PR": "Puerto Rico", "VI": "Virgin Islands",
}
# Codes known by their letters only: freely associated states and military mail.
CODES_WITHOUT_NAME = ("FM", "MH", "PW", "AA", "AE", "AP")

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
MILITARY_MAIL = r"^[AFD]PO(AA|AE|AP)$"


def state_code(value: Column) -> Column:
    """The postal code that a state value equals or names, else null.

    ASCII signs and spaces don't count, nor does the case of A-Z: ``N.Y.``,
    ``new york`` and ``NY `` are all ``NY``.  A military post office before its
    region (``APO, AP``) is left out.
    """
    codes = {code: code for code in [*STATE_NAMES, *CODES_WITHOUT_NAME]}
    codes |= {name.replace(" ", "").upper(): code for code, name in STATE_NAMES.items()}
    letters = F.translate(F.regexp_replace(value, ASCII_SIGNS, ""), LOWER, UPPER)
    pairs = [F.lit(x) for pair in codes.items() for x in pair]
    return F.element_at(F.create_map(*pairs), F.regexp_replace(letters, MILITARY_MAIL, "$1"))
