"""Column names of the provider registry, the taxonomy code list and the
deactivation report, plus the defaults the standard reports use.

Tables arrive either as Parquet with canonical snake_case names or as the
registry's own headered CSV files; ``RAW_HEADERS`` maps the CSV headers onto
the canonical names so every operator sees one schema.
"""

from __future__ import annotations

import datetime as _dt

SLOT_COUNT = 15
TAXONOMY_SLOTS = [f"taxonomy_code_{i}" for i in range(1, SLOT_COUNT + 1)]

# The six business-location fields whose exact values identify a practice.
ADDRESS_COLUMNS = [
    "address_line1",
    "address_line2",
    "city",
    "state",
    "postal_code",
    "country_code",
]

LIFECYCLE_DATES = ["enumeration_date", "deactivation_date", "reactivation_date"]

# The registry columns the reports read, in the order the loaders return them.
REPORT_COLUMNS = ["npi", *ADDRESS_COLUMNS, *TAXONOMY_SLOTS, *LIFECYCLE_DATES]

# Taxonomy code prefixes that define the two cohorts.
PHYSICIAN_PREFIX = "20"
PSYCHOLOGIST_PREFIX = "103T"

# States of the size-distribution and headcount reports.
REPORT_STATES = ("FL", "TX", "CA", "NY")

# Headcount window, both ends inclusive.
WINDOW_START = _dt.date(2017, 3, 1)
WINDOW_END = _dt.date(2017, 5, 1)

# Registry extract date, the default day for "active as of" counts.
EXTRACT_DATE = _dt.date(2017, 5, 7)

# Practice size buckets: (label, smallest size, largest size or None).
SIZE_BUCKETS = (
    ("sole", 1, 1),
    ("small", 2, 5),
    ("medium", 6, 10),
    ("large", 11, None),
)

# Registry CSV headers (as published in the registry's monthly file) and the
# canonical names used throughout the library.
RAW_HEADERS = {
    "NPI": "npi",
    "Entity Type Code": "entity_type_code",
    "Provider Organization Name (Legal Business Name)": "organization_name",
    "Provider Last Name (Legal Name)": "last_name",
    "Provider First Name": "first_name",
    "Provider Middle Name": "middle_name",
    "Provider Name Prefix Text": "name_prefix",
    "Provider Credential Text": "credential",
    "Provider Gender Code": "gender_code",
    "Provider First Line Business Mailing Address": "mailing_address_line1",
    "Provider Second Line Business Mailing Address": "mailing_address_line2",
    "Provider Business Mailing Address City Name": "mailing_city",
    "Provider Business Mailing Address State Name": "mailing_state",
    "Provider Business Mailing Address Postal Code": "mailing_postal_code",
    "Provider Business Mailing Address Country Code (If outside U.S.)": "mailing_country_code",
    "Provider First Line Business Practice Location Address": "address_line1",
    "Provider Second Line Business Practice Location Address": "address_line2",
    "Provider Business Practice Location Address City Name": "city",
    "Provider Business Practice Location Address State Name": "state",
    "Provider Business Practice Location Address Postal Code": "postal_code",
    "Provider Business Practice Location Address Country Code (If outside U.S.)": "country_code",
    "Provider Business Practice Location Address Telephone Number": "practice_phone",
    "Provider Business Practice Location Address Fax Number": "practice_fax",
    "Provider Enumeration Date": "enumeration_date",
    "Last Update Date": "last_update_date",
    "NPI Deactivation Reason Code": "deactivation_reason_code",
    "NPI Deactivation Date": "deactivation_date",
    "NPI Reactivation Date": "reactivation_date",
    "Is Sole Proprietor": "is_sole_proprietor",
    "Is Organization Subpart": "is_organization_subpart",
    "Authorized Official Last Name": "official_last_name",
    "Authorized Official First Name": "official_first_name",
    "Authorized Official Telephone Number": "official_phone",
    **{f"Healthcare Provider Taxonomy Code_{i}": f"taxonomy_code_{i}" for i in range(1, SLOT_COUNT + 1)},
    **{f"Healthcare Provider Primary Taxonomy Switch_{i}": f"primary_taxonomy_switch_{i}" for i in range(1, SLOT_COUNT + 1)},
    **{f"Provider License Number_{i}": f"license_number_{i}" for i in range(1, 4)},
    **{f"Provider License Number State Code_{i}": f"license_state_{i}" for i in range(1, 4)},
}

# Taxonomy code list headers.
RAW_TAXONOMY_HEADERS = {
    "Code": "code",
    "Grouping": "grouping",
    "Classification": "classification",
    "Specialization": "specialization",
    "Definition": "definition",
    "Notes": "notes",
    "Display Name": "display_name",
}

# Deactivation report headers.
RAW_DEACTIVATION_HEADERS = {
    "NPI": "npi",
    "NPPES Deactivation Date": "deactivation_date",
    "NPI Deactivation Date": "deactivation_date",
}
