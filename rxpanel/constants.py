"""Domain constants of the GLP-1 prescribing-and-payment study.

These values define the study itself (which drugs, which years, which county
measures), so they are stated here once, in plain text, and every job reads
them from this module.
"""

from __future__ import annotations

# Prescribing files cover 2017-2023; payments 2018-2023; the balanced panel
# runs 2018-2023; county tables cover 2018-2022.
PANEL_START = 2018
PANEL_END = 2023
COUNTY_YEARS = tuple(range(2018, 2023))

# The six GLP-1 generics, in the order the study lists them.
GENERICS = (
    "LIXISENATIDE",
    "DULAGLUTIDE",
    "SEMAGLUTIDE",
    "LIRAGLUTIDE",
    "EXENATIDE",
    "TIRZEPATIDE",
)

# Brand names of each generic, as they appear upper case in payment records.
BRANDS_BY_GENERIC = {
    "LIXISENATIDE": ("ADLYXIN", "SOLIQUA"),
    "DULAGLUTIDE": ("TRULICITY",),
    "SEMAGLUTIDE": ("OZEMPIC", "RYBELSUS", "WEGOVY"),
    "LIRAGLUTIDE": ("VICTOZA", "XULTOPHY", "SAXENDA"),
    "EXENATIDE": ("BYDUREON", "BYETTA"),
    "TIRZEPATIDE": ("MOUNJARO", "ZEPBOUND"),
}

# The thirteen brands in the column order of the first-payment matrix.
MATRIX_BRANDS = (
    "ADLYXIN",
    "SOLIQUA",
    "TRULICITY",
    "OZEMPIC",
    "RYBELSUS",
    "WEGOVY",
    "SAXENDA",
    "XULTOPHY",
    "VICTOZA",
    "BYDUREON",
    "BYETTA",
    "MOUNJARO",
    "ZEPBOUND",
)

# Generic-name spellings in the prescribing files that stand for a studied
# generic: (text found inside the name, canonical generic it is replaced by).
GENERIC_NAME_VARIANTS = (
    ("EXENATIDE MICROSPHERES", "EXENATIDE"),
    ("INSULIN GLARGINE/LIXISENATIDE", "LIXISENATIDE"),
    ("INSULIN DEGLUDEC/LIRAGLUTIDE", "LIRAGLUTIDE"),
)

# Generics kept in the analysis set, in stacking order. Liraglutide is left
# out of the analysis; the order also ranks rows when a provider's latest row
# is chosen.
STUDIED_GENERICS = (
    "SEMAGLUTIDE",
    "DULAGLUTIDE",
    "TIRZEPATIDE",
    "LIXISENATIDE",
    "EXENATIDE",
)

# Suppressed beneficiary counts: value used where the provider prescribed
# that year, and where they did not.
SUPPRESSED_BENES_FILL = 5.0
NOT_PRESCRIBED_BENES_FILL = 0.0

# Square metres to square miles.
SQ_METRES_TO_SQ_MILES = 0.000000386102

# County health measure labels and the column each becomes.
COUNTY_MEASURES = {
    "Adult obesity prevalence": "percent_obesity",
    "Diagnosed diabetes, adults": "percent_diagnosed_diabetes",
    "No health insurance, ages 18-64": "percent_lack_healthinsurance_18to64",
    "Routine checkup within past year": "percent_visit_doctor_for_checkup_in_year",
}

# County characteristics compared between paid and unpaid providers.
COUNTY_TEST_MEASURES = (
    "res_per_sqmi",
    "pct_rural",
    "pct_nh_white",
    "percent_obesity",
    "percent_diagnosed_diabetes",
    "percent_lack_healthinsurance_18to64",
    "percent_visit_doctor_for_checkup_in_year",
)

# Payment product-name and product-code columns.
PAYMENT_NAME_COLUMNS = tuple(f"drug_name_{i}" for i in range(1, 6))
PAYMENT_NDC_COLUMNS = tuple(f"ndc_{i}" for i in range(1, 6))

# Provider attributes carried across years inside the balanced panel.
PANEL_FILL_COLUMNS = (
    "prscrbr_type",
    "prscrbr_last_org_name",
    "prscrbr_first_name",
    "prscrbr_city",
    "enumeration_date",
    "enu_year",
)


def all_brands() -> list[str]:
    return [b for brands in BRANDS_BY_GENERIC.values() for b in brands]
