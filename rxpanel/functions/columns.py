"""Column functions: cleaning rules of the study as JVM-side expressions.

Every function here maps Columns to a Column, so it stays inside whole-stage
code generation and can be used in any ``select``/``where``/``agg``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxpanel import constants as C

# Text that reads as a decimal number: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal number becomes null.

    Surrounding blanks are ignored; empty text, ``*`` and null give null.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_missing_text(c: Column | str) -> Column:
    """Null, or empty after trimming blanks."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def canonical_generic(c: Column | str) -> Column:
    """Upper-case a generic name and replace variant spellings inside it.

    ``EXENATIDE MICROSPHERES`` becomes ``EXENATIDE``, and the two insulin
    combinations become the GLP-1 generic they contain. Other characters,
    blanks included, are kept.
    """
    out = F.upper(col(c))
    for variant, canonical in C.GENERIC_NAME_VARIANTS:
        out = F.replace(out, F.lit(variant), F.lit(canonical))
    return out


def contains_any(c: Column | str, needles: list[str] | tuple[str, ...]) -> Column:
    """True when the text contains any of the needles as a substring."""
    return reduce(lambda a, b: a | b, [col(c).contains(n) for n in needles])


def is_glp1_generic(gnrc: Column | str) -> Column:
    """Whether an upper-cased generic name mentions one of the six generics."""
    return contains_any(F.upper(col(gnrc)), C.GENERICS)


def normalize_ndc(c: Column | str) -> Column:
    """Hyphenated product code to the 11-digit 5-4-2 layout.

    Each of the three parts is left-padded with zeros to 5, 4 and 2 digits
    (longer parts are cut to that width). Text that is not
    digits-hyphen-digits-hyphen-digits gives ``00000000000``; null stays null.
    """
    pattern = r"^([0-9]+)-([0-9]+)-([0-9]+)$"
    x = col(c)
    parts = [F.lpad(F.regexp_extract(x, pattern, i), w, "0") for i, w in ((1, 5), (2, 4), (3, 2))]
    return F.when(x.isNotNull(), F.concat(*parts))


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes stay unchanged."""
    x = col(c)
    return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)


def zip5(c: Column | str) -> Column:
    """Practice ZIP to five characters.

    Empty text is null; the first five characters are kept and a shorter
    result is left-padded with zeros (``601`` becomes ``00601``).
    """
    z = F.substring(F.nullif(col(c), F.lit("")), 1, 5)
    return pad_code(z, 5)


MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YMD_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def parse_mdy(c: Column | str) -> Column:
    """``M/D/YYYY`` (one- or two-digit month and day) to a date, else null."""
    x = col(c)
    return F.when(x.rlike(MDY_PATTERN), F.try_to_date(x, "M/d/yyyy"))


def parse_ymd(c: Column | str) -> Column:
    """``YYYY/MM/DD`` to a date, else null."""
    x = col(c)
    return F.when(x.rlike(YMD_PATTERN), F.try_to_date(x, "yyyy/MM/dd"))


def parse_payment_date(c: Column | str) -> Column:
    """Payment date text: month/day/year first, then year/month/day."""
    return F.coalesce(parse_mdy(c), parse_ymd(c))


def payment_date_layout(c: Column | str) -> Column:
    return (F.when(parse_mdy(c).isNotNull(), F.lit("mdy"))
            .when(parse_ymd(c).isNotNull(), F.lit("ymd")))


def enumeration_year(c: Column | str) -> Column:
    """Third ``/``-separated part of an enumeration date, as a number.

    Null when the part is missing or not a number.
    """
    part = F.try_element_at(F.split(col(c), "/"), F.lit(3))
    return lenient_double(part)


def gender_binary(c: Column | str) -> Column:
    """``M`` is 1, ``F`` is 0; anything else (empty, null, other) is null."""
    x = col(c)
    return F.when(x == "M", F.lit(1)).when(x == "F", F.lit(0)).cast("int")


def impute_suppressed(value: Column | str, active: Column | str,
                      fill: float = C.SUPPRESSED_BENES_FILL,
                      inactive: float = C.NOT_PRESCRIBED_BENES_FILL) -> Column:
    """Suppressed counts: the value where set, ``fill`` where the provider
    prescribed (``active`` is 1), else ``inactive``."""
    return (F.when(col(value).isNotNull(), col(value))
            .when(col(active) == 1, F.lit(fill))
            .otherwise(F.lit(inactive)).cast("double"))


def generics_named(name_columns: list[str] | tuple[str, ...]) -> Column:
    """Array of the studied generics whose brands appear in any name column.

    Names are compared upper case; a brand matches as a substring, so
    ``VICTOZA 18MG`` names liraglutide. The brand list is a constant of the
    study, so matching is a projection: no join and no shuffle.
    """
    names = [F.upper(F.col(c)) for c in name_columns]
    labels = []
    for generic, brands in C.BRANDS_BY_GENERIC.items():
        hit = reduce(lambda a, b: a | b,
                     [F.coalesce(contains_any(n, brands), F.lit(False)) for n in names])
        labels.append(F.when(hit, F.lit(generic)))
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def names_any_brand(name_columns: list[str] | tuple[str, ...]) -> Column:
    """True when any upper-cased name contains any studied brand."""
    return F.size(generics_named(name_columns)) > 0


def first_brand_in(c: Column | str) -> Column:
    """The alphabetically first studied brand contained in upper(text), else null."""
    up = F.upper(col(c))
    out = F.lit(None).cast("string")
    for brand in sorted(C.all_brands(), reverse=True):
        out = F.when(up.contains(brand), F.lit(brand)).otherwise(out)
    return out
