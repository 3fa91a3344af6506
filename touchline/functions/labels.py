"""Text expressions on report and CRM values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mobile is the leftmost run of ten ASCII digits; '\\p{Nd}{10}' would also accept other scripts' digits.
MOBILE_PATTERN = "[0-9]{10}"

# Operating systems reported as themselves; every other value is grouped as 'Others'.
KEPT_OPERATING_SYSTEMS: tuple[str, ...] = ("iOS", "Windows", "Android")
OTHER_OS = "Others"

# Label that marks a campaign name as meaningless, and the source credited to brand searches.
NO_CAMPAIGN = "NA"
ORGANIC_SOURCE = "FT_Organic"
BRAND_MARKER = "Brand"

TRANSITION_ARROW = " → "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_mobile(c: str | Column, pattern: str = MOBILE_PATTERN) -> Column:
    """First match of ``pattern`` anywhere in the text, else null (no country-code stripping)."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def source_medium(source: str | Column, medium: str | Column) -> Column:
    """``source / medium``, values as given."""
    return F.concat(_col(source), F.lit(" / "), _col(medium))


def bucket_os(c: str | Column, keep: Sequence[str] = KEPT_OPERATING_SYSTEMS) -> Column:
    """Exact, case-sensitive grouping of operating systems."""
    os_name = _col(c)
    return F.when(os_name.isin(*keep), os_name).otherwise(F.lit(OTHER_OS))


def key_as_string(c: str | Column) -> Column:
    """A join key as text, with no trimming or numeric reading."""
    return _col(c).cast("string")


def transition_label(old: str | Column, new: str | Column) -> Column:
    """``old → new``, the key of a status change in the merge report."""
    return F.concat(_col(old), F.lit(TRANSITION_ARROW), _col(new))


def attribute_source(
    first_user: str | Column,
    first_user_id: str | Column,
    session: str | Column,
    session_id: str | Column,
) -> tuple[Column, Column]:
    """Final source and its campaign ID, from names already blanked to 'NA'.

    First match wins: a first-user campaign; else a session campaign containing
    'Brand' (case-sensitive) counts as organic with no ID; else the session
    campaign; else 'NA'. A null name is treated as a real name, not as 'NA'.
    """
    fu, fu_id, ss, ss_id = (_col(first_user), _col(first_user_id), _col(session), _col(session_id))
    fu_is_na = fu.eqNullSafe(F.lit(NO_CAMPAIGN))
    ss_is_na = ss.eqNullSafe(F.lit(NO_CAMPAIGN))
    brand = F.coalesce(ss.contains(BRAND_MARKER), F.lit(False))
    source = (
        F.when(~fu_is_na, fu)
        .when(brand, F.lit(ORGANIC_SOURCE))
        .when(~ss_is_na, ss)
        .otherwise(F.lit(NO_CAMPAIGN))
    )
    source_id = (
        F.when(~fu_is_na, fu_id)
        .when(brand, F.lit(""))
        .when(~ss_is_na, ss_id)
        .otherwise(F.lit(""))
    )
    return source, source_id
