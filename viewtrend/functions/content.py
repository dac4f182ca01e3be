"""Content-type classification of viewing records.

A viewing record names the app it came from (``AppName``).  The service groups apps into
five content types; any other code, including case variants such as ``kplus`` and NULL,
is unmapped.  Matching is exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrend.functions.sql import in_list, lit

TELEVISION = "Television"
FEATURE_FILM = "Feature film"
ENTERTAINMENT = "Entertainment"
KID = "Kid"
SPORT = "Sport"

# App codes of each content type (exact, case-sensitive).
CODE_MAP: dict[str, tuple[str, ...]] = {
    TELEVISION: ("CHANNEL", "DSHD", "KPLUS", "KPlus"),
    FEATURE_FILM: ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    ENTERTAINMENT: ("RELAX",),
    KID: ("CHILD",),
    SPORT: ("SPORT",),
}

# Order in which an equal largest total picks the favourite type.
TIE_PRIORITY: tuple[str, ...] = (TELEVISION, FEATURE_FILM, ENTERTAINMENT, KID, SPORT)

# Order of the types in the taste label and of the wide profile columns.
ALPHABETICAL: tuple[str, ...] = (ENTERTAINMENT, FEATURE_FILM, KID, SPORT, TELEVISION)

ALL_CODES: tuple[str, ...] = tuple(code for codes in CODE_MAP.values() for code in codes)


def column_name(content_type: str) -> str:
    """Column name of a content type in wide tables: spaces become underscores."""
    return content_type.replace(" ", "_")


def content_type(app_name: str = "AppName", code_map: dict[str, tuple[str, ...]] = CODE_MAP) -> Column:
    """Content type of the app code in column ``app_name``; NULL when unmapped or NULL."""
    whens = " ".join(f"WHEN {in_list(app_name, codes)} THEN {lit(t)}" for t, codes in code_map.items())
    return F.expr(f"CASE {whens} END")


def is_mapped_code(app_name: str = "AppName", code_map: dict[str, tuple[str, ...]] = CODE_MAP) -> Column:
    """True when the app code in column ``app_name`` is in the code map; NULL codes give false."""
    codes = [c for cs in code_map.values() for c in cs]
    return F.expr(f"coalesce({in_list(app_name, codes)}, false)")
