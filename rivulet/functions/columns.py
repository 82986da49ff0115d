"""Scalar helpers used by the pipelines.

All of them compose ``pyspark.sql.functions`` built-ins; none is a Python
UDF, so Catalyst can fold, push down and code-generate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Open end of a validity interval, and the start given to backdated versions.
FAR_FUTURE = "9999-01-01 00:00:00"
FAR_PAST = "1111-01-01 00:00:00"


def ts_far_future() -> Column:
    return F.lit(FAR_FUTURE).cast("timestamp_ntz")


def ts_far_past() -> Column:
    return F.lit(FAR_PAST).cast("timestamp_ntz")

# Two capital letters directly after the first "youtube-trending/" in a path.
TRENDING_COUNTRY_PATTERN = r"youtube-trending/([A-Z]{2})"
# Two capital letters that begin a file name (the text after the last "/").
CATEGORY_COUNTRY_PATTERN = r"^([A-Z]{2})"
# Day/month/year text with one- or two-digit day and month.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: str | Column) -> Column:
    """Join-key normalisation: surrounding spaces removed, Unicode upper case."""
    return F.upper(F.trim(_c(c)))


def strip_text(c: str | Column, text: str) -> Column:
    """Remove every occurrence of a literal (case-sensitive)."""
    return F.replace(_c(c), F.lit(text), F.lit(""))


def parse_dmy_date(c: str | Column) -> Column:
    """Parse ``d/M/yyyy`` text; any other shape, an impossible date or NULL gives NULL."""
    col = _c(c)
    return F.when(col.rlike(DMY_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_c(c), "month")


def as_midnight(c: str | Column) -> Column:
    """A date as a wall-clock timestamp at 00:00."""
    return _c(c).cast("timestamp_ntz")


def day_window(c: str | Column, run_date: str, days_back: int) -> Column:
    """True when the date lies from ``run_date - days_back`` to ``run_date`` inclusive."""
    d = F.lit(run_date).cast("date")
    return _c(c).between(F.date_sub(d, days_back), d)


def first_regex_group(c: str | Column, pattern: str) -> Column:
    """First match of group 1, NULL when nothing matches (never the empty string)."""
    return F.get(F.regexp_extract_all(_c(c), F.lit(pattern), 1), 0)


def trending_country(path: str | Column) -> Column:
    """Country code of a landed trending file, NULL when the path has none."""
    return first_regex_group(path, TRENDING_COUNTRY_PATTERN)


def category_country(path: str | Column) -> Column:
    """Country code that begins a category document's file name."""
    return first_regex_group(F.substring_index(_c(path), "/", -1), CATEGORY_COUNTRY_PATTERN)


def nan_to_null(c: str | Column) -> Column:
    col = _c(c)
    return F.when(~F.isnan(col), col)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Every floating column with NaN replaced by NULL; other columns untouched."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def relative_path(path: str | Column, root: str) -> Column:
    """An object path made relative to ``root`` (scheme and root prefix removed)."""
    import re

    bare = re.escape(root.rstrip("/").split(":", 1)[-1])
    return F.regexp_extract(_c(path), f"{bare}/(.*)$", 1)
