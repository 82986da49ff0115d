"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from rivulet.functions.columns import (
    FAR_FUTURE,
    FAR_PAST,
    as_midnight,
    category_country,
    day_window,
    month_start,
    nan_to_null,
    nan_to_null_all,
    parse_dmy_date,
    relative_path,
    strip_text,
    trending_country,
    ts_far_future,
    ts_far_past,
    upper_trim,
)

__all__ = [
    "FAR_FUTURE", "FAR_PAST", "ts_far_future", "ts_far_past", "as_midnight", "category_country", "day_window",
    "month_start", "nan_to_null", "nan_to_null_all", "parse_dmy_date", "relative_path", "strip_text",
    "trending_country", "upper_trim",
]
