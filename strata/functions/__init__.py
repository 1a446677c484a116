"""Column expressions shared by the operators (all built-in Spark functions)."""

from strata.functions.bands import age_group, band, stock_band
from strata.functions.ratios import ratio, trade_kpis
from strata.functions.text import (is_blank_code, mask_id_card, mask_name,
                                   mask_phone, normalize_code, standard_gender)
from strata.functions.times import (completed_years, epoch_millis,
                                    from_epoch_millis, iso_weekday_text,
                                    leading_hour, parse_date, parse_timestamp,
                                    with_tumbling_window)

__all__ = [
    "age_group", "band", "stock_band", "ratio", "trade_kpis", "is_blank_code",
    "mask_id_card", "mask_name", "mask_phone", "normalize_code",
    "standard_gender", "completed_years", "epoch_millis", "from_epoch_millis",
    "iso_weekday_text", "leading_hour", "parse_date", "parse_timestamp",
    "with_tumbling_window",
]
