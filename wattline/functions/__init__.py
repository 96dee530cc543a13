"""Reusable column expressions: measure parsing, periods, rounding and shares."""

from wattline.functions.measures import (
    GENERATION_TYPE, PRICE_TYPE, MISSING_TOKENS, PERIOD_PATTERN,
    date_id_to_month_index, exact_mean, is_missing_token, measure_problem,
    measure_text, month_index_to_period, not_in_keep_null, percent_of,
    period_to_date_id, period_to_month_index, round_to, rounded_mean,
    typed_measure, valid_period,
)
