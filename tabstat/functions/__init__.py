"""Column expressions and small numeric helpers."""

from tabstat.functions.scalars import (
    date_number,
    exp_transform,
    format_amount,
    log_transform,
    normal_cdf,
    normal_density,
    normal_log_cdf,
    normal_log_upper_tail,
    normal_quantile,
    parse_date,
    round_half_even,
    round_half_up,
)
from tabstat.functions.distributions import f_upper_p, regularized_beta, t_p_value, t_two_sided_p

__all__ = [
    "date_number",
    "exp_transform",
    "f_upper_p",
    "format_amount",
    "log_transform",
    "normal_cdf",
    "normal_density",
    "normal_log_cdf",
    "normal_log_upper_tail",
    "normal_quantile",
    "parse_date",
    "regularized_beta",
    "round_half_even",
    "round_half_up",
    "t_p_value",
    "t_two_sided_p",
]
