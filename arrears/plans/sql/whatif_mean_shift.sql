SELECT round_even(avg(abs(rank_delta)) * 10.0, 0) / 10.0 AS mean_abs_rank_delta FROM top20
