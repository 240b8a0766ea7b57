SELECT climac, round_even((max(time) - min(time)) / 60, 0)::BIGINT AS main_total
FROM usable GROUP BY climac
