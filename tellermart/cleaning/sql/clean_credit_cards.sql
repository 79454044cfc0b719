SELECT *, if(utilization_rate > 1, 1, 0) AS is_over_limit FROM first_cards
