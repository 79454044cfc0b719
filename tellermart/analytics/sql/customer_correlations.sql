SELECT
    col_a,
    col_b,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r,
    CASE WHEN round(r, 14) > 0 THEN 'up' WHEN r IS NOT NULL THEN 'down' END AS direction
FROM attribute_pairs
GROUP BY col_a, col_b
