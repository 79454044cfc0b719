WITH incomes AS (
    SELECT customer_segment, annual_income AS income
    FROM unrounded_customers
    WHERE annual_income IS NOT NULL
),
ranges AS (
    SELECT
        customer_segment,
        quantile_cont(income, 0.97) AS cap,
        if(min(income) = cap, cap - 0.5, min(income)) AS low,
        if(min(income) = cap, cap + 0.5, cap) AS high
    FROM incomes
    WHERE customer_segment IN ('Mass Market', 'Emerging Affluent', 'Affluent', 'High Net Worth')
    GROUP BY customer_segment
),
bins AS (
    SELECT
        *,
        low + (high - low) * bin_no / 40 AS bin_lower,
        low + (high - low) * (bin_no + 1) / 40 AS bin_upper
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges)
)
SELECT
    customer_segment,
    bin_no,
    bin_lower,
    bin_upper,
    count(*) FILTER (
        least(income, cap) >= bin_lower AND (least(income, cap) < bin_upper OR bin_no = 39)
    ) AS customer_count,
    (SELECT median(income) FROM incomes) AS overall_median
FROM bins JOIN incomes USING (customer_segment)
GROUP BY 1, 2, 3, 4
