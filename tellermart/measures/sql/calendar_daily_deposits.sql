WITH days AS (
    SELECT
        day::DATE AS calendar_date,
        (SELECT sum(amount) FROM completed_deposits WHERE transaction_date = day) AS deposits,
        if(day = last_day(day), last_day(day - INTERVAL 3 MONTH), day - INTERVAL 3 MONTH) AS start
    FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) calendar (day)
)
SELECT
    this.calendar_date,
    year(this.calendar_date)::INT AS cal_year,
    month(this.calendar_date)::INT AS cal_month,
    strftime(this.calendar_date, '%b') AS month_name,
    'Q' || quarter(this.calendar_date) AS quarter_name,
    strftime(this.calendar_date, '%Y-%m') AS year_month,
    this.deposits,
    avg(other.deposits) AS rolling_3m_avg
FROM days this
JOIN days other ON other.calendar_date > this.start AND other.calendar_date <= this.calendar_date
GROUP BY ALL
