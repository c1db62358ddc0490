-- uses: stored_events
WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d
    FROM (
        SELECT coalesce(min(event_time_utc)::DATE, DATE '2024-12-16') AS first_day,
               coalesce(max(event_time_utc)::DATE, DATE '2025-01-15') AS last_day
        FROM stored_events
    )
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date, year(d)::SMALLINT AS year,
       quarter(d)::TINYINT AS quarter, month(d)::TINYINT AS month_number, monthname(d) AS month_name,
       week(d)::TINYINT AS week_of_year, day(d)::TINYINT AS day_of_month,
       (dayofweek(d) + 1)::TINYINT AS day_of_week, dayname(d) AS day_name
FROM days
