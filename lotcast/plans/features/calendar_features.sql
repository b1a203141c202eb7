-- Every bar's calendar parts and seasonal features.
-- needs: seasonal_by_grain
SELECT market_id, row_date AS bar_date,
       year(row_date)::INT AS yr, quarter(row_date)::INT AS quarter_no, month(row_date)::INT AS month_no,
       strftime(row_date, '%b') AS month_name, week(row_date)::INT AS iso_week, isodow(row_date)::INT - 1 AS weekday_no,
       * EXCLUDE (market_id, grain, row_date)
FROM seasonal_by_grain
WHERE grain = 'day'
