-- The histogram, mean and deviation of forecast errors at each horizon.
-- needs: validate_forecasts
WITH residuals AS (
    SELECT horizon_days, actual_price - predicted_price AS residual,
           min(residual) OVER h AS lowest, max(residual) OVER h - lowest AS width,
           avg(residual) OVER h AS mean_residual, stddev_samp(residual) OVER h AS std_residual
    FROM validate_forecasts
    WINDOW h AS (PARTITION BY horizon_days)
), binned AS (
    SELECT *, if(width = 0, 0, least(39, floor(40 * (residual - lowest) / width + 1e-9)))::INT AS bin FROM residuals
)
SELECT horizon_days, bin, count(*) AS n,
       lowest + bin * width / 40 AS bin_low, lowest + (bin + 1) * width / 40 AS bin_high, mean_residual, std_residual
FROM binned
GROUP BY ALL
