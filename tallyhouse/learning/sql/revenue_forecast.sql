-- uses: dated_revenue
WITH daily AS (
    SELECT currency, payment_date - DATE '2025-01-01' AS t, sum(net)::DOUBLE AS earned
    FROM dated_revenue
    WHERE currency IS NOT NULL AND t BETWEEN 0 AND 180
    GROUP BY ALL
), series AS (
    SELECT currency, t, t % 7 AS weekday, coalesce(earned, 0) AS y
    FROM (SELECT currency, unnest(range(181)) AS t FROM (SELECT DISTINCT currency FROM daily))
    LEFT JOIN daily USING (currency, t)
), lines AS (
    SELECT currency, weekday,
           sum(regr_sxy(y, t)) OVER (PARTITION BY currency) / sum(regr_sxx(y, t)) OVER (PARTITION BY currency) AS slope,
           avg(y) - slope * avg(t) AS intercept
    FROM series
    GROUP BY currency, weekday
), errors AS (
    SELECT currency, sqrt(avg((y - intercept - slope * t) ** 2)) AS fit_rmse, unnest(range(181, 211)) AS ahead
    FROM series JOIN lines USING (currency, weekday)
    GROUP BY currency
)
SELECT currency, DATE '2025-01-01' + ahead::INTEGER AS forecast_date,
       intercept + slope * ahead AS forecast_net, fit_rmse
FROM errors JOIN lines USING (currency)
WHERE weekday = ahead % 7
