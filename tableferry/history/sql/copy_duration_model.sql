WITH copies AS (
    SELECT lower(provider) AS provider, source_bytes,
           ln((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS log_seconds
    FROM {{distinct_reports}}
    WHERE status_code = 'SUCCESS' AND source_bytes > 0 AND finished_at > started_at
)
SELECT provider, count(*) AS samples,
       if(samples >= 10 AND count(DISTINCT source_bytes) > 1,
          regr_intercept(log_seconds, ln(source_bytes)), NULL) AS intercept,
       if(intercept IS NULL, NULL, regr_slope(log_seconds, ln(source_bytes))) AS slope,
       exp(intercept + slope * ln(1073741824)) AS seconds_per_gib
FROM copies
GROUP BY provider
