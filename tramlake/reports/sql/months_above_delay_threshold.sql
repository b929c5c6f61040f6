-- The months above each of two thresholds.
SELECT threshold, year, month, delay::DOUBLE AS delay_minutes
FROM {calendar_months}
JOIN (VALUES (200000), (1000)) AS t(threshold) ON delay > threshold
