SELECT cohort_label, cohort_size,
       any_value(retention_rate_pct) FILTER (period_number = 1) AS m1_retention,
       any_value(retention_rate_pct) FILTER (period_number = 2) AS m2_retention,
       any_value(retention_rate_pct) FILTER (period_number = 3) AS m3_retention,
       any_value(retention_rate_pct) FILTER (period_number = 6) AS m6_retention,
       any_value(retention_rate_pct) FILTER (period_number = 12) AS m12_retention
FROM $cohort_retention
GROUP BY ALL
