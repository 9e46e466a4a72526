WITH asked AS (
    SELECT request_id, job, period_start, period_end FROM run_request_dispatch
    WHERE status = 'ok' AND job IN ('top5BestDynamics', 'top5WorstDynamics')
), rows AS (
    SELECT a.request_id, a.job, o.* FROM asked a JOIN (
        SELECT * FROM ingest_census_csv
        WHERE contains(file_name, '_fm_') AND sex IN ('Male', 'Female') AND value IS NOT NULL
    ) o ON o.year BETWEEN a.period_start AND a.period_end
), valued AS (
    SELECT request_id, job, country, sex,
           first_value(value) OVER (PARTITION BY request_id, country, city, city_type, sex
                                    ORDER BY year, source_year NULLS FIRST, value) AS base,
           trunc(first_value(value) OVER (PARTITION BY request_id, country, city, city_type, sex, year
                                          ORDER BY source_year DESC NULLS LAST, value DESC)) AS level
    FROM rows
), sums AS (
    SELECT request_id, job, country, sex, trunc(sum(base)) AS base, sum(level) AS level
    FROM valued GROUP BY request_id, job, country, sex
), ratios AS (
    SELECT request_id, job, country, CAST(sum(level) AS DOUBLE) / nullif(CAST(sum(base) AS DOUBLE), 0) AS ratio,
           CAST(sum(level) FILTER (sex = 'Male') AS DOUBLE) / nullif(CAST(sum(base) FILTER (sex = 'Male') AS DOUBLE), 0) AS male,
           CAST(sum(level) FILTER (sex = 'Female') AS DOUBLE) / nullif(CAST(sum(base) FILTER (sex = 'Female') AS DOUBLE), 0) AS female
    FROM sums GROUP BY request_id, job, country
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY CASE WHEN job = 'top5BestDynamics' THEN -ratio ELSE ratio END, country NULLS FIRST) AS place
    FROM ratios WHERE ratio IS NOT NULL
)
SELECT request_id, country, round(((ratio - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_both,
       round(((male - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_male,
       round(((female - 1) * 100)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS percents_female
FROM ranked WHERE place <= 5 AND CASE WHEN job = 'top5BestDynamics' THEN ratio >= 1 ELSE ratio <= 1 END
