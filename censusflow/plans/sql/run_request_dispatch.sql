WITH s AS (
    SELECT request_id,
           len(list_filter(args, lambda a: strpos(a, '=') = 0)) > 0 AS bad_argument,
           coalesce(nullif(split_part(list_filter(args, lambda a: split_part(a, '=', 1) = 'job')[-1], '=', 2), ''), 'population') AS job,
           coalesce(nullif(split_part(list_filter(args, lambda a: split_part(a, '=', 1) = 'load_from')[-1], '=', 2), ''), 'path') AS load_from,
           coalesce(nullif(split_part(list_filter(args, lambda a: split_part(a, '=', 1) = 'save_to')[-1], '=', 2), ''), 'mongodb') AS save_to,
           coalesce(nullif(split_part(list_filter(args, lambda a: split_part(a, '=', 1) = 'period_start')[-1], '=', 2), ''), '2010') AS period_start,
           coalesce(nullif(split_part(list_filter(args, lambda a: split_part(a, '=', 1) = 'period_end')[-1], '=', 2), ''), '2017') AS period_end
    FROM run_requests
), r AS (
    SELECT *,
           CASE WHEN bad_argument THEN 'bad_argument'
                WHEN NOT (regexp_full_match(period_start, '[+-]?[0-9]+') AND TRY_CAST(period_start AS INTEGER) IS NOT NULL
                          AND regexp_full_match(period_end, '[+-]?[0-9]+') AND TRY_CAST(period_end AS INTEGER) IS NOT NULL)
                     THEN 'bad_period'
                WHEN load_from NOT IN ('path', 'url') THEN 'bad_source'
                WHEN save_to NOT IN ('csv', 'mongodb') THEN 'bad_sink'
                WHEN job NOT IN ('population', 'countMillionCities', 'top5Cities', 'ratioPopulation',
                                 'top5BestDynamics', 'top5WorstDynamics') THEN 'bad_job'
                ELSE 'ok' END AS status
    FROM s
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN job END AS job,
       CASE WHEN status = 'ok' THEN load_from END AS load_from,
       CASE WHEN status = 'ok' THEN save_to END AS save_to,
       CASE WHEN status = 'ok' THEN TRY_CAST(period_start AS INTEGER) END AS period_start,
       CASE WHEN status = 'ok' THEN TRY_CAST(period_end AS INTEGER) END AS period_end
FROM r
