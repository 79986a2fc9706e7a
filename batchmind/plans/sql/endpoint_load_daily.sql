-- Each moment that a request starts, or that a day begins, with all requests in flight then.
WITH requests AS (
    SELECT endpoint_name, sent_at AS s, sent_at + to_milliseconds(greatest(elapsed_ms, 1)) AS e FROM endpoint_log
    UNION ALL SELECT endpoint_name, requested_at, requested_at + to_milliseconds(greatest(latency_ms, 1)) FROM llm_calls
    UNION ALL SELECT endpoint_name, requested_at, requested_at + to_milliseconds(greatest(latency_ms, 1)) FROM chat_calls
), parts AS (  -- one row per request and day that it touches
    SELECT endpoint_name, d::DATE AS day, s::DATE = d::DATE AS started, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
    FROM requests, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS t(d)
), levels AS (
    SELECT a.endpoint_name, a.day, a.s AS moment, count(*) AS level
    FROM (SELECT DISTINCT endpoint_name, day, s FROM parts) a
    JOIN parts b ON b.endpoint_name = a.endpoint_name AND b.day = a.day AND b.s <= a.s AND a.s < b.e
    GROUP BY ALL
), reached AS (
    SELECT *, coalesce(max(e) OVER (PARTITION BY endpoint_name, day ORDER BY s, e
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s) AS covered
    FROM parts
), busy AS (
    SELECT endpoint_name, day, count(*) FILTER (started) AS n_started,
           sum(greatest(epoch_us(e) - epoch_us(greatest(s, covered)), 0)) / 1e6 AS busy_s
    FROM reached GROUP BY ALL
)
SELECT endpoint_name, day, any_value(n_started) AS n_started, max(level) AS peak,
       arg_min(moment, (-level, moment)) AS peak_at, any_value(busy_s) AS busy_s
FROM levels JOIN busy USING (endpoint_name, day)
GROUP BY ALL
