-- Per shop and arrival day: feedback revisions, those without a call, and quantiles of the wait for their last call.
WITH r AS (SELECT DISTINCT * FROM feedback),
owned AS (
  SELECT c.feedback_id, c.requested_at,
         (SELECT arg_max(r.revision, (r.received_at, r.revision)) FROM r
          WHERE r.feedback_id = c.feedback_id AND r.received_at <= c.requested_at) AS revision
  FROM llm_calls c
),
lags AS (
  SELECT r.shop_code, r.received_at::DATE AS day,
         (SELECT epoch_us(max(o.requested_at)) - epoch_us(r.received_at) FROM owned o
          WHERE o.feedback_id = r.feedback_id AND o.revision = r.revision) / 1e6 AS lag
  FROM r
),
g AS (
  SELECT shop_code, day, count(*) AS n, count(*) - count(lag) AS never,
         list_sort(list(lag) FILTER (WHERE lag IS NOT NULL)) AS l
  FROM lags GROUP BY ALL
)
SELECT shop_code, day, n, never, l[(50 * len(l) + 99) // 100], l[(95 * len(l) + 99) // 100] FROM g
