-- uses: effective_revisions
SELECT kpi, published_at::DATE AS day, count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (delay > 86400) AS late, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 1000000 AS delay FROM effective_revisions)
GROUP BY ALL
