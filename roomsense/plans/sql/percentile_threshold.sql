-- 95th-percentile score threshold per stored model run and the rows at or above it.
WITH scored AS (
    SELECT * FROM heldout_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), q AS (
    SELECT model, split, fold, count(*) AS n, quantile_cont(score, 0.95) AS threshold
    FROM scored GROUP BY model, split, fold
)
SELECT q.model, q.split, q.fold, q.n, q.threshold, count(*) FILTER (WHERE s.score >= q.threshold) AS flagged
FROM q JOIN scored s ON s.model = q.model AND s.split = q.split AND s.fold IS NOT DISTINCT FROM q.fold
GROUP BY q.model, q.split, q.fold, q.n, q.threshold
