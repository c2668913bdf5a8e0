-- Precision and recall at 100 evenly spaced thresholds up to each run's top score.
WITH scored AS (
    SELECT * FROM heldout_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), g AS (
    SELECT model, split, fold, max(score) AS m, count(*) FILTER (WHERE label = 1) AS positives
    FROM scored GROUP BY model, split, fold
), t AS (
    SELECT g.*, i AS step, CASE WHEN i = 99 THEN m ELSE m * i / 99 END AS threshold
    FROM g, range(100) r(i)
), c AS (
    SELECT t.model, t.split, t.fold, t.step, t.threshold, t.positives,
           count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
           count(*) FILTER (WHERE s.score >= t.threshold AND s.label <> 1) AS fp
    FROM t JOIN scored s ON s.model = t.model AND s.split = t.split AND s.fold IS NOT DISTINCT FROM t.fold
    GROUP BY ALL
)
SELECT model, split, fold, CAST(step AS INTEGER) AS step, threshold,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN positives = 0 THEN 0 ELSE tp / positives END AS recall
FROM c
