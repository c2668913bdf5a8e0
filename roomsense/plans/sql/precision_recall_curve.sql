-- Precision and recall at every distinct score per stored model run.
WITH scored AS (
    SELECT * FROM heldout_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), pts AS (
    SELECT model, split, fold, score,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM scored GROUP BY model, split, fold, score
), cum AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY model, split, fold ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY model, split, fold ORDER BY score DESC) AS fp,
           sum(pos) OVER (PARTITION BY model, split, fold) AS positives,
           sum(neg) OVER (PARTITION BY model, split, fold) AS negatives
    FROM pts
)
SELECT model, split, fold, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN positives > 0 THEN tp / positives END AS recall
FROM cum
