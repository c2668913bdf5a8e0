-- Area under the ROC curve per stored model run, ties counting one half.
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
SELECT model, split, fold, CAST(max(positives) AS BIGINT) AS positives, CAST(max(negatives) AS BIGINT) AS negatives,
       CASE WHEN max(positives) > 0 AND max(negatives) > 0
            THEN sum(pos * (negatives - fp + neg / 2.0)) / (max(positives) * max(negatives)) END AS auc
FROM cum GROUP BY model, split, fold
