-- Mean squared difference between label and score per stored model run.
SELECT model, split, fold, count(*) AS n, avg((label - score) * (label - score)) AS mse
FROM heldout_scores
WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model, split, fold
