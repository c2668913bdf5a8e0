-- Two-by-two counts per stored model run at threshold 0.5.
SELECT model, split, fold,
       count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn
FROM heldout_scores
WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model, split, fold
