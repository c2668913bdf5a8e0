-- Per-class precision, recall, F1 and support with accuracy and averages, per stored model run.
WITH c AS (
    SELECT model, split, fold,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE score < 0.5 AND label <> 1)::DOUBLE AS tn
    FROM heldout_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    GROUP BY model, split, fold
), m AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pa,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS ra,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS pn,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS rn,
           tp + fn AS sa, tn + fp AS sn, tp + fp + fn + tn AS tot
    FROM c
), f AS (
    SELECT *,
           CASE WHEN pa + ra = 0 THEN 0 ELSE 2 * pa * ra / (pa + ra) END AS fa,
           CASE WHEN pn + rn = 0 THEN 0 ELSE 2 * pn * rn / (pn + rn) END AS fnn
    FROM m
)
SELECT model, split, fold, 'anomaly' AS row_label, pa AS precision, ra AS recall, fa AS f1, CAST(sa AS BIGINT) AS support FROM f
UNION ALL SELECT model, split, fold, 'normal', pn, rn, fnn, CAST(sn AS BIGINT) FROM f
UNION ALL SELECT model, split, fold, 'accuracy', NULL, NULL, CASE WHEN tot = 0 THEN 0 ELSE (tp + tn) / tot END, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT model, split, fold, 'macro avg', (pa + pn) / 2, (ra + rn) / 2, (fa + fnn) / 2, CAST(tot AS BIGINT) FROM f
UNION ALL SELECT model, split, fold, 'weighted avg',
       CASE WHEN tot = 0 THEN 0 ELSE (pa * sa + pn * sn) / tot END,
       CASE WHEN tot = 0 THEN 0 ELSE (ra * sa + rn * sn) / tot END,
       CASE WHEN tot = 0 THEN 0 ELSE (fa * sa + fnn * sn) / tot END, CAST(tot AS BIGINT) FROM f
