-- Mean best validation threshold over folds per model, and test counts, precision and recall at it.
WITH scored AS (
    SELECT * FROM heldout_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), val AS (
    SELECT * FROM scored WHERE split = 'validation' AND fold IS NOT NULL
), g AS (
    SELECT model, fold, max(score) AS m, count(*) FILTER (WHERE label = 1) AS positives FROM val GROUP BY model, fold
), t AS (
    SELECT g.*, i AS step, CASE WHEN i = 99 THEN m ELSE m * i / 99 END AS threshold FROM g, range(100) r(i)
), sweep AS (
    SELECT t.model, t.fold, t.threshold,
           CASE WHEN count(*) FILTER (WHERE v.score >= t.threshold) = 0 THEN 0
                ELSE count(*) FILTER (WHERE v.score >= t.threshold AND v.label = 1)
                     / count(*) FILTER (WHERE v.score >= t.threshold) END AS precision,
           CASE WHEN max(t.positives) = 0 THEN 0
                ELSE count(*) FILTER (WHERE v.score >= t.threshold AND v.label = 1) / max(t.positives) END AS recall
    FROM t JOIN val v ON v.model = t.model AND v.fold = t.fold
    GROUP BY t.model, t.fold, t.threshold
), best AS (
    SELECT model, fold, arg_min(threshold, [-(precision * recall), threshold]) AS threshold,
           max(precision) AS mp, max(recall) AS mr
    FROM sweep GROUP BY model, fold
), cv AS (
    SELECT model, avg(threshold) AS threshold, avg(mp) AS max_precision, avg(mr) AS max_recall FROM best GROUP BY model
), c AS (
    SELECT cv.model,
           count(s.score) FILTER (WHERE s.score >= cv.threshold AND s.label = 1) AS tp,
           count(s.score) FILTER (WHERE s.score >= cv.threshold AND s.label <> 1) AS fp,
           count(s.score) FILTER (WHERE s.score < cv.threshold AND s.label = 1) AS fn,
           count(s.score) FILTER (WHERE s.score < cv.threshold AND s.label <> 1) AS tn
    FROM cv LEFT JOIN scored s ON s.model = cv.model AND s.split = 'test'
    GROUP BY cv.model
)
SELECT cv.model, cv.threshold, c.tp, c.fp, c.fn, c.tn,
       CASE WHEN c.tp + c.fp = 0 THEN 0 ELSE c.tp / (c.tp + c.fp) END AS precision,
       CASE WHEN c.tp + c.fn = 0 THEN 0 ELSE c.tp / (c.tp + c.fn) END AS recall,
       cv.max_precision, cv.max_recall
FROM cv JOIN c ON c.model = cv.model
