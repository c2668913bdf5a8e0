-- Every stored score flagged with the live rule (strictly above 0.35).
SELECT score_id, model, score,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE score > 0.35 END AS is_flagged
FROM heldout_scores
