-- Mean training and validation loss per model and epoch across runs.
WITH h AS (SELECT DISTINCT ON (run_id, epoch) * FROM training_history ORDER BY run_id, epoch)
SELECT model, epoch, count(DISTINCT run_id) AS runs, avg(loss) AS mean_loss, avg(val_loss) AS mean_val_loss
FROM h GROUP BY model, epoch
