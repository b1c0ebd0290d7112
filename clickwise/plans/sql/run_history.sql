-- Every run of a known experiment, newest first per experiment.
SELECT e.name AS experiment, r.run_id, r.status, r.start_time,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS duration_s,
       r.accuracy, r.roc_auc,
       CAST(row_number() OVER (PARTITION BY r.experiment_id ORDER BY r.start_time DESC, r.run_id DESC) AS INTEGER)
         AS recency
FROM model_runs r JOIN experiments e USING (experiment_id)
