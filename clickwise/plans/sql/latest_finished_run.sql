-- The newest finished run of the click experiment and whether its inputs are the serving ones.
WITH r AS (
  SELECT r.* FROM model_runs r JOIN experiments e USING (experiment_id)
  WHERE e.name = 'click_rate_model' AND r.status = 'FINISHED'
  ORDER BY r.start_time DESC, r.run_id DESC LIMIT 1
)
SELECT run_id, start_time, model_uri, accuracy, roc_auc,
       CAST(json_array_length(signature, '$.inputs') AS INTEGER) AS n_inputs,
       coalesce(CAST(json_extract(signature, '$.inputs') AS VARCHAR[]) =
         ['ad_spend_cpm', 'historical_user_ctr', 'is_peak_hour', 'is_mobile', 'intent_electronics',
          'intent_automotive', 'is_shopping_site'], false) AS signature_ok
FROM r
