-- Model usage per provider and model.
SELECT provider, model, count(*) AS replies, sum(prompt_tokens)::BIGINT AS prompt_tokens, sum(completion_tokens)::BIGINT AS completion_tokens,
  sum(total_tokens)::BIGINT AS total_tokens, count(*) FILTER (WHERE total_tokens IS NULL) AS uncounted, avg(processing_time) AS mean_seconds
FROM model_replies GROUP BY provider, model
