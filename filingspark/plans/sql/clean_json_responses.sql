-- Model replies without code fences and leading prose.
WITH u AS (
  SELECT reply_id, task, CASE
    WHEN starts_with(content, '```json') THEN trim(split_part(substr(content, 8), '```', 1), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))
    WHEN starts_with(content, '```') THEN trim(split_part(substr(content, 4), '```', 1), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))
    ELSE content END AS c
  FROM model_replies),
b AS (SELECT reply_id, task, CASE WHEN NOT starts_with(c, '{') AND strpos(c, '{') > 0 THEN substr(c, strpos(c, '{')) ELSE c END AS cleaned FROM u)
SELECT reply_id, task, cleaned, starts_with(cleaned, '{') AS has_brace FROM b
