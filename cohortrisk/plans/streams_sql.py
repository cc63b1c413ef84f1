"""Streaming results stated for DuckDB over the whole request table."""

HOURLY_RISK = """
WITH scored AS (
  SELECT request_id, submitted_at,
    (1 + 2 * coalesce(cough, false)::INT + 3 * coalesce(fever, false)::INT + 2 * coalesce(sore_throat, false)::INT
      + 2 * coalesce(shortness_of_breath, false)::INT + 3 * coalesce(headache, false)::INT + coalesce(age_60, false)::INT
      + 5 * CASE contact WHEN 'Contact with confirmed' THEN 2 WHEN 'Abroad' THEN 1 ELSE 0 END) / 25.0 > 0.5 AS high
  FROM symptom_requests),
requests AS (SELECT min(submitted_at) AS sent, bool_or(high) AS high FROM scored GROUP BY request_id)
SELECT date_trunc('hour', sent) AS hour, count(*) AS requests, count(*) FILTER (WHERE high) AS high_requests
FROM requests GROUP BY ALL
"""
