"""Reference SQL (DuckDB dialect) for the jobs in ``ingestion.py``.

The constants read the raw tables registered as views under their own names
and state what the job of the same name returns; they decode messages with
DuckDB's own JSON reader, independently of the Spark plans.
"""

# Decoded and routed messages, request identities and the latest attempts.
REQUESTS_SQL = r"""
WITH raw AS (
  SELECT topic, kafka_partition, kafka_offset, value, TRY(decode(value)) AS txt
  FROM request_messages
), parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS doc
  FROM raw
), fields AS (
  SELECT topic, kafka_partition, kafka_offset, value, doc IS NULL AS corrupt,
         list_transform(['$.tipo', '$.link', '$.fase', '$.dados.CodCurso', '$.dados.CodEstab',
                         '$.dados.CodR', '$.dados.search', '$.nome_curso', '$.nome_instituicao'],
                        lambda p: CASE WHEN json_type(doc, p) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                                    OR (json_type(doc, p) = 'DOUBLE'
                                        AND json_extract_string(doc, p) <> 'NaN')
                                  THEN json_extract_string(doc, p) END) AS f
  FROM parsed
), decoded AS (
  SELECT topic, kafka_partition, kafka_offset, value,
         f[1] AS tipo, f[2] AS link, f[3] AS fase, f[4] AS cod_curso, f[5] AS cod_estab,
         TRY_CAST(trunc(TRY_CAST(f[6] AS DOUBLE)) AS INTEGER) AS cod_r, f[7] AS search,
         f[8] AS nome_curso, f[9] AS nome_instituicao, corrupt
  FROM fields
), routed AS (
  SELECT *, CASE WHEN base_route IN ('cutoffs', 'placed', 'applicants') AND link IS NULL
                 THEN 'dead_letter' ELSE base_route END AS route
  FROM (SELECT *, CASE WHEN corrupt THEN 'dead_letter'
                       WHEN topic = 'instituicoes_cursos' THEN 'cutoffs'
                       WHEN topic = 'colocados_candidatos' THEN
                         CASE WHEN tipo IS NULL THEN 'dead_letter'
                              WHEN tipo = 'colocados' THEN 'placed'
                              WHEN tipo = 'candidatos' THEN 'applicants'
                              ELSE 'ignored' END
                       ELSE 'ignored' END AS base_route
        FROM decoded)
), fetchable AS (
  SELECT *, CASE WHEN route = 'placed'
                 THEN 'CodCurso=' || coalesce(cod_curso, '') || '&CodEstab='
                      || coalesce(cod_estab, '') || '&CodR=' || coalesce(CAST(cod_r AS VARCHAR), '')
                      || '&search=' || coalesce(search, '') END AS form
  FROM routed WHERE route IN ('cutoffs', 'placed', 'applicants')
), identities AS (
  SELECT link, form AS form_body,
         arg_min(route, (kafka_partition, kafka_offset)) AS route,
         arg_min(fase, (kafka_partition, kafka_offset)) AS fase
  FROM fetchable GROUP BY link, form
), ranked_attempts AS (
  SELECT *, row_number() OVER (PARTITION BY request_link, form_body
                               ORDER BY fetched_at DESC, fetch_id DESC) AS recency,
         count(*) OVER (PARTITION BY request_link, form_body) AS attempts
  FROM fetched_pages
), latest AS (
  SELECT * FROM ranked_attempts WHERE recency = 1
)
"""

DECODE_REQUESTS_SQL = REQUESTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, tipo, link, fase, cod_curso, cod_estab, cod_r, search,
       nome_curso, nome_instituicao, corrupt
FROM decoded
"""

ROUTE_REQUESTS_SQL = REQUESTS_SQL + """
SELECT topic, kafka_partition, kafka_offset, tipo, link, fase, route FROM routed
"""

DEDUP_REQUEST_STREAM_SQL = """
SELECT topic, kafka_partition, kafka_offset, value, published_at, CAST(copies AS INTEGER) AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY topic, value
                                   ORDER BY kafka_partition, kafka_offset) AS k,
             count(*) OVER (PARTITION BY topic, value) AS copies
      FROM request_messages)
WHERE k = 1
"""

LATEST_PAGES_SQL = REQUESTS_SQL + """
SELECT request_link, form_body, fetch_id, method, status, html, error, fetched_at,
       CAST(attempts AS INTEGER) AS attempts, coalesce(status = 200, false) AS ok
FROM latest
"""

FETCH_PAGES_SQL = REQUESTS_SQL + """
SELECT m.topic, m.kafka_partition, m.kafka_offset, m.route, l.fetch_id, l.status, l.html, l.error,
       coalesce(l.status = 200, false) AS ok
FROM fetchable m LEFT JOIN latest l
  ON m.link = l.request_link AND m.form IS NOT DISTINCT FROM l.form_body
"""

REFETCH_REQUESTS_SQL = REQUESTS_SQL + """
SELECT i.link, i.form_body, i.route, i.fase, CAST(coalesce(l.attempts, 0) AS INTEGER) AS attempts,
       CASE WHEN l.fetch_id IS NULL THEN 'never_fetched'
            WHEN l.status IS NULL THEN 'transport_error'
            ELSE 'http_error' END AS reason
FROM identities i LEFT JOIN latest l
  ON i.link = l.request_link AND i.form_body IS NOT DISTINCT FROM l.form_body
WHERE l.fetch_id IS NULL OR l.status IS NULL OR l.status <> 200
"""

CRAWL_COVERAGE_SQL = REQUESTS_SQL + """
SELECT i.route, i.fase, count(*) AS pedidos,
       count(*) FILTER (WHERE l.status = 200) AS com_pagina,
       count(*) FILTER (WHERE l.fetch_id IS NOT NULL AND (l.status IS NULL OR l.status <> 200))
         AS falhados,
       count(*) FILTER (WHERE l.fetch_id IS NULL) AS sem_pedido
FROM identities i LEFT JOIN latest l
  ON i.link = l.request_link AND i.form_body IS NOT DISTINCT FROM l.form_body
GROUP BY i.route, i.fase
"""

RETRY_FAILED_FETCHES_SQL = REQUESTS_SQL + """
, numbered AS (
  SELECT request_link, form_body, status,
         row_number() OVER (PARTITION BY request_link, form_body
                            ORDER BY fetched_at, fetch_id) AS k
  FROM fetched_pages
), outcome AS (
  SELECT i.link, i.form_body,
         CAST(coalesce(min(n.k) FILTER (WHERE n.status = 200 AND n.k <= 3),
                       least(count(n.k), 3)) AS INTEGER) AS rounds
  FROM identities i LEFT JOIN numbered n
    ON i.link = n.request_link AND i.form_body IS NOT DISTINCT FROM n.form_body
  GROUP BY i.link, i.form_body
)
SELECT o.link, o.form_body, o.rounds, n.status AS final_status,
       coalesce(n.status = 200, false) AS succeeded
FROM outcome o LEFT JOIN numbered n
  ON o.link = n.request_link AND o.form_body IS NOT DISTINCT FROM n.form_body AND n.k = o.rounds
"""

CATALOG_DRIFT_SQL = REQUESTS_SQL + """
, cat AS (
  SELECT DISTINCT
         CASE WHEN isfinite(TRY_CAST(trim(codigo_instit) AS DOUBLE))
              THEN lpad(CAST(CAST(trunc(TRY_CAST(trim(codigo_instit) AS DOUBLE)) AS BIGINT)
                             AS VARCHAR), 4, '0') END AS codigo_instituicao,
         codigo_curso
  FROM course_catalog
), cat_codes AS (
  SELECT * FROM cat WHERE codigo_instituicao IS NOT NULL AND codigo_curso IS NOT NULL
), req AS (
  SELECT DISTINCT cod_estab AS codigo_instituicao, cod_curso AS codigo_curso FROM decoded
  WHERE tipo = 'colocados' AND cod_estab IS NOT NULL AND cod_curso IS NOT NULL
)
SELECT codigo_instituicao, codigo_curso, 'catalog_only' AS side
FROM (SELECT * FROM cat_codes EXCEPT SELECT * FROM req)
UNION ALL
SELECT codigo_instituicao, codigo_curso, 'requests_only'
FROM (SELECT * FROM req EXCEPT SELECT * FROM cat_codes)
"""

PLAN_REQUESTS_SQL = """
WITH coded AS (
  SELECT CASE WHEN isfinite(TRY_CAST(trim(codigo_instit) AS DOUBLE))
              THEN lpad(CAST(CAST(trunc(TRY_CAST(trim(codigo_instit) AS DOUBLE)) AS BIGINT)
                             AS VARCHAR), 4, '0') END AS code,
         codigo_curso, nome_curso, nome_instituicao
  FROM course_catalog
), phases AS (SELECT unnest([1, 2, 3]) AS p)
SELECT 'instituicoes_cursos' AS topic, NULL::VARCHAR AS tipo,
       'https://example.invalid/2024/col' || p || 'listamin.asp?CodR=11&CodEstab=' || code AS link,
       p || 'ª fase' AS fase, NULL::VARCHAR AS cod_estab, NULL::VARCHAR AS cod_curso,
       NULL::INTEGER AS cod_r, NULL::VARCHAR AS search, NULL::VARCHAR AS nome_curso,
       NULL::VARCHAR AS nome_instituicao
FROM (SELECT DISTINCT code FROM coded WHERE code IS NOT NULL), phases
UNION ALL
SELECT 'colocados_candidatos', 'colocados', 'https://example.invalid/2024/col' || p || 'listacol.asp',
       p || 'ª fase', code, codigo_curso, 11, 'Continuar', nome_curso, nome_instituicao
FROM coded, phases WHERE code IS NOT NULL AND codigo_curso IS NOT NULL
UNION ALL
SELECT 'colocados_candidatos', 'candidatos',
       'https://example.invalid/2024/col' || p || 'listaser.asp?CodEstab=' || code || '&CodCurso='
         || codigo_curso || '&ids=1&ide=10000&Mx=10000',
       p || 'ª fase', NULL, NULL, NULL, NULL, nome_curso, nome_instituicao
FROM coded, phases WHERE code IS NOT NULL AND codigo_curso IS NOT NULL
"""

REQUEST_COUNTS_SQL = REQUESTS_SQL + """
SELECT topic, tipo, fase, count(*) AS n FROM decoded GROUP BY ALL
"""

# Job name -> reference SQL.
ORACLES = {
    "decode_requests": DECODE_REQUESTS_SQL,
    "route_requests": ROUTE_REQUESTS_SQL,
    "dedup_request_stream": DEDUP_REQUEST_STREAM_SQL,
    "fetch_pages": FETCH_PAGES_SQL,
    "refetch_requests": REFETCH_REQUESTS_SQL,
    "crawl_coverage": CRAWL_COVERAGE_SQL,
    "retry_failed_fetches": RETRY_FAILED_FETCHES_SQL,
    "catalog_drift": CATALOG_DRIFT_SQL,
}
