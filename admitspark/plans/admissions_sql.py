"""Reference SQL (DuckDB dialect) for the jobs in ``admissions.py``.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns.  They are written
independently of the Spark plans (windows where the jobs join, joins where
they use windows) and serve as test oracles.
"""

# Cleaned applicant and placed tables, and the phased, cleaned cut-offs.
CLEANED_TABLES_SQL = """
WITH clean_applicants AS (
  SELECT lpad(codigo_instituicao, 4, '0') AS codigo_instituicao, nome_instituicao,
         codigo_curso, nome_curso, nome, opcao, fase
  FROM applicant_rows WHERE nome <> 'Nome'
), placed_kept AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, nome, fase,
         CASE WHEN codigo_instituicao IS NOT NULL AND nome_instituicao IS NOT NULL
                   AND codigo_curso IS NOT NULL AND nome_curso IS NOT NULL AND fase IS NOT NULL
              THEN count(*) OVER (PARTITION BY codigo_instituicao, nome_instituicao,
                                               codigo_curso, nome_curso, fase)
         END AS group_rows
  FROM placed_rows WHERE nome <> 'Nome'
), placed_marked AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, fase,
         nome AS old_nome, group_rows,
         CASE WHEN group_rows = 1 THEN 'SEM REGISTOS DE COLOCAÇÃO' ELSE nome END AS nome
  FROM placed_kept
), clean_placed AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, nome, fase
  FROM placed_marked WHERE nome <> 'webmaster'
), phased AS (
  SELECT *, sum(run_start) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS phase_no
  FROM (SELECT *, CASE WHEN is_marker AND NOT coalesce(lag(is_marker) OVER (ORDER BY seq), false)
                       THEN 1 ELSE 0 END AS run_start
        FROM (SELECT *, coalesce(codigo_instituicao = '0140', false) AS is_marker
              FROM cutoff_rows))
), recovered AS (
  SELECT seq, codigo_instituicao, nome_faculdade, codigo_curso, nome_curso, nota_ultimo_colocado,
         CASE WHEN phase_no = 0 THEN '' ELSE CAST(phase_no AS VARCHAR) || 'ª fase' END AS fase
  FROM phased
), clean_cutoffs AS (
  SELECT seq, lpad(codigo_instituicao, 4, '0') AS codigo_instituicao, nome_faculdade,
         codigo_curso, nome_curso,
         CASE WHEN nota_ultimo_colocado = 'a)' THEN 'NÃO DISPONÍVEL'
              ELSE nota_ultimo_colocado END AS nota_ultimo_colocado, fase
  FROM recovered
), grades AS (
  SELECT seq, codigo_instituicao, codigo_curso, fase,
         CASE WHEN regexp_full_match(trim(nota_ultimo_colocado),
                                     '[0-9]+(,[0-9]+)?|,[0-9]+|[0-9]+,')
              THEN TRY_CAST(replace(trim(nota_ultimo_colocado), ',', '.') AS DOUBLE) END AS nota
  FROM clean_cutoffs
), placement_option AS (
  SELECT lpad(p.codigo_instituicao, 4, '0') AS codigo_instituicao, p.nome_instituicao,
         p.codigo_curso, p.nome_curso, p.nome,
         TRY_CAST(trunc(TRY_CAST(a.opcao AS DOUBLE)) AS INTEGER) AS opcao, p.fase
  FROM clean_placed p JOIN clean_applicants a
    ON lpad(p.codigo_instituicao, 4, '0') = a.codigo_instituicao
   AND p.nome_instituicao = a.nome_instituicao AND p.codigo_curso = a.codigo_curso
   AND p.nome_curso = a.nome_curso AND p.nome = a.nome AND p.fase = a.fase
), first_choices AS (
  SELECT * FROM clean_applicants
  WHERE TRY_CAST(trunc(TRY_CAST(opcao AS DOUBLE)) AS INTEGER) = 1
), applicant_counts AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso,
         CAST(count(*) AS INTEGER) AS numero_candidatos
  FROM clean_applicants GROUP BY ALL
), placed_counts AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso,
         CAST(count(*) AS INTEGER) AS numero_colocados,
         CAST(count(*) FILTER (WHERE nome <> 'SEM REGISTOS DE COLOCAÇÃO') AS INTEGER)
           AS numero_reais
  FROM clean_placed GROUP BY ALL
), applicant_phase_counts AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, fase,
         CAST(count(*) AS INTEGER) AS numero_candidatos
  FROM clean_applicants GROUP BY ALL
), placed_phase_counts AS (
  SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, fase,
         CAST(count(*) AS INTEGER) AS numero_colocados
  FROM clean_placed GROUP BY ALL
), stats_by_phase AS (
  SELECT coalesce(a.codigo_instituicao, p.codigo_instituicao) AS codigo_instituicao,
         coalesce(a.nome_instituicao, p.nome_instituicao) AS nome_instituicao,
         coalesce(a.codigo_curso, p.codigo_curso) AS codigo_curso,
         coalesce(a.nome_curso, p.nome_curso) AS nome_curso,
         coalesce(a.fase, p.fase) AS fase, a.numero_candidatos, p.numero_colocados
  FROM applicant_phase_counts a FULL OUTER JOIN placed_phase_counts p
    ON a.codigo_instituicao = p.codigo_instituicao AND a.nome_instituicao = p.nome_instituicao
   AND a.codigo_curso = p.codigo_curso AND a.nome_curso = p.nome_curso AND a.fase = p.fase
)
"""

CLEAN_APPLICANTS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_applicants"

CLEAN_PLACED_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_placed"

CLEAN_PLACED_FOOTER_ONLY_SQL = CLEANED_TABLES_SQL + """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso,
       CASE WHEN group_rows = 1 AND old_nome = 'webmaster' THEN 'SEM REGISTOS DE COLOCAÇÃO'
            ELSE old_nome END AS nome, fase
FROM placed_marked
WHERE NOT (old_nome = 'webmaster' AND coalesce(group_rows, 0) <> 1)
"""

RECOVER_CUTOFF_PHASES_SQL = CLEANED_TABLES_SQL + "SELECT * FROM recovered"

CLEAN_CUTOFFS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_cutoffs"

COURSE_STATISTICS_SQL = CLEANED_TABLES_SQL + """
SELECT coalesce(a.codigo_instituicao, p.codigo_instituicao) AS codigo_instituicao,
       coalesce(a.nome_instituicao, p.nome_instituicao) AS nome_instituicao,
       coalesce(a.codigo_curso, p.codigo_curso) AS codigo_curso,
       coalesce(a.nome_curso, p.nome_curso) AS nome_curso,
       a.numero_candidatos, p.numero_colocados
FROM applicant_counts a FULL OUTER JOIN placed_counts p
  ON a.codigo_instituicao = p.codigo_instituicao AND a.nome_instituicao = p.nome_instituicao
 AND a.codigo_curso = p.codigo_curso AND a.nome_curso = p.nome_curso
"""

COURSE_STATISTICS_TRUE_PLACED_SQL = CLEANED_TABLES_SQL + """
SELECT coalesce(a.codigo_instituicao, p.codigo_instituicao) AS codigo_instituicao,
       coalesce(a.nome_instituicao, p.nome_instituicao) AS nome_instituicao,
       coalesce(a.codigo_curso, p.codigo_curso) AS codigo_curso,
       coalesce(a.nome_curso, p.nome_curso) AS nome_curso,
       a.numero_candidatos, p.numero_reais AS numero_colocados
FROM applicant_counts a FULL OUTER JOIN placed_counts p
  ON a.codigo_instituicao = p.codigo_instituicao AND a.nome_instituicao = p.nome_instituicao
 AND a.codigo_curso = p.codigo_curso AND a.nome_curso = p.nome_curso
"""

COURSE_STATISTICS_BY_PHASE_SQL = CLEANED_TABLES_SQL + "SELECT * FROM stats_by_phase"

PLACEMENT_OPTION_SQL = CLEANED_TABLES_SQL + "SELECT * FROM placement_option"

FIRST_CHOICE_VS_PLACEMENT_SQL = CLEANED_TABLES_SQL + """
SELECT p.nome, p.codigo_instituicao, p.nome_instituicao, p.codigo_curso AS curso_colocado,
       p.nome_curso AS curso_colocado_nome, p.opcao AS opcao_colocado,
       f.codigo_curso AS curso_primeira_opcao, f.nome_curso AS curso_primeira_opcao_nome, p.fase
FROM placement_option p JOIN first_choices f
  ON p.nome = f.nome AND p.codigo_instituicao = f.codigo_instituicao AND p.fase = f.fase
WHERE p.opcao IS NOT NULL AND p.opcao <> 1
"""

FIRST_CHOICE_ANY_INSTITUTION_SQL = CLEANED_TABLES_SQL + """
SELECT p.nome, p.codigo_instituicao, p.nome_instituicao, p.codigo_curso AS curso_colocado,
       p.nome_curso AS curso_colocado_nome, p.opcao AS opcao_colocado,
       f.codigo_instituicao AS instituicao_primeira_opcao,
       f.codigo_curso AS curso_primeira_opcao, f.nome_curso AS curso_primeira_opcao_nome, p.fase
FROM placement_option p JOIN first_choices f ON p.nome = f.nome AND p.fase = f.fase
WHERE p.opcao IS NOT NULL AND p.opcao <> 1
"""

INSTITUTION_SUMMARY_SQL = CLEANED_TABLES_SQL + """
, a AS (
  SELECT codigo_instituicao, count(DISTINCT codigo_curso) AS numero_cursos,
         count(*) AS numero_candidatos
  FROM clean_applicants WHERE codigo_instituicao IS NOT NULL GROUP BY ALL
), p AS (
  SELECT lpad(codigo_instituicao, 4, '0') AS codigo_instituicao, count(*) AS numero_colocados
  FROM clean_placed
  WHERE nome <> 'SEM REGISTOS DE COLOCAÇÃO' AND codigo_instituicao IS NOT NULL GROUP BY ALL
)
SELECT coalesce(a.codigo_instituicao, p.codigo_instituicao) AS codigo_instituicao,
       coalesce(numero_cursos, 0) AS numero_cursos,
       coalesce(numero_candidatos, 0) AS numero_candidatos,
       coalesce(numero_colocados, 0) AS numero_colocados
FROM a FULL OUTER JOIN p ON a.codigo_instituicao = p.codigo_instituicao
"""

OPTION_DISTRIBUTION_SQL = CLEANED_TABLES_SQL + """
SELECT codigo_instituicao, fase, opcao, count(*) AS n FROM placement_option GROUP BY ALL
"""

FIRST_CHOICE_PLACEMENT_RATE_SQL = CLEANED_TABLES_SQL + """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso,
       count(*) AS colocados, count(*) FILTER (WHERE opcao = 1) AS primeira_opcao,
       CAST(count(*) FILTER (WHERE opcao = 1) AS DOUBLE) / count(*) AS taxa
FROM placement_option GROUP BY ALL
"""

TOP_COURSES_BY_FIRST_CHOICE_SQL = CLEANED_TABLES_SQL + """
SELECT fase, CAST(posicao AS INTEGER) AS posicao, codigo_instituicao, nome_instituicao,
       codigo_curso, nome_curso, candidatos
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY fase ORDER BY candidatos DESC, codigo_instituicao ASC NULLS LAST,
           codigo_curso ASC NULLS LAST, nome_instituicao ASC NULLS LAST,
           nome_curso ASC NULLS LAST) AS posicao
  FROM (SELECT fase, codigo_instituicao, nome_instituicao, codigo_curso, nome_curso,
               count(*) AS candidatos
        FROM first_choices WHERE fase IS NOT NULL GROUP BY ALL))
WHERE posicao <= 10
"""

APPLICATIONS_PER_STUDENT_SQL = CLEANED_TABLES_SQL + """
SELECT nome, fase, count(*) AS candidaturas,
       count(DISTINCT CASE WHEN codigo_instituicao IS NOT NULL AND codigo_curso IS NOT NULL
                           THEN codigo_instituicao || chr(0) || codigo_curso END) AS cursos,
       min(TRY_CAST(trunc(TRY_CAST(opcao AS DOUBLE)) AS INTEGER)) AS melhor_opcao
FROM clean_applicants GROUP BY ALL
"""

MULTI_PHASE_APPLICANTS_SQL = CLEANED_TABLES_SQL + """
SELECT nome, CAST(count(DISTINCT fase) AS INTEGER) AS n_fases,
       list_sort(list(DISTINCT fase)) AS fases
FROM clean_applicants WHERE fase IS NOT NULL GROUP BY nome HAVING count(DISTINCT fase) >= 2
"""

NAMESAKE_KEYS_SQL = CLEANED_TABLES_SQL + """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, nome, fase,
       count(*) AS n, count(DISTINCT opcao) AS ranks
FROM clean_applicants GROUP BY ALL HAVING count(*) > 1
"""

PLACEHOLDER_COURSES_SQL = CLEANED_TABLES_SQL + """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, fase,
       old_nome AS replaced_name, old_nome <> 'webmaster' AS had_student
FROM placed_marked WHERE group_rows = 1
"""

UNMATCHED_PLACEMENTS_SQL = CLEANED_TABLES_SQL + """
SELECT lpad(p.codigo_instituicao, 4, '0') AS codigo_instituicao, p.nome_instituicao,
       p.codigo_curso, p.nome_curso, p.nome, p.fase
FROM clean_placed p
WHERE p.nome <> 'SEM REGISTOS DE COLOCAÇÃO' AND NOT EXISTS (
  SELECT 1 FROM clean_applicants a
  WHERE a.codigo_instituicao = lpad(p.codigo_instituicao, 4, '0')
    AND a.nome_instituicao = p.nome_instituicao AND a.codigo_curso = p.codigo_curso
    AND a.nome_curso = p.nome_curso AND a.nome = p.nome AND a.fase = p.fase)
"""

JUNK_ROW_AUDIT_SQL = CLEANED_TABLES_SQL + """
SELECT 'applicants' AS dataset, 'header' AS reason,
       (SELECT count(*) FROM applicant_rows WHERE nome = 'Nome') AS n
UNION ALL SELECT 'applicants', 'null_name', (SELECT count(*) FROM applicant_rows WHERE nome IS NULL)
UNION ALL SELECT 'placed', 'header', (SELECT count(*) FROM placed_rows WHERE nome = 'Nome')
UNION ALL SELECT 'placed', 'footer', (SELECT count(*) FROM placed_marked WHERE nome = 'webmaster')
"""

SENTINEL_PROFILE_SQL = """
SELECT "column", n FROM (
  SELECT 'seq' AS "column", count(*) FILTER (WHERE CAST(seq AS VARCHAR) = 'a)') AS n FROM cutoff_rows
  UNION ALL SELECT 'codigo_instituicao', count(*) FILTER (WHERE codigo_instituicao = 'a)') FROM cutoff_rows
  UNION ALL SELECT 'nome_faculdade', count(*) FILTER (WHERE nome_faculdade = 'a)') FROM cutoff_rows
  UNION ALL SELECT 'codigo_curso', count(*) FILTER (WHERE codigo_curso = 'a)') FROM cutoff_rows
  UNION ALL SELECT 'nome_curso', count(*) FILTER (WHERE nome_curso = 'a)') FROM cutoff_rows
  UNION ALL SELECT 'nota_ultimo_colocado', count(*) FILTER (WHERE nota_ultimo_colocado = 'a)')
            FROM cutoff_rows)
WHERE n > 0
"""

CUTOFF_GRADES_NUMERIC_SQL = CLEANED_TABLES_SQL + """
SELECT seq, codigo_instituicao, codigo_curso, fase, nota, nota IS NOT NULL AS disponivel FROM grades
"""

CUTOFF_GRADE_CHANGES_SQL = CLEANED_TABLES_SQL + """
, per_phase AS (
  SELECT codigo_instituicao, codigo_curso,
         CAST(regexp_extract(fase, '^([0-9]+)', 1) AS INTEGER) AS n, max(nota) AS nota
  FROM grades WHERE nota IS NOT NULL AND regexp_full_match(fase, '[0-9]+ª fase')
  GROUP BY ALL
)
SELECT a.codigo_instituicao, a.codigo_curso, CAST(a.n AS VARCHAR) || 'ª fase' AS fase_de,
       CAST(a.n + 1 AS VARCHAR) || 'ª fase' AS fase_para, a.nota AS nota_de, b.nota AS nota_para,
       b.nota - a.nota AS diferenca
FROM per_phase a JOIN per_phase b
  ON a.codigo_instituicao IS NOT DISTINCT FROM b.codigo_instituicao
 AND a.codigo_curso IS NOT DISTINCT FROM b.codigo_curso AND b.n = a.n + 1
"""

COURSE_PHASE_OVERVIEW_SQL = CLEANED_TABLES_SQL + """
, top AS (
  SELECT codigo_instituicao, codigo_curso, fase, max(nota) AS nota_maxima FROM grades GROUP BY ALL
)
SELECT s.codigo_instituicao, s.nome_instituicao, s.codigo_curso, s.nome_curso, s.fase,
       s.numero_candidatos, s.numero_colocados, t.nota_maxima
FROM stats_by_phase s LEFT JOIN top t
  ON s.codigo_instituicao = t.codigo_instituicao AND s.codigo_curso = t.codigo_curso
 AND s.fase = t.fase
WHERE s.codigo_instituicao IS NOT NULL AND s.codigo_curso IS NOT NULL AND s.fase IS NOT NULL
"""

COURSE_FILL_RATE_SQL = CLEANED_TABLES_SQL + """
, courses AS (
  SELECT CASE WHEN isfinite(TRY_CAST(trim(codigo_instit) AS DOUBLE))
              THEN lpad(CAST(CAST(trunc(TRY_CAST(trim(codigo_instit) AS DOUBLE)) AS BIGINT)
                             AS VARCHAR), 4, '0') END AS codigo_instituicao,
         codigo_curso, TRY_CAST(trim(vagas_iniciais) AS INTEGER) AS vagas
  FROM course_catalog
), course_vacancies AS (
  SELECT codigo_instituicao, codigo_curso, max(vagas) AS vagas FROM courses
  WHERE codigo_instituicao IS NOT NULL AND codigo_curso IS NOT NULL GROUP BY ALL
), real_placed AS (
  SELECT lpad(codigo_instituicao, 4, '0') AS codigo_instituicao, codigo_curso,
         count(*) AS colocados
  FROM clean_placed WHERE nome <> 'SEM REGISTOS DE COLOCAÇÃO' GROUP BY ALL
)
SELECT c.codigo_instituicao, c.codigo_curso, c.vagas, coalesce(p.colocados, 0) AS colocados,
       CASE WHEN c.vagas > 0 THEN coalesce(p.colocados, 0) / c.vagas END AS taxa_ocupacao
FROM course_vacancies c LEFT JOIN real_placed p
  ON c.codigo_instituicao = p.codigo_instituicao AND c.codigo_curso = p.codigo_curso
"""

PHASE_DEMAND_SUMMARY_SQL = CLEANED_TABLES_SQL + """
, a AS (
  SELECT fase, count(*) AS candidaturas, count(DISTINCT nome) AS candidatos
  FROM clean_applicants GROUP BY fase
), p AS (
  SELECT fase, count(*) AS colocados FROM clean_placed
  WHERE nome <> 'SEM REGISTOS DE COLOCAÇÃO' GROUP BY fase
)
SELECT coalesce(a.fase, p.fase) AS fase, coalesce(candidaturas, 0) AS candidaturas,
       coalesce(candidatos, 0) AS candidatos, coalesce(colocados, 0) AS colocados,
       CASE WHEN coalesce(candidatos, 0) > 0 THEN coalesce(colocados, 0) / candidatos END
         AS taxa_colocacao
FROM a FULL OUTER JOIN p ON a.fase IS NOT DISTINCT FROM p.fase
"""

COMPETING_COURSES_SQL = CLEANED_TABLES_SQL + """
, applied AS (
  SELECT DISTINCT fase, nome, codigo_instituicao AS i, codigo_curso AS c FROM clean_applicants
  WHERE nome <> 'webmaster' AND fase IS NOT NULL AND codigo_instituicao IS NOT NULL AND codigo_curso IS NOT NULL
), size AS (SELECT fase, i, c, count(*) AS n FROM applied GROUP BY fase, i, c
), shared AS (
  SELECT a.fase, a.i AS ai, a.c AS ac, b.i AS bi, b.c AS bc, count(*) AS n
  FROM applied a JOIN applied b ON a.fase = b.fase AND a.nome = b.nome AND (a.i < b.i OR (a.i = b.i AND a.c < b.c))
  GROUP BY ALL
)
SELECT shared.fase, ai AS instituicao_a, ac AS curso_a, bi AS instituicao_b, bc AS curso_b, shared.n AS alunos,
       shared.n / (a.n + b.n - shared.n) AS sobreposicao
FROM shared JOIN size a ON a.fase = shared.fase AND a.i = ai AND a.c = ac
          JOIN size b ON b.fase = shared.fase AND b.i = bi AND b.c = bc
"""

PLACEMENT_MOVES_SQL = CLEANED_TABLES_SQL + """
, p AS (
  SELECT DISTINCT nome, CAST(regexp_extract(fase, '^([0-9]+)ª fase$', 1) AS INTEGER) AS f,
         lpad(codigo_instituicao, 4, '0') AS i, codigo_curso AS c
  FROM clean_placed
  WHERE nome <> 'SEM REGISTOS DE COLOCAÇÃO' AND regexp_full_match(fase, '[0-9]+ª fase')
    AND codigo_instituicao IS NOT NULL AND codigo_curso IS NOT NULL
)
SELECT a.f || 'ª fase' AS fase_origem, a.i AS instituicao_origem, a.c AS curso_origem,
       b.f || 'ª fase' AS fase_destino, b.i AS instituicao_destino, b.c AS curso_destino,
       count(DISTINCT a.nome) AS alunos
FROM p a JOIN p b ON a.nome = b.nome AND b.f = (SELECT min(f) FROM p n WHERE n.nome = a.nome AND n.f > a.f)
WHERE a.i <> b.i OR a.c <> b.c GROUP BY ALL
"""

# Job name -> reference SQL.
ORACLES = {
    "clean_placed_footer_only": CLEAN_PLACED_FOOTER_ONLY_SQL,
    "course_statistics_true_placed": COURSE_STATISTICS_TRUE_PLACED_SQL,
    "course_statistics_by_phase": COURSE_STATISTICS_BY_PHASE_SQL,
    "first_choice_any_institution": FIRST_CHOICE_ANY_INSTITUTION_SQL,
    "institution_summary": INSTITUTION_SUMMARY_SQL,
    "option_distribution": OPTION_DISTRIBUTION_SQL,
    "first_choice_placement_rate": FIRST_CHOICE_PLACEMENT_RATE_SQL,
    "top_courses_by_first_choice": TOP_COURSES_BY_FIRST_CHOICE_SQL,
    "applications_per_student": APPLICATIONS_PER_STUDENT_SQL,
    "multi_phase_applicants": MULTI_PHASE_APPLICANTS_SQL,
    "namesake_keys": NAMESAKE_KEYS_SQL,
    "placeholder_courses": PLACEHOLDER_COURSES_SQL,
    "unmatched_placements": UNMATCHED_PLACEMENTS_SQL,
    "junk_row_audit": JUNK_ROW_AUDIT_SQL,
    "sentinel_profile": SENTINEL_PROFILE_SQL,
    "cutoff_grades_numeric": CUTOFF_GRADES_NUMERIC_SQL,
    "cutoff_grade_changes": CUTOFF_GRADE_CHANGES_SQL,
    "course_phase_overview": COURSE_PHASE_OVERVIEW_SQL,
    "course_fill_rate": COURSE_FILL_RATE_SQL,
    "phase_demand_summary": PHASE_DEMAND_SUMMARY_SQL,
    "competing_courses": COMPETING_COURSES_SQL,
    "placement_moves": PLACEMENT_MOVES_SQL,
}
