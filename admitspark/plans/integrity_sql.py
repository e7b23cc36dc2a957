"""Reference SQL (DuckDB dialect) for file, manifest and export jobs.

Export jobs write a table and read it back, so their reference is the
source table itself.
"""

FILE_DIGESTS_SQL = """
WITH paths AS (SELECT path FROM file_blobs UNION SELECT path FROM signature_manifest)
SELECT p.path, octet_length(f.content) AS length, sha256(f.content) AS sha256
FROM paths p LEFT JOIN file_blobs f ON p.path = f.path
"""

# The entry with the largest entry_no of each path.
LATEST_MANIFEST_ENTRIES_SQL = """
SELECT path, arg_max(assinatura, entry_no) AS assinatura FROM signature_manifest GROUP BY path
"""

APPLICANT_ROWS_SQL = """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso, nome, opcao, fase
FROM applicant_rows
"""

APPLICANT_COURSES_SQL = """
SELECT codigo_instituicao, nome_instituicao, codigo_curso, nome_curso FROM applicant_rows
"""

CUTOFF_ROWS_SQL = """
SELECT seq, codigo_instituicao, nome_faculdade, codigo_curso, nome_curso, nota_ultimo_colocado
FROM cutoff_rows
"""

CUTOFF_ROWS_NUMBERED_SQL = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS seq_no, codigo_instituicao, nome_faculdade,
       codigo_curso, nome_curso, nota_ultimo_colocado
FROM cutoff_rows
"""

CATALOG_COLUMNS_SQL = """
SELECT source_file, row_no, codigo_instit, codigo_curso, nome_curso, nome_instituicao
FROM course_catalog
"""
