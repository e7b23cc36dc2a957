"""SQL over the registered views gives the same rows as the DataFrame jobs."""

from __future__ import annotations

from collections import Counter

from admitspark.plans import admissions
from admitspark.plans.views import register_views


def test_sql_over_views_matches_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = register_views(spark, root, prefix="t_")
    assert "t_clean_placed" in names and "t_applicant_rows" in names
    by_sql = spark.sql("""
        SELECT codigo_instituicao, fase, opcao, count(*) AS n
        FROM t_placement_option GROUP BY codigo_instituicao, fase, opcao""")
    by_job = admissions.option_distribution(spark, root)
    assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, by_job.collect()))


def test_lateral_table_function_matches_job(spark, data_dir):
    from admitspark.plans import ingestion
    root = f"{data_dir}/sf0.01"
    register_views(spark, root, prefix="u_")
    by_sql = spark.sql("""
        SELECT p.fetch_id, t.row_no, t.heading, t.cells
        FROM u_fetched_pages p, LATERAL html_table_rows(p.html) t
        WHERE p.status = 200 AND p.html IS NOT NULL""")
    by_job = ingestion.html_table_rows(spark, root)
    key = lambda r: (r[0], r[1], r[2], tuple(r[3]))
    assert Counter(map(key, by_sql.collect())) == Counter(map(key, by_job.collect()))
