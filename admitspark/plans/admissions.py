"""Named jobs over a folder of admissions tables.

Each function takes a session and the folder holding the Parquet tables
(``<root>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  Jobs that store cleaned tables and report what they removed are
in ``writes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitspark.operators import analytics, cleaning, competition, grades, phases
from admitspark.sources.tables import read_table


# -- cleaned tables -----------------------------------------------------------

def clean_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applications without scraped header and NULL-name rows, codes padded."""
    return cleaning.clean_applicants(read_table(spark, root, "applicant_rows"))


def clean_placed(spark: SparkSession, root: str) -> DataFrame:
    """Placements without headers and footers, empty lists marked."""
    return cleaning.clean_placed(read_table(spark, root, "placed_rows"))


def clean_placed_footer_only(spark: SparkSession, root: str) -> DataFrame:
    """As ``clean_placed``, but a lone real student keeps the name."""
    return cleaning.clean_placed(read_table(spark, root, "placed_rows"), only_footer=True)


def recover_cutoff_phases(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off rows with the admission phase recovered from row order."""
    return phases.assign_phase(read_table(spark, root, "cutoff_rows"))


def clean_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Phased cut-off rows with the grade marker replaced and codes padded."""
    return cleaning.clean_cutoffs(recover_cutoff_phases(spark, root))


# -- analyses -----------------------------------------------------------------

def course_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Applications and placements per course over all phases."""
    return analytics.course_statistics(clean_applicants(spark, root), clean_placed(spark, root))


def course_statistics_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Applications and placements per course and phase."""
    return analytics.course_statistics(clean_applicants(spark, root), clean_placed(spark, root),
                                       by_phase=True)


def course_statistics_true_placed(spark: SparkSession, root: str) -> DataFrame:
    """Course statistics whose placed count leaves out placeholders."""
    return analytics.course_statistics(clean_applicants(spark, root), clean_placed(spark, root),
                                       count_placeholders=False)


def placement_option(spark: SparkSession, root: str) -> DataFrame:
    """Each placement with the preference rank of its application."""
    return analytics.placement_option(clean_placed(spark, root), clean_applicants(spark, root))


def _weighted_options(spark: SparkSession, root: str) -> DataFrame:
    return analytics.placement_option_weighted(clean_placed(spark, root),
                                               clean_applicants(spark, root))


def first_choice_vs_placement(spark: SparkSession, root: str) -> DataFrame:
    """Placements on later options paired with first choices at the same institution."""
    return analytics.first_choice_vs_placement(_weighted_options(spark, root),
                                               clean_applicants(spark, root))


def first_choice_any_institution(spark: SparkSession, root: str) -> DataFrame:
    """Placements on later options paired with first choices anywhere."""
    return analytics.first_choice_vs_placement(_weighted_options(spark, root),
                                               clean_applicants(spark, root),
                                               same_institution=False)


def institution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Courses, applications and real placements per institution."""
    return analytics.institution_summary(clean_applicants(spark, root), clean_placed(spark, root))


def option_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Placements per institution, phase and preference rank."""
    return analytics.option_distribution(_weighted_options(spark, root))


def first_choice_placement_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each course's matched placements made on a first choice."""
    return analytics.first_choice_placement_rate(_weighted_options(spark, root))


def top_courses_by_first_choice(spark: SparkSession, root: str) -> DataFrame:
    """The ten courses with most first-choice applications per phase."""
    return analytics.top_courses_by_first_choice(clean_applicants(spark, root))


def applications_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Applications, distinct courses and best rank per name and phase."""
    return analytics.applications_per_student(clean_applicants(spark, root))


def multi_phase_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Names that applied in more than one phase."""
    return analytics.multi_phase_applicants(clean_applicants(spark, root))


def namesake_keys(spark: SparkSession, root: str) -> DataFrame:
    """Application keys held by more than one row."""
    return analytics.namesake_keys(clean_applicants(spark, root))


def placeholder_courses(spark: SparkSession, root: str) -> DataFrame:
    """Placement lists marked empty, with the name the mark replaced."""
    return cleaning.placeholder_courses(read_table(spark, root, "placed_rows"))


def unmatched_placements(spark: SparkSession, root: str) -> DataFrame:
    """Real placements with no matching application."""
    return analytics.unmatched_placements(clean_placed(spark, root), clean_applicants(spark, root))


def approx_distinct_students_per_course(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct student names and exact applications per course."""
    return analytics.approx_distinct_students_per_course(clean_applicants(spark, root))


def junk_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the scraping debris that cleaning removes."""
    return cleaning.junk_row_audit(read_table(spark, root, "applicant_rows"),
                                   read_table(spark, root, "placed_rows"))


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw cut-off table holding the no-grade marker."""
    return cleaning.sentinel_profile(read_table(spark, root, "cutoff_rows"))


# -- cut-off grades -------------------------------------------------------------

def cutoff_grades_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned cut-off grades as numbers, with availability."""
    return grades.cutoff_grades_numeric(clean_cutoffs(spark, root))


def cutoff_grade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off grade change of each course between consecutive phases."""
    return grades.cutoff_grade_changes(cutoff_grades_numeric(spark, root))


def approx_cutoff_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of cut-off grades per phase."""
    return grades.approx_cutoff_quantiles(cutoff_grades_numeric(spark, root))


def course_phase_overview(spark: SparkSession, root: str) -> DataFrame:
    """Demand, placements and highest cut-off grade per course and phase."""
    return grades.course_phase_overview(course_statistics_by_phase(spark, root),
                                        cutoff_grades_numeric(spark, root))


def course_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Real placements against the catalogue's initial vacancies per course."""
    return analytics.course_fill_rate(read_table(spark, root, "course_catalog"),
                                      clean_placed(spark, root))


def phase_demand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Applications, applicants, real placements and placed share per phase."""
    return analytics.phase_demand_summary(clean_applicants(spark, root), clean_placed(spark, root))


# -- courses and their students ---------------------------------------------------

def competing_courses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of courses that students applied to together in one phase."""
    return competition.competing_courses(clean_applicants(spark, root))


def placement_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves of placed students between courses from one phase to a later one."""
    return competition.placement_moves(clean_placed(spark, root))
