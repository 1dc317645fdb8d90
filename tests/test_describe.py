"""Descriptive jobs checked against the same definitions written in DuckDB SQL."""

import pytest
from conftest import assert_same, data_dir, scales

from leadlens.plans import describe as d

CASES = [
    (d.term_document_counts, d.TERM_DOCUMENT_COUNTS_SQL),
    (d.build_term_tables, d.BUILD_TERM_TABLES_SQL),
    (d.concat_terms, d.CONCAT_TERMS_SQL),
    (d.gender_code_counts, d.GENDER_CODE_COUNTS_SQL),
    (d.gender_shares, d.GENDER_SHARES_SQL),
    (d.gender_distribution, d.GENDER_DISTRIBUTION_SQL),
    (d.occupation_counts, d.OCCUPATION_COUNTS_SQL),
    (d.top_occupations, d.TOP_OCCUPATIONS_SQL),
    (d.top_k_coverage, d.TOP_K_COVERAGE_SQL),
    (d.assign_fields, d.ASSIGN_FIELDS_SQL),
    (d.field_distribution, d.FIELD_DISTRIBUTION_SQL),
    (d.field_gender_ratio, d.FIELD_GENDER_RATIO_SQL),
    (d.overview_lengths, d.OVERVIEW_LENGTHS_SQL),
    (d.overview_length_summary, d.OVERVIEW_LENGTH_SUMMARY_SQL),
    (d.length_by_gender, d.LENGTH_BY_GENDER_SQL),
    (d.length_histogram, d.LENGTH_HISTOGRAM_SQL),
    (d.top_adjectives_subjectivity, d.TOP_ADJECTIVES_SUBJECTIVITY_SQL),
    (d.top_nouns, d.TOP_NOUNS_SQL),
    (d.cloud_weights, d.CLOUD_WEIGHTS_SQL),
    (d.adjective_count_stats, d.ADJECTIVE_COUNT_STATS_SQL),
    (d.term_density, d.TERM_DENSITY_SQL),
    (d.density_summary, d.DENSITY_SUMMARY_SQL),
    (d.density_histogram, d.DENSITY_HISTOGRAM_SQL),
    (d.subjectivity_breakdown, d.SUBJECTIVITY_BREAKDOWN_SQL),
    (d.strong_polarity_share, d.STRONG_POLARITY_SHARE_SQL),
    (d.subjectivity_by_gender, d.SUBJECTIVITY_BY_GENDER_SQL),
    (d.subjectivity_marginals, d.SUBJECTIVITY_MARGINALS_SQL),
]


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), scale, sql)
