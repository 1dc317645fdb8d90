"""Model-side jobs with a fixed result, checked against DuckDB SQL."""

import pytest
from conftest import assert_same, data_dir, scales

from leadlens.plans import models as m

CASES = [
    (m.model_rows, m.MODEL_ROWS_SQL),
    (m.adjective_vocabulary, m.ADJECTIVE_VOCABULARY_SQL),
    (m.mixed_vocabulary, m.MIXED_VOCABULARY_SQL),
    (m.vocabulary_composition, m.VOCABULARY_COMPOSITION_SQL),
    (m.field_term_frequency, m.FIELD_TERM_FREQUENCY_SQL),
    (m.field_vocabulary, m.FIELD_VOCABULARY_SQL),
    (m.encode_terms, m.ENCODE_TERMS_SQL),
    (m.split_sizes, m.SPLIT_SIZES_SQL),
    (m.score_rows, m.SCORE_ROWS_SQL),
    (m.confusion_matrix, m.CONFUSION_MATRIX_SQL),
    (m.test_metrics, m.TEST_METRICS_SQL),
    (m.extreme_terms, m.EXTREME_TERMS_SQL),
    (m.term_presence, m.TERM_PRESENCE_SQL),
    (m.mixed_term_presence, m.MIXED_TERM_PRESENCE_SQL),
    (m.extreme_term_presence, m.EXTREME_TERM_PRESENCE_SQL),
    (m.term_jaccard, m.TERM_JACCARD_SQL),
    (m.mixed_term_jaccard, m.MIXED_TERM_JACCARD_SQL),
    (m.topic_scores, m.TOPIC_SCORES_SQL),
]


@pytest.mark.parametrize("scale", scales())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), scale, sql)
