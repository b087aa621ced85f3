"""Profiling and feature jobs against independent DuckDB statements."""

import os

import pytest

from claimlens.plans import feature_queries as fq
from claimlens.plans import ingest_queries as iq
from claimlens.plans import profile_queries as pq
from tests.oracle import assert_same_rows

CASES = [
    (pq.load_claims, pq.LOAD_CLAIMS_SQL),
    (pq.row_count, pq.ROW_COUNT_SQL),
    (pq.distinct_codes, pq.DISTINCT_CODES_SQL),
    (pq.distinct_payers, pq.DISTINCT_PAYERS_SQL),
    (pq.claims_sql, pq.CLAIMS_SQL_SQL),
    (pq.preview_claims, pq.PREVIEW_CLAIMS_SQL),
    (pq.null_counts, pq.NULL_COUNTS_SQL),
    (pq.schema_info, pq.SCHEMA_INFO_SQL),
    (pq.column_profile, pq.COLUMN_PROFILE_SQL),
    (pq.top_values, pq.TOP_VALUES_SQL),
    (pq.charge_histogram, pq.CHARGE_HISTOGRAM_SQL),
    (pq.numeric_correlations, pq.NUMERIC_CORRELATIONS_SQL),
    (pq.duplicate_rows, pq.DUPLICATE_ROWS_SQL),
    (pq.describe_numeric, pq.DESCRIBE_NUMERIC_SQL),
    (pq.prefix_counts, pq.PREFIX_COUNTS_SQL),
    (pq.document_type_counts, pq.DOCUMENT_TYPE_COUNTS_SQL),
    (pq.class_distribution, pq.CLASS_DISTRIBUTION_SQL),
    (pq.median_charges_by_outcome, pq.MEDIAN_CHARGES_BY_OUTCOME_SQL),
    (pq.charges_by_category_outcome, pq.CHARGES_BY_CATEGORY_OUTCOME_SQL),
    (pq.denial_rate_by_category, pq.DENIAL_RATE_BY_CATEGORY_SQL),
    (pq.payer_denial_rates, pq.PAYER_DENIAL_RATES_SQL),
    (pq.payer_name_variants, pq.PAYER_NAME_VARIANTS_SQL),
    (iq.intake_batch_lateness, iq.INTAKE_BATCH_LATENESS_SQL),
    (iq.redelivered_files, iq.REDELIVERED_FILES_SQL),
    (fq.model_columns, fq.MODEL_COLUMNS_SQL),
    (fq.fill_missing, fq.FILL_MISSING_SQL),
    (fq.carc_features, fq.CARC_FEATURES_SQL),
    (fq.carc_one_hot, fq.CARC_ONE_HOT_SQL),
    (fq.outcome_codes, fq.OUTCOME_CODES_SQL),
    (fq.age_variants, fq.AGE_VARIANTS_SQL),
    (fq.parse_intake_dob, fq.PARSE_INTAKE_DOB_SQL),
    (fq.freq_encode_filled, fq.FREQ_ENCODE_FILLED_SQL),
    (fq.freq_encode_rows, fq.FREQ_ENCODE_ROWS_SQL),
    (fq.freq_encode_payer, fq.FREQ_ENCODE_PAYER_SQL),
    (fq.freq_encode_non_null, fq.FREQ_ENCODE_NON_NULL_SQL),
    (fq.index_categories, fq.INDEX_CATEGORIES_SQL),
    (fq.index_label_by_frequency, fq.INDEX_LABEL_BY_FREQUENCY_SQL),
    (fq.index_label_alphabetical, fq.INDEX_LABEL_ALPHABETICAL_SQL),
    (fq.scale_unit_std, fq.SCALE_UNIT_STD_SQL),
    (fq.scale_zscore, fq.SCALE_ZSCORE_SQL),
    (fq.impute_mean, fq.IMPUTE_MEAN_SQL),
    (fq.balanced_class_weights, fq.BALANCED_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


from claimlens.plans import frames as fr
from claimlens.plans import scoring_queries as sq
from claimlens.operators.tree_ensemble import MalformedModel

MODEL_CASES = [
    (fr.fixed_model_features, fr.FIXED_MODEL_FEATURES_SQL),
    (fr.boosting_model_frame, fr.BOOSTING_MODEL_FRAME_SQL),
    (fr.ordinal_model_frame, fr.ORDINAL_MODEL_FRAME_SQL),
    (fr.explained_model_frame, fr.EXPLAINED_MODEL_FRAME_SQL),
    (fr.forest_feature_vectors, fr.FOREST_FEATURE_VECTORS_SQL),
    (fr.feature_transform_replay, fr.FEATURE_TRANSFORM_REPLAY_SQL),
    (sq.predict_fixed_trees, sq.PREDICT_FIXED_TREES_SQL),
    (sq.accuracy, sq.ACCURACY_SQL),
    (sq.confusion_matrix, sq.CONFUSION_MATRIX_SQL),
    (sq.classification_report, sq.CLASSIFICATION_REPORT_SQL),
    (sq.macro_f1, sq.MACRO_F1_SQL),
    (sq.weighted_f1, sq.WEIGHTED_F1_SQL),
    (sq.one_vs_rest_auc, sq.ONE_VS_REST_AUC_SQL),
    (sq.score_curves, sq.SCORE_CURVES_SQL),
    (sq.predict_ordinal_fixed, sq.PREDICT_ORDINAL_FIXED_SQL),
    (sq.predict_softmax_fixed, sq.PREDICT_SOFTMAX_FIXED_SQL),
]


TREE_JOBS = {sq.predict_fixed_trees, sq.accuracy, sq.confusion_matrix, sq.classification_report, sq.macro_f1,
             sq.weighted_f1, sq.one_vs_rest_auc, sq.score_curves}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_model_frames_and_scores_match_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if folder == "odd" and job in TREE_JOBS:
        # The odd copy of the saved tree model has nodes without features, children or leaf values.
        with pytest.raises(MalformedModel):
            job(spark, data_dir)
        return
    assert_same_rows(job(spark, data_dir), data_dir, sql)
