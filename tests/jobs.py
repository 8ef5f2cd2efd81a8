"""The jobs that have a DuckDB statement, with the key columns their rows are compared on."""

from tabloom.plans import cars, credit, downloads, runs
from tabloom.streaming import downloads as streaming_downloads

SQL_JOBS = {
    "installment_features": (credit.installment_features, ["SK_ID_CURR"]),
    "application_base": (credit.application_base, ["SK_ID_CURR"]),
    "application_features": (credit.application_features, ["SK_ID_CURR"]),
    "applicant_drift": (credit.applicant_drift, ["feature"]),
    "org_income_median": (credit.org_income_median, ["organization_type"]),
    "pos_cash_features": (credit.pos_cash_features, ["SK_ID_CURR"]),
    "open_loan_features": (credit.open_loan_features, ["SK_ID_CURR"]),
    "loan_repayment_status": (credit.loan_repayment_status, ["SK_ID_PREV"]),
    "parse_tokens": (credit.parse_tokens, ["SK_ID_PREV"]),
    "one_hot_vocabulary": (credit.one_hot_vocabulary, ["feature", "indicator"]),
    "applicant_key_coverage": (credit.applicant_key_coverage, ["table_name"]),
    "previous_category_shares": (credit.previous_category_shares, ["SK_ID_CURR", "feature", "value"]),
    "stratified_kfold": (credit.stratified_kfold, ["SK_ID_CURR"]),
    "load_run_predictions": (runs.load_run_predictions, ["file_name"]),
    "normalized_rank": (runs.normalized_rank, ["file_name", "SK_ID_CURR"]),
    "run_rank_blend": (runs.run_rank_blend, ["SK_ID_CURR"]),
    "mean_blend": (runs.mean_blend, ["SK_ID_CURR"]),
    "align_predictions": (runs.align_predictions, ["SK_ID_CURR"]),
    "rmse": (runs.rmse, ["file_name"]),
    "roc_auc": (runs.roc_auc, ["file_name"]),
    "roc_curve": (runs.roc_curve, ["file_name", "threshold"]),
    "precision_recall_curve": (runs.precision_recall_curve, ["file_name", "threshold"]),
    "average_precision": (runs.average_precision, ["file_name"]),
    "fold_score_summary": (runs.fold_score_summary, ["file_name"]),
    "write_oof_files": (runs.write_oof_files, ["file_name"]),
    "compare_runs": (runs.compare_runs, ["file_a", "file_b"]),
    "cumulative_share": (runs.cumulative_share, ["run_name", "feature"]),
    "importance_cutoff": (runs.importance_cutoff, ["run_name"]),
    "select_low_importance": (runs.select_low_importance, ["run_name", "feature"]),
    "top_features_by_fold": (runs.top_features_by_fold, ["run_name", "feature", "fold"]),
    "car_listings_typed": (cars.car_listings_typed, ["listing_id"]),
    "car_table_summary": (cars.car_table_summary, None),
    "car_null_report": (cars.car_null_report, ["column"]),
    "car_value_counts": (cars.car_value_counts, ["feature", "value"]),
    "car_histogram": (cars.car_histogram, ["feature", "bin"]),
    "car_kernel_density": (cars.car_kernel_density, ["point"]),
    "car_correlation_matrix": (cars.car_correlation_matrix, ["feature_a", "feature_b"]),
    "car_trend_lines": (cars.car_trend_lines, ["feature"]),
    "car_log_price": (cars.car_log_price, ["listing_id"]),
    "car_seeded_shuffle": (cars.car_seeded_shuffle, ["listing_id"]),
    "car_holdout_split": (cars.car_holdout_split, ["listing_id"]),
    "car_kfold_assign": (cars.car_kfold_assign, ["listing_id"]),
    "car_binary_encode": (cars.car_binary_encode, ["listing_id", "feature"]),
    "car_category_index": (cars.car_category_index, ["listing_id", "feature"]),
    "classify_urls": (downloads.classify_urls, ["fetch_id"]),
    "extract_links": (downloads.extract_links, ["fetch_id"]),
    "derive_file_names": (downloads.derive_file_names, ["fetch_id"]),
    "resolve_downloads": (downloads.resolve_downloads, ["fetch_id"]),
    "download_outcomes_by_hour": (streaming_downloads.download_outcomes_by_hour, ["window_start", "outcome"]),
}
