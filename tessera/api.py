"""One import for the operator surface, by family.

Each name is a DataFrame-in, DataFrame-out function (or a column helper);
the jobs in ``tessera.plans`` are compositions of these.
"""

from tessera.functions.columns import days_between, haversine_km, micros, month_start, parse_timestamp, uniform01
from tessera.operators.kendall import kendall_tau_b
from tessera.operators.quantiles import approx_quantiles, quantile_columns, quantiles, ranked_values
from tessera.operators.relational import first_per_key, keep_top_groups, sample_n, top_groups
from tessera.operators.running import auc_table, midranks, prefix_sums
from tessera.operators.stats import (assign_treatment, calibration_report, class_weights, classification_report,
                                     describe_kpi, dispersion, ecdf, growth_metrics, ipw_ate, mean_ci,
                                     missing_report, naive_effect, one_sample_t_test, outlier_flags, proportion_ci,
                                     proportion_z_test, robust_scale, roc_curve, standard_scale, time_series_split,
                                     top_terms, undersample)
from tessera.operators.tabular import quantile_bins, resample
from tessera.operators.timeseries import cumulative, dense_calendar, lag_diff, rolling_mean
from tessera.plans.growth import cohort_table, growth_table
from tessera.plans.imputation import iterative_impute, knn_impute
from tessera.plans.profiling import (boxcox_lambda, describe_with_box, equal_width_histogram, fit_distributions,
                                     gaussian_kde, impute_simple, outlier_fences, robust_means, skew_profile)
from tessera.plans.segmentation import best_kmeans, correlation_pca, isolation_forest, standardize
from tessera.plans.survival import cox_ph_1d, kaplan_meier
from tessera.plans.text import association_rules, term_counts, tfidf
from tessera.sources.feeds import import_feed, write_feed
from tessera.sources.tables import read_table

# Names of the operator families, as a data team would look them up.
OPERATORS = {
    "sources": ["read_table", "import_feed", "write_feed", ],
    "projection": ["first_per_key", "sample_n"],
    "joins": ["keep_top_groups", "nearest_match"],
    "aggregation": ["resample"],
    "windows": ["lag_diff", "rolling_mean", "cumulative", "quantile_bins"],
    "scalar": ["parse_timestamp", "days_between", "haversine_km"],
    "profiling": ["missing_report", "describe_kpi", "robust_means", "skew_profile", "equal_width_histogram",
                  "describe_with_box", "ecdf", "gaussian_kde", "impute_simple", "knn_impute", "iterative_impute",
                  "boxcox_lambda", "robust_scale", "standard_scale", "outlier_flags", "outlier_fences",
                  "fit_distributions", "quantiles", "approx_quantiles"],
    "inference": ["bootstrap_intervals", "stratified_split", "time_series_split", "mean_ci", "proportion_ci",
                  "welch_test", "one_sample_t_test", "mann_whitney", "anova_tukey", "two_by_two",
                  "proportion_z_test", "adjust_p_values", "beta_binomial", "pearson_pairs", "with_midranks",
                  "kendall_tau_b", "partial_correlation"],
    "metrics": ["growth_table", "cohort_table", "classification_report", "roc_curve", "pr_curve",
                "average_precision", "auc_table", "cost_threshold", "calibration_report"],
    "regression": ["ols", "ols_table", "clustered_ols", "irls_glm", "dispersion", "quantile_regression",
                   "random_intercept", "standardized_effects"],
    "learning": ["encoding_pipeline", "class_weights", "undersample", "smote", "adaptive_search",
                 "permutation_importance", "shap_values", "leaf_table", "partial_dependence"],
    "segmentation": ["best_kmeans", "standardize", "correlation_pca", "isolation_forest"],
    "causal": ["assign_treatment", "covariate_balance", "naive_effect", "propensity", "nearest_match", "ipw_ate",
               "ate_estimators", "simplex_least_squares"],
    "survival": ["kaplan_meier", "cox_ph_1d"],
    "text_graph_geo": ["term_counts", "tfidf", "top_terms", "association_rules", "flow_edges", "degree_centrality",
                       "postcode_centres", "dp_mean"],
    "monitoring": ["ks_two_sample", "ewma_chart", "cusum", "retrain_triggers"],
}
