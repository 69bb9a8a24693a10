"""DuckDB SQL equivalents of the ``models`` queries that do not train a model."""

from fairrent.queries.shared_sql import finite_or_null

_NUMERIC_COLUMNS = ("min_child_weight", "reg_alpha", "reg_lambda", "rmse", "mse")

BEST_TRIAL = f"""
SELECT *, count(*) OVER searched AS trial_count,
       count(*) FILTER (rmse IS NULL) OVER searched AS failed_count
FROM (SELECT search_id, trial_id, {finite_or_null("learning_rate")} AS learning_rate, max_depth,
             {", ".join(f"{finite_or_null(name)} AS {name}" for name in _NUMERIC_COLUMNS)}
      FROM tuning_trials)
WINDOW searched AS (PARTITION BY search_id)
QUALIFY rmse IS NOT NULL AND row_number() OVER (searched ORDER BY rmse NULLS LAST, trial_id) = 1
"""
