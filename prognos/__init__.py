"""prognos: binary-outcome studies on tabular case data, as Spark jobs.

The package merges keyed label files into one case table, profiles it, prepares
features without leakage, draws exact stratified splits and folds, trains and
scores models, tunes decision thresholds and compares models by repeated
cross-validation. Every step takes and returns Spark DataFrames.

Subpackages:

* ``sources``   - readers with explicit schemas, table sinks, load-or-build.
* ``functions`` - column expressions shared by the operators (label cleaning,
  guarded ratios).
* ``operators`` - DataFrame-to-DataFrame steps: label merge, profiling,
  ranking, splits, features, metrics, threshold tuning, summaries.
* ``models``    - model fitting: MLlib logistic regression and boosted trees,
  and a data-parallel neural-network trainer.
* ``plans``     - whole jobs over a data folder: one function per query.
* ``streaming`` - Structured Streaming jobs that keep the case table and the
  evaluation metrics current.
"""

__version__ = "0.1.0"
