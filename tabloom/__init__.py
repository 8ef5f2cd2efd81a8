"""tabloom: tabular feature engineering, profiling, feature selection and
cross-validated modelling as Spark DataFrame jobs.

Subpackages:

* ``sources``   - reading tables, raw text files and saved prediction files;
* ``functions`` - scalar column expressions (ratios, row statistics, hashes, link rules);
* ``operators`` - DataFrame operators (aggregation specs, ranks, splits, encoders,
  profiles, metrics, selectors, models, ensembles);
* ``plans``     - the jobs: each reads a dataset folder and returns a DataFrame;
* ``streaming`` - the download-log job as a Structured Streaming query;
* ``session``   - partition, adaptive-execution and broadcast settings for large inputs.
"""

__version__ = "0.1.0"
