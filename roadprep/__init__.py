"""roadprep: turn raw road accident exports into balanced, model-ready tables on Spark.

Subpackages:

- ``functions``: column expressions for lenient casts, dates, times and names;
- ``operators``: ``DataFrame -> DataFrame`` steps (cleaning, outliers,
  balancing, summaries, encoding, features, upserts, profiling);
- ``sources``: the accident tables and CSV in and out;
- ``plans``: the stages (clean, reduce, featurize), the whole job, and
  ready-to-run jobs over a folder of tables;
- ``streaming``: the arrival feed processed as a stream.
"""

__version__ = "0.1.0"
